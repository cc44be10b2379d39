"""Group-wise comparison of rows without a task that holds an unbounded group.

A job that compares the rows sharing a key calls ``split_large_groups`` first: a group over
the block size is cut into blocks, and every two blocks meet in a task of their own.  The
rows of one key then reach Python together, in order, through ``map_whole_groups``, which
holds only a few megabytes of them at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUFFER_ROWS = 100_000


def split_large_groups(df: DataFrame, key: list[str], member: str, block_rows: int) -> DataFrame:
    """Add ``block``, ``block_a`` and ``block_b`` so that (key, block_a, block_b) names a small group.

    Groups of up to ``block_rows`` rows keep one group (0, 0).  A larger one of n rows is cut by
    a hash of ``member`` into ceil(n / block_rows) blocks; each row is repeated once per block,
    so that any two rows of the key meet in exactly one (block_a, block_b) when they are in
    different blocks.  Rows of one block also meet in every pair that names the block; count
    them only where ``block_a = block_b``.
    """
    large = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > block_rows)
        .select(*key, F.ceil(F.col("_rows") / block_rows).cast("int").alias("_blocks"))
    )
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    return (
        df.join(large, key, "left")
        .withColumn("block", F.pmod(F.xxhash64(F.lit("block"), F.col(member)), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block_a", F.least("block", "_other"))
        .withColumn("block_b", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )


def map_whole_groups(
    df: DataFrame,
    group: list[str],
    compute: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    order: list[str] = (),
) -> DataFrame:
    """Run ``compute(rows, starts)`` over buffers of whole groups of the ``group`` columns.

    ``rows`` holds complete groups one after another, each in the given ``order``, and
    ``starts`` the row at which each begins.  Groups are dealt by key; a buffer ends at the first
    group boundary past ``BUFFER_ROWS`` rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BUFFER_ROWS:
                table = pa.Table.from_batches(held)
                starts = _group_starts(table, group)
                cut = int(starts[-1])
                if cut:
                    yield from compute(table.slice(0, cut), starts[:-1]).to_batches()
                rest = table.slice(cut)
                held, rows = rest.to_batches(), rest.num_rows
        if rows:
            table = pa.Table.from_batches(held)
            yield from compute(table, _group_starts(table, group)).to_batches()

    dealt = df.repartition(*group).sortWithinPartitions(*group, *order)
    return dealt.mapInArrow(run, schema)


def _group_starts(table: pa.Table, group: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in group:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
