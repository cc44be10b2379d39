"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its ``NEAREST`` closest reference points, in order.  Vectors that point
the same way have mostly the same ones.  The index holds an inverted list for every two reference
points; two vectors are compared when they share at least two, and then by their exact cosine.
A pair that shares more stands in several lists: the shared reference points are counted, and
only the list of the two smallest reports the pair, so no pair is shuffled or counted twice.

The reference points are random directions drawn from a fixed seed, so nothing is fitted.  With
the defaults, 98.7 % of pairs at a cosine of exactly 0.95 share two points in 64 dimensions, and
99.9 % at 0.975.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.llm.components import connected_components
from paxcast.llm.groups import map_whole_groups, split_large_groups
from paxcast.llm.merging import merge_links
from paxcast.storage import new_run_dir, write_and_reload

MIN_COSINE = 0.95
PIVOTS = 1024
NEAREST = 6
PIVOT_SEED = 1
BLOCK_ROWS = 2_000


def reference_points(dimensions: int, pivots: int = PIVOTS) -> np.ndarray:
    points = np.random.default_rng([PIVOT_SEED, dimensions]).normal(size=(pivots, dimensions))
    return points / np.linalg.norm(points, axis=1)[:, None]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by their largest component first so that squares stay finite."""
    scaled = vectors / np.abs(vectors).max(axis=1)[:, None]
    return scaled / np.sqrt((scaled * scaled).sum(axis=1))[:, None]


def nearest_pivots(vectors: np.ndarray, pivots: int = PIVOTS, nearest: int = NEAREST) -> np.ndarray:
    """Each row's closest reference points, the closest first."""
    closeness = unit_rows(vectors) @ reference_points(vectors.shape[1], pivots).T
    top = np.argpartition(-closeness, nearest - 1, axis=1)[:, :nearest]
    order = np.argsort(-np.take_along_axis(closeness, top, axis=1), axis=1, kind="stable")
    return np.take_along_axis(top, order, axis=1)


def _rows_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _post(classes: DataFrame) -> DataFrame:
    """One row for each vector and two of its nearest pivots: the inverted lists."""

    def run(batches):
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                points = nearest_pivots(_rows_of(rows.column("embedding")))
                ordered = np.sort(points, axis=1)
                for i, j in combinations(range(NEAREST), 2):
                    posting = ordered[:, i].astype(np.int64) * PIVOTS + ordered[:, j] + int(size) * PIVOTS * PIVOTS
                    lists = pa.array(posting), pa.array(points.tolist(), pa.list_(pa.int16()))
                    yield pa.RecordBatch.from_arrays(
                        [*lists, rows.column("class_id"), rows.column("copies"), rows.column("embedding")],
                        ["posting", "pivots", "class_id", "copies", "embedding"],
                    )

    vector = classes.schema["embedding"].dataType.simpleString()
    return classes.select("class_id", "copies", "embedding", F.size("embedding").alias("size")).mapInArrow(
        run, f"posting long, pivots array<smallint>, class_id long, copies long, embedding {vector}"
    )


def _linked(left: tuple, right: tuple, posting: int, min_cosine: float) -> np.ndarray:
    """Which pairs of two blocks are linked and belong to this list."""
    near = left[0] @ right[0].T >= min_cosine
    first, second = divmod(posting % (PIVOTS * PIVOTS), PIVOTS)
    lower = [np.zeros((len(x[1]), PIVOTS), np.float32) for x in (left, right)]
    for flags, (_, points) in zip(lower, (left, right), strict=True):
        np.put_along_axis(flags, points, 1, axis=1)
        flags[:, first] = 0
    used = np.flatnonzero(lower[0][:, :second].any(axis=0))
    return near & (lower[0][:, used] @ lower[1][:, used].T == 0)


def _compare_lists(postings: DataFrame, min_cosine: float) -> DataFrame:
    """``(class_id, root, links)``: links found in a list, and the smallest class they lead to there."""
    group = ["posting", "block_a", "block_b"]
    shared = split_large_groups(postings, ["posting"], "class_id", BLOCK_ROWS)

    def compute(rows: pa.Table, starts: np.ndarray) -> pa.Table:
        ids, copies, block, posting, a, b = (
            rows.column(c).to_numpy() for c in ("class_id", "copies", "block", "posting", "block_a", "block_b")
        )
        roots, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for lo, hi in zip(starts, [*starts[1:], len(ids)], strict=True):
            if hi - lo < 2:
                continue
            part = rows.slice(lo, hi - lo)
            units, points = unit_rows(_rows_of(part.column("embedding"))), _rows_of(part.column("pivots")).astype(np.int64)
            within = a[lo] == b[lo]
            i = np.arange(hi - lo) if within else np.flatnonzero(block[lo:hi] == a[lo])
            j = i if within else np.flatnonzero(block[lo:hi] == b[lo])
            linked = _linked((units[i], points[i]), (units[j], points[j]), int(posting[lo]), min_cosine)
            if within:
                np.fill_diagonal(linked, False)
            if linked.any():
                links[lo + i] += linked @ copies[lo + j]
                if not within:
                    links[lo + j] += copies[lo + i] @ linked
                x, y = np.nonzero(linked)
                roots = merge_links(roots, lo + i[x], lo + j[y])
        found = np.flatnonzero(links)
        return pa.table({"class_id": ids[found], "root": ids[roots[found]], "links": links[found]})

    return map_whole_groups(shared, group, compute, "class_id long, root long, links long", order=["class_id"])


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for each row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id that
    links lead to, the row's own included, and ``kept`` marks the row that has that id.

    Equal vectors are compared once and counted as often as they occur.  Vectors that are null,
    empty, zero, or hold a null or non-finite component link with nothing, and vectors of different
    lengths never link.  Rows with a repeated id count as rows of their own; a row with a null id
    has ``kept`` false.  An empty table gives an empty result; further columns are ignored.
    """
    base = new_run_dir(vectors.sparkSession, "pivot-index")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = [F.when(usable, F.xxhash64(F.lit(salt), "embedding")).alias(f"key_{salt}") for salt in (1, 2)]
    keys = ["key_1", "key_2"]
    ids = write_and_reload(rows.select("id", *key), f"{base}/ids")
    classes = write_and_reload(
        rows.where(usable)
        .select("*", *key)
        .groupBy(*keys)
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("class_id", F.col("key_1")),
        f"{base}/classes",
    )
    found = write_and_reload(_compare_lists(_post(classes), min_cosine), f"{base}/links")
    direct = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    nodes = connected_components(found, "class_id", "root").toDF("class_id", "root")
    rooted = (
        classes.select("class_id", *keys, "first_id", "copies")
        .join(direct, "class_id", "left")
        .join(nodes, "class_id", "left")
        .withColumn("root", F.coalesce("root", "class_id"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    described = rooted.join(smallest, "root").select(
        *keys, "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.when(F.col("key_1").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return ids.join(described, keys, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
