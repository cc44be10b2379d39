"""What each text filter removes, alone and behind the others, in every order they could run in.

Five filters fail a text: A too few words, B too few different words, C too many capitals, D signs of markup,
E the same text under a smaller id.  A text's failures make a bit mask; all figures follow from the number of
texts with each mask, so the texts are read twice at most and no order of filters is ever run.

Repeats are found behind a counting Bloom filter over text hashes.  Its counters are summed over all tasks; a
text with a counter of its own is unique and goes no further.  Only texts whose counters are all shared are
shuffled, and compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxcast.storage import new_run_dir, write_and_reload

FILTERS = "ABCDE"
BIT = {name: 1 << k for k, name in enumerate(FILTERS)}

LEAST_WORDS = 100
LEAST_DIFFERENT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SIGNS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNTERS_PER_TEXT = 8
COUNTERS_OF_A_TEXT = 3
#: One bit of each counter is sent to the executors, 128 MB at most.  Beyond some 300 million texts counters are
#: shared by chance ever more often, and more unique texts are compared in full too.
MOST_COUNTERS = 1 << 30

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: bytes) -> int:
    """Mask of the filters A to D that a text fails.  Its words are parted by ASCII white space."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        BIT["A"] * (len(words) < LEAST_WORDS)
        + BIT["B"] * (100 * len(set(words)) < LEAST_DIFFERENT_PERCENT * len(words))
        + BIT["C"] * (100 * capitals > MOST_CAPITALS_PERCENT * characters)
        + BIT["D"] * (SIGNS.search(text) is not None)
    )


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = [text_failures(text.as_buffer().to_pybytes()) for text in batch.column("text")]
        columns = [batch.column(name) for name in ("id", "part", "text_hash")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(masks, pa.int32())], ["id", "part", "text_hash", "failed"])


def _counters(text_hash: Column, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(text_hash, F.lit(k)), F.lit(size)) for k in range(COUNTERS_OF_A_TEXT)]


def possibly_repeated(hashes: DataFrame, most_counters: int = MOST_COUNTERS) -> Callable[[Column], Column]:
    """A test of text hashes: false only for those that ``hashes`` (one column, all texts) holds once."""
    name, size = hashes.columns[0], 64
    while size < min(hashes.count() * COUNTERS_PER_TEXT, most_counters):
        size *= 2
    counter = F.explode(F.array(*_counters(F.col(name), size))).alias("counter")
    shared = hashes.select(counter).groupBy("counter").count().where("count > 1")
    word = F.bit_or(F.expr("shiftleft(1L, cast(counter % 64 as int))"))
    found = shared.groupBy(F.expr("counter div 64").alias("word")).agg(word.alias("bits")).toArrow()
    words = np.zeros(size // 64, "<i8")
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    sent = hashes.sparkSession.sparkContext.broadcast(words.view("u1"))

    @F.pandas_udf("boolean")
    def all_shared(*counters: pd.Series) -> pd.Series:
        bits = [sent.value[at.to_numpy() >> 3] >> (at.to_numpy() & 7) & 1 for at in counters]
        return pd.Series(np.logical_and.reduce(bits))

    return lambda text_hash: all_shared(*_counters(text_hash, size))


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
    most_counters: int = MOST_COUNTERS,
) -> DataFrame:
    """``(part, failed, n, good, toxic)``: texts by part and by the mask of the filters that they fail.

    ``good`` and ``toxic`` count those that ``labels`` (same id, ``quality``, ``toxic``) marks 1.  A null text is
    an empty one, a null part the part ``""``.  Of rows with the same text, those with the smallest id pass E; a
    null id is greater than any other.  Repeated labels of an id count once.  Further columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    checked = texts.mapInArrow(_failures, f"id {id_type}, part string, text_hash long, failed int")
    rows = write_and_reload(checked, f"{new_run_dir(docs.sparkSession, 'filter-failures')}/rows")

    repeated = possibly_repeated(rows.select("text_hash"), most_counters)
    compared = texts.where(repeated(F.col("text_hash"))).groupBy("text", "text_hash")
    firsts = compared.agg(F.min("id").alias("first")).select("first", F.col("text_hash").alias("first_hash"))
    is_first = F.col("id").eqNullSafe(F.col("first")) & (F.col("text_hash") == F.col("first_hash"))
    later = rows.where(repeated(F.col("text_hash"))).join(firsts, is_first, "left_anti")

    # A later row moves from its mask without E to the one with it.
    moved = F.array(
        F.struct("failed", F.lit(-1).alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(BIT["E"])).alias("failed"), F.lit(1).alias("n")),
    )
    counted = rows.select("id", "part", "failed", F.lit(1).alias("n")).union(later.select("id", "part", F.inline(moved)))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = counted.join(marks, "id").groupBy("part", "failed")
    sums = counted.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.lit(0).alias("good"), F.lit(0).alias("toxic")).union(
        marked.agg(F.lit(0), F.sum(F.col("n") * F.col("good")), F.sum(F.col("n") * F.col("toxic")))
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n", "good", "toxic")]
    return sums.groupBy("part", "failed").agg(*totals)


def _all_orders(counts: pd.DataFrame) -> pd.DataFrame:
    """Figures of one part for each step of each order, from its few mask counts."""
    failed, n = counts["failed"].to_numpy(), counts["n"].to_numpy()
    rows, removed_by = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            fails, gone = failed & BIT[name] > 0, failed & earlier > 0
            removed = fails & ~gone
            removed_by[name] += int(n[removed].sum())
            losses = [int(counts[label].to_numpy()[removed].sum()) for label in ("good", "toxic")]
            figures = [n[~fails & ~gone].sum(), n[removed].sum(), n[fails & gone].sum(), n[failed == BIT[name]].sum()]
            rows.append([counts["part"].iloc[0], "".join(order), step, *map(int, figures), *losses, name])
            earlier |= BIT[name]
    assert len(rows) == factorial(len(FILTERS)) * len(FILTERS)
    return pd.DataFrame([[*row[:-1], removed_by[row[-1]]] for row in rows])


def audit_filters(docs: DataFrame, labels: DataFrame, **columns) -> DataFrame:
    """For each part and order of the five filters, what every step keeps and removes.

    Per step: texts ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter, but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by it, so labelled), and
    ``shapley``: what its filter removes, summed over all orders.  ``columns`` and odd rows are as in
    ``failure_counts``.  An empty table has no parts and gives no rows.
    """
    return failure_counts(docs, labels, **columns).groupBy("part").applyInPandas(_all_orders, REPORT)


#: The same figures of ``documents`` and ``labels`` by running the filters in each order.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), failures AS (
  SELECT doc_id, part,
    MAP {'A': len(words) < 100,
         'B': 100 * len(list_distinct(words)) < 80 * len(words),
         'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
         'D': regexp_matches(text, '[#$%&*|]'),
         'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS fails
  FROM texts
), marked AS (
  SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
  FROM failures LEFT JOIN labels USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l), orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
  SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS filter,
    string_split(filter_order[1:step - 1], '') AS earlier
  FROM orders, range(1, 6) AS r(step)
), patterns AS (
  SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM marked GROUP BY ALL
), outcomes AS (
  SELECT part, filter_order, step, filter, n, good, toxic, fails[filter] AS failing,
    len(list_filter(earlier, lambda f: f <> '' AND fails[f])) > 0 AS gone,
    len(list_filter(map_values(fails), lambda f: f)) = 1 AS alone
  FROM patterns, steps
), figures AS (
  SELECT part, filter_order, step, filter,
    sum(n) FILTER (NOT failing AND NOT gone) AS kept, sum(n) FILTER (failing AND NOT gone) AS removed,
    sum(n) FILTER (failing AND gone) AS redundant, sum(n) FILTER (failing AND alone) AS unique_fails,
    sum(good) FILTER (failing AND NOT gone) AS good_lost, sum(toxic) FILTER (failing AND NOT gone) AS toxic_lost
  FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, step,
  CAST(coalesce(kept, 0) AS BIGINT) AS kept, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
  CAST(coalesce(redundant, 0) AS BIGINT) AS redundant, CAST(coalesce(unique_fails, 0) AS BIGINT) AS unique_fails,
  CAST(coalesce(good_lost, 0) AS BIGINT) AS good_lost, CAST(coalesce(toxic_lost, 0) AS BIGINT) AS toxic_lost,
  CAST(coalesce(sum(removed) OVER (PARTITION BY part, filter), 0) AS BIGINT) AS shapley
FROM figures"""
