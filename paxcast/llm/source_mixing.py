"""Mixes sources to target weights, with as many words as all sources hold.

Each source's share is cut from its texts in a random order that is fixed by a hash of id and text.  The order is
split into ranges of hashes, so that a source of any size is spread over many tasks.  Sums of words per range lead
to the range that holds the cut, and only that one is sorted, to find the text at which the budget is used up.  A
source with a share above its size repeats: whole passes first, then the texts up to the cut.

All steps are DataFrame functions.  Tables with a row per source are written first, so that Spark knows their size
and broadcasts them only where they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxcast.storage import new_run_dir, write_and_reload

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, from the start again where there are more sources.
WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
TEXTS_IN_A_RANGE = 50_000
#: Places in the order are below this.
ORDER_END = 1 << 62


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``: shares of all sizes by weight.

    A target stops at ``most_passes`` times its source's size, and the others share the excess by their weights.
    In ascending order of that limit per unit of weight, the sources that stop come first.  ``level`` is the share
    of a unit of weight if all sources before this one stop.  It grows as long as that is so, and its greatest
    value is the level at which the shares add up.  Sources are ranked in one task, with one row each.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(rank, F.lit(len(weights))) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.lit(most_passes) * F.col("source_size"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = limited.withColumn("level", left / weights_left).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _plans(targets: DataFrame) -> DataFrame:
    """Per source: its whole ``passes``, and the words that are left for the last one."""
    budget, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    rest = budget % size
    return targets.withColumns({"passes": ((budget - rest) / size).cast("long"), "rest": rest})


def _used_up(sums: DataFrame, place: str) -> DataFrame:
    """The row of each source in which its ``rest`` is used up, going by ``place``; ``base`` words come before all."""
    before = Window.partitionBy("source").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    running = sums.withColumn("before", F.col("base") + F.coalesce(F.sum("size").over(before), F.lit(0)))
    return running.where("before < rest and rest <= before + size")


def _same_source(name: str) -> Column:
    return F.col("source").eqNullSafe(F.col(name))


def _cuts(texts: DataFrame, plans: DataFrame, folder: str) -> DataFrame:
    """``plans`` with the place in the order at which the last pass of each source ends.

    ``at_cut`` is what the texts at just that place still give together, ``alike`` their number.
    """
    width = ORDER_END // max(1, texts.count() // TEXTS_IN_A_RANGE) + 1
    texts = texts.withColumn("range", F.expr(f"place div {width}L"))
    rests = plans.where("rest > 0").select(F.col("source").alias("cut_source"), "rest", F.lit(0).alias("base"))
    by_range = texts.groupBy("source", "range").agg(F.sum("size").alias("size")).join(rests, _same_source("cut_source"))
    ends = _used_up(by_range.drop("cut_source"), "range").select(
        F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), "rest", F.col("before").alias("base")
    )
    ends = write_and_reload(ends, f"{folder}/ranges")
    last = texts.join(ends, _same_source("cut_source") & (F.col("range") == F.col("cut_range")))
    by_place = last.groupBy("source", "place", "rest", "base").agg(F.sum("size").alias("size"), F.count("*").alias("alike"))
    cut = _used_up(by_place, "place").select(
        F.col("source").alias("cut_source"), F.col("place").alias("cut"), (F.col("rest") - F.col("before")).alias("at_cut"), "alike"
    )
    cuts = plans.join(cut, _same_source("cut_source"), "left").drop("cut_source", "rest")
    return write_and_reload(cuts.withColumnRenamed("source", "cut_source"), f"{folder}/cuts")


def _with_taken(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    """``texts`` with their source's figures and the words ``taken`` from each."""
    last_pass = (
        F.when(F.col("place") == F.col("cut"), F.least("size", F.floor(F.col("at_cut") / F.col("alike"))))
        .when(F.col("place") < F.col("cut"), F.col("size"))
        .otherwise(0)
    )
    taken = (F.col("passes") * F.col("size") + last_pass).cast("long")
    return texts.join(cuts, _same_source("cut_source")).withColumn("taken", taken)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 2)
    return docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"), size.alias("size"), place.alias("place")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_passes: int = MOST_PASSES,
) -> tuple[DataFrame, DataFrame]:
    """The mix as ``(taken, texts)``, two tables.

    ``taken`` has a row for each of ``docs``: ``(id_col, size, source_size, target, taken)``, with the words that
    the mix takes from it, repeats counted.  ``texts`` has the mix itself, ``(id_col, source_col, pass, text_col)``
    with a row for each pass that takes words of a text.  It reads ``docs`` again and shuffles no text.

    ``size`` counts a text's words, parted by ASCII white space; null texts have none.  Rows of a null source form
    a source.  A source's ``taken`` sum to its rounded ``target``: the text at the cut gives only its first words,
    parted by single spaces.  Rows equal in id and text are equal in the order; where the cut meets them, they
    share what is left evenly, and less than a word of each is lost.  The order depends on the rows alone, so runs
    agree.  An empty table gives no rows; further columns are ignored.
    """
    folder, texts = new_run_dir(docs.sparkSession, "mix"), _sized(docs, id_col, text_col, source_col)
    sizes = write_and_reload(texts.drop("text"), f"{folder}/sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_passes)
    cuts = _cuts(sizes, write_and_reload(_plans(targets), f"{folder}/plans"), folder)
    taken = _with_taken(sizes, cuts).select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")

    passes = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    repeated = _with_taken(texts, cuts).where("taken > 0").withColumn("pass", F.explode(passes))
    left = F.col("taken") - (F.col("pass") - 1) * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")), " ")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(first_words)
    return taken, repeated.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "pass", text.alias(text_col))
