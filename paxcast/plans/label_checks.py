"""Finds passenger counts that are probably wrong, before a model learns from them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.operators import cleaning, encoding, features, models, sampling
from paxcast.plans.model_jobs import BOOSTED_CANDIDATE
from paxcast.sources.movements import read_train
from paxcast.storage import new_run_dir, write_and_reload

FOLDS = 10
FITS_AT_ONCE = 4
CELLS_PER_UNIT = 16


def rank_from_greatest(df: DataFrame, group: str, value: str, column: str) -> DataFrame:
    """``df`` with ``column``: 1 plus the number of rows of the same ``group`` with a greater ``value``.

    Values are ranked inside narrow cells, each of which starts after the rows of all higher cells.  So
    no task sorts a whole group, however many rows it has.  A NULL group is a group; values must be finite.
    """
    celled = df.withColumn("__cell", F.floor(F.col(value) * CELLS_PER_UNIT))
    higher = Window.partitionBy("__group").orderBy(F.desc("__of_cell")).rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy(F.col(group).alias("__group"), F.col("__cell").alias("__of_cell")).agg(F.count(F.lit(1)).alias("__n"))
    starts = cells.withColumn("__before", F.coalesce(F.sum("__n").over(higher), F.lit(0))).drop("__n")
    inside = celled.withColumn("__rank", F.rank().over(Window.partitionBy(group, "__cell").orderBy(F.desc(value))))
    joined = inside.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__cell") == F.col("__of_cell")))
    return joined.select(*df.columns, (F.col("__before") + F.col("__rank")).cast("bigint").alias(column))


def expected_by_others(feed: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(movement_id, aircraft, label, fold, expected)`` of each cleaned row with a valid scheduled time.

    ``expected`` comes from boosted trees that learned from the other folds only.  All deliveries of a
    movement share a fold, so none of them helps to judge another.  Rows must lie in two folds at least.
    """
    rows = features.schedulable(features.featurize(cleaning.clean(feed)))
    rows = sampling.assign_folds(rows, folds).withColumn("count", F.col(preset.LABEL))
    rows = encoding.assembler(preset.NUMERIC_PRESET).transform(rows.withColumn(preset.LABEL, F.col(preset.LABEL).cast("double")))
    columns = [preset.KEY, preset.AIRCRAFT, "count", "fold", "features", preset.LABEL]
    table = write_and_reload(rows.select(*columns), new_run_dir(feed.sparkSession, "label-check-input"))
    present = [r.fold for r in table.select("fold").distinct().orderBy("fold").collect()]
    if len(present) == 1:
        raise ValueError("all movements lie in one fold: there is nothing to judge them by")
    result = [preset.KEY, preset.AIRCRAFT, F.col("count").alias(preset.LABEL), "fold"]
    if not present:
        return table.select(*result, F.lit(0.0).alias("expected"))

    with models.combined_once(table, "fold") as combined:

        def judge(fold: int) -> DataFrame:
            model = models.fit(models.estimator_for("gbt", BOOSTED_CANDIDATE), combined.where(F.col("fold") != fold))
            return model.transform(table.where(F.col("fold") == fold)).select(*result, F.col("prediction").alias("expected"))

        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            judged = reduce(DataFrame.union, pool.map(judge, present))
    return write_and_reload(judged, new_run_dir(feed.sparkSession, "label-check"))


def suspect_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feed's flights, ranked per aircraft type by how far the count lies from the expected one."""
    judged = expected_by_others(read_train(spark, data_dir))
    apart = judged.withColumn("apart", F.abs(F.col(preset.LABEL) - F.col("expected")))
    return rank_from_greatest(apart, preset.AIRCRAFT, "apart", "suspicion_rank").drop("apart")
