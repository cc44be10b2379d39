"""Limits that a flight's local passengers keep to with a given chance, from a saved forest.

The forest learns from all folds of the train split but one.  On that fold, which it never saw, its errors are
measured: the limits lie as far from a forecast as the middle ``COVERAGE`` of the errors do, for each aircraft
type on its own.  Types with fewer than ``OWN_LIMITS`` such flights use the errors of all types.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.operators import features, models
from paxcast.plans.forecast import ForecastConfig, PreparedInputs, model_input, prepare, scoring_chain
from paxcast.plans.model_jobs import FOREST_DEPTH, FOREST_TREES
from paxcast.sources.movements import read_test, read_train
from paxcast.storage import new_run_dir, write_and_reload

COVERAGE = 0.9
OWN_LIMITS = 20
HELD_FOLD = 0
PERCENTILE_ACCURACY = 10_000


def error_limits(scored: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``(aircraft, n, below, above)``: the middle ``coverage`` of label minus prediction per aircraft type.

    The row with a NULL aircraft covers all types.  Errors are summarised before the shuffle.
    """
    tail = (1 - coverage) / 2
    error = F.col(preset.LABEL) - F.col("prediction")
    ends = F.percentile_approx(error, [tail, 1 - tail], PERCENTILE_ACCURACY)
    limits = scored.rollup(preset.AIRCRAFT).agg(F.count(F.lit(1)).alias("n"), ends.alias("ends"))
    return limits.select(preset.AIRCRAFT, "n", F.col("ends")[0].alias("below"), F.col("ends")[1].alias("above"))


def save_range_model(spark: SparkSession, prepared: PreparedInputs, path: str) -> None:
    """Fit the forest and its limits once, and write both under the new folder ``path``."""
    rows = model_input(prepared, prepared.train.where("split = 'train'"), [preset.KEY, preset.AIRCRAFT, "fold"])
    table = write_and_reload(rows, new_run_dir(spark, "range-input"))
    candidate = models.Candidate(FOREST_TREES, FOREST_DEPTH, prepared.bins[0])
    with models.dealt_once(table.where(F.col("fold") != HELD_FOLD)) as known:
        forest = models.estimator_for("rf", candidate).fit(known)
    scoring_chain(prepared, forest).write().save(f"{path}/forest")
    error_limits(forest.transform(table.where(F.col("fold") == HELD_FOLD))).write.parquet(f"{path}/limits")


def predict_ranges(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Featured ``rows`` with ``lower`` and ``upper``, by the forest and limits saved under ``path``."""
    limits = spark.read.parquet(f"{path}/limits")
    every = limits.where(F.col(preset.AIRCRAFT).isNull()).first()
    if every is None or every.below is None:
        raise ValueError("no flight was held back to measure errors on: the limits are unknown")
    own = limits.where(F.col("n") >= OWN_LIMITS).select(preset.AIRCRAFT, "below", "above")
    scored = PipelineModel.load(f"{path}/forest").transform(rows).join(own, preset.AIRCRAFT, "left")
    ends = {"lower": ("below", every.below), "upper": ("above", every.above)}
    return scored.select(*rows.columns, *[(F.col("prediction") + F.coalesce(c, F.lit(v))).alias(name) for name, (c, v) in ends.items()])


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits for every validation and test flight, nine in ten of which should keep to them."""
    prepared = prepare(read_train(spark, data_dir), read_test(spark, data_dir), ForecastConfig(algorithm="rf"))
    path = new_run_dir(spark, "range-model")
    save_range_model(spark, prepared, path)
    later = prepared.train.where("split = 'validation'").drop("fold").unionByName(prepared.test.withColumn("split", F.lit("test")))
    ranges = predict_ranges(spark, path, features.schedulable(later))
    return ranges.select("split", preset.KEY, preset.AIRCRAFT, preset.LABEL, "lower", "upper")
