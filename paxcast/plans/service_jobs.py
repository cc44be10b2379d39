"""Jobs around a forecast in service: current records, drift of inputs, load per hour, errors, backtest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.functions.timeparse import start_of_hour
from paxcast.operators import cleaning, deliveries, encoding, features, models
from paxcast.plans import model_jobs, reference_sql
from paxcast.sources.movements import read_test, read_train
from paxcast.storage import new_run_dir, write_and_reload

SEGMENTS = ["airline", "airport", "aircraft", "flight_type", "sector", "hour_of_day", "month"]
FITS_AT_ONCE = 4


def latest_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every movement of both feeds, with its deliveries and versions."""
    feeds = {"train": read_train(spark, data_dir), "test": read_test(spark, data_dir)}
    tagged = [feed.select(F.lit(source).alias("source"), "*") for source, feed in feeds.items()]
    return deliveries.current_records(tagged[0].unionByName(tagged[1]), ["source", preset.KEY], "loaded_at")


def _latest_sql(source: str) -> str:
    content = preset.MOVEMENT_COLUMNS
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at", *content])
    row = ", ".join(f"{c} := {c}" for c in content)
    return f"""
  SELECT '{source}' AS source, *, count(*) OVER movement AS n_deliveries,
    len(list_distinct(list(CAST(struct_pack({row}) AS VARCHAR)) OVER movement)) AS n_versions
  FROM {source}_flights
  WINDOW movement AS (PARTITION BY movement_id)
  QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY {order}) = 1"""


LATEST_MOVEMENTS_SQL = f"{_latest_sql('train')}\n  UNION ALL{_latest_sql('test')}"


def value_drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """``(feature, n_values, distance)``: how far the shares of each column's values lie apart.

    ``distance`` is half the sum of the differences between a value's shares of both tables; NULL is
    a value, and the distance to an empty table is NULL.  Values are counted before the shuffle, for
    all columns in one pass over each table.
    """
    sides = [df.select(*columns, F.lit(k).alias("n_train"), F.lit(1 - k).alias("n_test")) for df, k in ((train, 1), (test, 0))]
    stacked = encoding.stack_values(sides[0].unionByName(sides[1]), columns, "n_train", "n_test")
    counts = stacked.groupBy("column_name", "value").agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"))
    totals = counts.groupBy("column_name").agg(F.sum("n_train").alias("all_train"), F.sum("n_test").alias("all_test"))
    train_share = F.try_divide("n_train", "all_train")
    apart = F.abs(train_share - F.try_divide("n_test", "all_test"))
    joined = counts.join(F.broadcast(totals), "column_name")  # one row per column
    return joined.groupBy(F.col("column_name").alias("feature")).agg(
        F.count(F.lit(1)).alias("n_values"), (F.sum(apart) / 2).alias("distance")
    )


DRIFT_INPUTS = preset.NUMERIC_FEATURES + preset.FOREST_CATEGORICAL


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the cleaned train and test feeds, for each of the forest's 17 inputs."""
    feeds = [features.featurize(cleaning.clean(read(spark, data_dir))) for read in (read_train, read_test)]
    return value_drift(*feeds, DRIFT_INPUTS)


INPUT_DRIFT_SQL = f"""
{reference_sql.featured("train_flights")}, {reference_sql.featured_ctes("test_flights", prefix="t")}, stacked AS (
{" UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, {k} AS n_train, {1 - k} AS n_test FROM {t}"
    for c in DRIFT_INPUTS for t, k in (("x", 1), ("tx", 0))
)}
), counts AS (SELECT feature, value, sum(n_train) AS n_train, sum(n_test) AS n_test FROM stacked GROUP BY ALL)
SELECT feature, count(*) AS n_values, sum(abs(
  n_train / nullif((SELECT count(*) FROM x), 0) - n_test / nullif((SELECT count(*) FROM tx), 0))) / 2 AS distance
FROM counts GROUP BY feature"""


def error_by_segment(scored: DataFrame, segments: list[str] = SEGMENTS) -> DataFrame:
    """``(segment, value, n, mean_label, bias, rmse)`` of scored rows, by each value of each segment.

    One pass over the rows serves all segments.  NULL is a value of its own.
    """
    off = F.col("prediction") - F.col(preset.LABEL)
    rows = encoding.stack_values(scored, segments, preset.LABEL, "prediction")
    return rows.groupBy(F.col("column_name").alias("segment"), "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(preset.LABEL).alias("mean_label"),
        F.avg(off).alias("bias"),
        F.sqrt(F.avg(off * off)).alias("rmse"),
    )


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the boosted trees per airline, airport, aircraft, type, sector, hour and month."""
    scored = model_jobs.boosted_validation_predictions(spark, data_dir, SEGMENTS)
    return error_by_segment(write_and_reload(scored, new_run_dir(spark, "scored-segments")))


def hourly_load(model: PipelineModel, feed: DataFrame) -> DataFrame:
    """Expected and actual local passengers per scheduled hour and direction.

    ``model`` scores featured movements.  A movement counts once, by its current delivery, if that has
    an aircraft type, seats and a valid scheduled time; it needs no label.
    """
    current = deliveries.current_records(feed, [preset.KEY], "loaded_at").select(*feed.columns)
    movements = features.schedulable(features.featurize(cleaning.filter_required(current)))
    return (
        model.transform(movements)
        .groupBy(start_of_hour("sched_ts").alias("sched_hour"), "is_arrival")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.sum(preset.SEATS).alias("seats"),
            F.sum("prediction").alias("expected_passengers"),
            F.sum(preset.LABEL).alias("actual_passengers"),
        )
    )


def hourly_passenger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees and save them; load them again to plan the test feed's hours."""
    path = f"{new_run_dir(spark, 'saved-models')}/boosted"
    model_jobs.fitted_boosted_chain(spark, data_dir).write().save(path)
    return hourly_load(PipelineModel.load(path), read_test(spark, data_dir))


BACKTEST_SCHEMA = "quarter_start date, n_train bigint, n_scored bigint, mean_rmse double, model_rmse double"


def _quarter_start(instant: str) -> Column:
    """First day of the calendar quarter (UTC) that holds a point in time."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
    return F.make_date(F.year(day), F.quarter(day) * 3 - 2, F.lit(1))


def backtest(spark: SparkSession, feed: DataFrame, fits_at_once: int = FITS_AT_ONCE) -> DataFrame:
    """For each calendar quarter: the error of boosted trees that knew only what was known before it.

    A quarter's model is trained on the cleaned rows both scheduled and loaded before the quarter
    starts, and scores all rows scheduled in it.  The rows are prepared and combined once for all
    quarters.  Quarters without training or scored rows are left out.
    """
    rows = features.schedulable(features.featurize(cleaning.clean(feed)))
    rows = rows.withColumns({
        "quarter": _quarter_start("sched_ts"),
        "loaded_quarter": _quarter_start("loaded_at"),
        preset.LABEL: F.col(preset.LABEL).cast("double"),
    })
    columns = ["quarter", "loaded_quarter", "features", preset.LABEL]
    vectors = encoding.assembler(preset.NUMERIC_PRESET).transform(rows).select(*columns)

    with models.combined_once(vectors, "quarter", "loaded_quarter") as combined:
        quarters = [r.quarter for r in combined.select("quarter").distinct().orderBy("quarter").collect()]  # bounded by the time span

        def score(start):
            known = combined.where((F.col("quarter") < F.lit(start)) & (F.col("loaded_quarter") < F.lit(start)))
            n_train, total = known.agg(F.sum(models.WEIGHT), F.sum(models.TOTAL)).first()
            if not n_train:
                return None
            model = models.fit(models.estimator_for("gbt", model_jobs.BOOSTED_CANDIDATE), known)
            scored = model.transform(combined.where(F.col("quarter") == F.lit(start)))
            n_scored, model_rmse = models.size_and_rmse(scored)
            _, mean_rmse = models.size_and_rmse(scored, prediction=F.lit(total / n_train))
            return start, int(n_train), *scored.agg(n_scored, mean_rmse, model_rmse).first()

        with ThreadPoolExecutor(fits_at_once) as pool:
            results = [r for r in pool.map(score, quarters) if r is not None]
    return spark.createDataFrame(results, BACKTEST_SCHEMA)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest of the training feed."""
    return backtest(spark, read_train(spark, data_dir))
