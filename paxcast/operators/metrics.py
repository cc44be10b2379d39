"""Regression accuracy metrics, split counts and their long-format report.

All metrics of a split come from one aggregation pass (count, sums and population
variances), computed as partial aggregates per task and merged once -- no collect,
no RDD conversion, and no second pass for the means.

Two variants are reported next to the standard values because a widespread misuse of
MLlib's ``RegressionMetrics`` passes ``(label, prediction)`` in swapped order:
``r2_swapped = 1 - mse / var(p)`` and ``explained_variance_swapped = mean((y - mean(p))^2)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

METRICS = [
    "mse",
    "rmse",
    "mae",
    "r2",
    "explained_variance",
    "r2_swapped",
    "explained_variance_swapped",
]


def prediction_pairs(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Project scored rows to ``(label, prediction)`` doubles."""
    return df.select(
        F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    )


def _metric_columns(y: Column, p: Column) -> list[Column]:
    err = y - p
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(y).alias("_mean_y"),
        F.avg(p).alias("_mean_p"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(p).alias("_var_p"),
    ]


def _finish(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    mse, vy, vp = F.col("mse"), F.col("_var_y"), F.col("_var_p")
    gap = F.col("_mean_p") - F.col("_mean_y")
    return df.select(
        *keys,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.col("mae"),
        F.when(vy != 0, F.lit(1.0) - mse / vy).alias("r2"),
        (vp + gap * gap).alias("explained_variance"),
        F.when(vp != 0, F.lit(1.0) - mse / vp).alias("r2_swapped"),
        (vy + gap * gap).alias("explained_variance_swapped"),
    )


def regression_metrics(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: str | None = "split",
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """All metrics per value of ``by`` (or over the whole input when ``by`` is None).

    ``groups`` lists group values that must appear even when they have no rows (their
    ``n`` is 0 and their metrics NULL).
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    if by is None:
        return _finish(df.agg(*_metric_columns(y, p)), [])
    agg = df.groupBy(by).agg(*_metric_columns(y, p))
    if groups:
        spark: SparkSession = df.sparkSession
        frame = spark.createDataFrame([(g,) for g in groups], f"{by} string")
        # Only the listed groups are broadcast (their number is known); the metric rows
        # stream, so an unexpectedly wide ``by`` column never lands in one broadcast.
        agg = agg.join(F.broadcast(frame), by, "right")
    return _finish(agg, [by])


def rmse_of(df: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    """Aggregate expression: root mean squared error."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return F.sqrt(F.avg(err * err))


def split_counts(
    df: DataFrame, splits: Sequence[str] = ("train", "validation", "test"), by: str = "split"
) -> DataFrame:
    """``(split, n)`` for each named split, zero when a split is empty."""
    counts = df.agg(*[F.count_if(F.col(by) == s).alias(s) for s in splits])
    return counts.unpivot([], list(splits), "split", "n").select(
        "split", F.col("n").cast("bigint")
    )


def metrics_long(metrics: DataFrame, by: str = "split", prefix: str = "metric_") -> DataFrame:
    """Metrics table to ``(section, name, value)``: section ``metric_<split>``."""
    long = metrics.select(by, *[F.col(m).cast("double") for m in METRICS]).unpivot(
        [by], METRICS, "name", "value"
    )
    return long.select(
        F.concat(F.lit(prefix), F.col(by)).alias("section"), "name", F.col("value").cast("double")
    )


def counts_long(counts: DataFrame, section: str = "count") -> DataFrame:
    """Split counts to ``(section, name, value)``."""
    return counts.select(
        F.lit(section).alias("section"),
        F.col("split").alias("name"),
        F.col("n").cast("double").alias("value"),
    )


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, ties broken by the other columns so the
    preview repeats (a top-k: each task keeps its best ``n``, no full sort)."""
    others = [F.asc_nulls_last(c) for c in df.columns if c != key]
    return df.orderBy(F.asc(key), *others).limit(n)
