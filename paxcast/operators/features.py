"""Feature derivation: parsed times, flags, calendar buckets, delay and category crosses.

``featurize`` turns cleaned feed rows into the featured table.  All expressions are
built-in Spark functions, so the whole derivation is one narrow, whole-stage-codegen
projection with no shuffle and no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast import preset
from paxcast.functions import (
    cross,
    elapsed_minutes,
    flag_equals,
    parse_day_first,
    range_bucket,
    range_flag,
    utc_hour,
    utc_month,
)


def parse_times(df: DataFrame, sched: str = "sched_ts", actual: str = "actual_ts") -> DataFrame:
    """Replace the scheduled and actual time text by timestamps (NULL when invalid)."""
    return df.withColumns(
        {
            sched: parse_day_first(sched, preset.SCHEDULED_SECONDS),
            actual: parse_day_first(actual, preset.ACTUAL_SECONDS),
        }
    )


def calendar_columns(df: DataFrame, sched: str = "sched_ts") -> DataFrame:
    """Add ``hour_of_day`` and ``month`` of the (parsed) scheduled time."""
    return df.withColumns({"hour_of_day": utc_hour(sched), "month": utc_month(sched)})


def flag_columns(df: DataFrame) -> DataFrame:
    """Add ``is_arrival`` (direction exactly ``A``) and ``is_international`` (sector exactly ``I``)."""
    return df.withColumns(
        {
            "is_arrival": flag_equals("direction", "A"),
            "is_international": flag_equals("sector", "I"),
        }
    )


def bucket_columns(df: DataFrame) -> DataFrame:
    """Add ``time_of_day``, ``is_day`` and ``season`` from hour and month."""
    return df.withColumns(
        {
            "time_of_day": range_bucket(
                "hour_of_day", preset.TIME_OF_DAY_BUCKETS, preset.TIME_OF_DAY_OTHER
            ),
            "is_day": range_flag("hour_of_day", *preset.DAY_HOURS),
            "season": range_bucket("month", preset.SEASON_BUCKETS, preset.SEASON_OTHER),
        }
    )


def delay_column(df: DataFrame, sched: str = "sched_ts", actual: str = "actual_ts") -> DataFrame:
    """Add ``delay_minutes``: actual minus scheduled time, in whole minutes."""
    return df.withColumn("delay_minutes", elapsed_minutes(sched, actual))


def cross_columns(df: DataFrame, names: list[str] | None = None, separator: str = "") -> DataFrame:
    """Add the category crosses of the preset (all ten unless ``names`` picks some)."""
    names = list(preset.CROSSES) if names is None else names
    return df.withColumns({n: cross(*preset.CROSSES[n], separator=separator) for n in names})


def featurize(df: DataFrame, separator: str = "") -> DataFrame:
    """Derive every feature column from feed rows whose times are still text.

    Output: the input columns (times parsed in place), then ``preset.DERIVED_COLUMNS``.
    """
    out = parse_times(df)
    out = calendar_columns(flag_columns(out))
    out = delay_column(bucket_columns(out))
    out = cross_columns(out, separator=separator)
    ordered = [c for c in df.columns] + preset.DERIVED_COLUMNS
    return out.select(*ordered)


def schedulable(df: DataFrame, sched: str = "sched_ts") -> DataFrame:
    """Keep rows whose scheduled time parsed; model inputs need hour and month."""
    return df.where(F.col(sched).isNotNull())
