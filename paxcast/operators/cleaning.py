"""Cleaning of movement rows: required fields, seat capacity, and the reason a row fails.

A row is clean when ``aircraft`` and ``seats`` are present and ``seats > label`` (which
also requires a label).  Full flights (``label = seats``) and overfull ones are dropped,
as are unlabelled ones; negative labels are kept.  Filters are plain predicates, so the
NULL tests reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxcast.preset import AIRCRAFT, LABEL, SEATS

# Failure reasons in the order they are tested; a row gets the first that applies.
REASONS = ["null_aircraft", "null_seats", "null_label", "full", "overfull"]
KEPT = "kept"
OUTCOMES = REASONS + [KEPT]


def filter_required(df: DataFrame, required: tuple[str, ...] = (AIRCRAFT, SEATS)) -> DataFrame:
    """Drop rows where any of the required columns is NULL (empty text counts as present)."""
    cond = None
    for name in required:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def filter_capacity(df: DataFrame, seats: str = SEATS, label: str = LABEL) -> DataFrame:
    """Keep rows whose seat count strictly exceeds the label; NULL on either side drops."""
    return df.where(F.col(seats) > F.col(label))


def clean(df: DataFrame) -> DataFrame:
    """Both cleaning steps: required fields, then capacity."""
    return filter_capacity(filter_required(df))


def is_clean(aircraft: str = AIRCRAFT, seats: str = SEATS, label: str = LABEL) -> Column:
    """Boolean column: the row passes cleaning."""
    return (
        F.col(aircraft).isNotNull() & F.col(seats).isNotNull() & (F.col(seats) > F.col(label))
    )


def outcome(aircraft: str = AIRCRAFT, seats: str = SEATS, label: str = LABEL) -> Column:
    """The first failing reason of a row, or ``kept`` when it passes cleaning."""
    a, s, y = F.col(aircraft), F.col(seats), F.col(label)
    return (
        F.when(a.isNull(), "null_aircraft")
        .when(s.isNull(), "null_seats")
        .when(y.isNull(), "null_label")
        .when(y == s, "full")
        .when(y > s, "overfull")
        .otherwise(KEPT)
    )


def outcome_counts(df: DataFrame) -> DataFrame:
    """One row per outcome (all six, zero included) with its row count: ``(reason, n)``.

    A single global aggregate of conditional counts -- partial counts per task, one tiny
    final merge -- then unpivoted, so every outcome appears even when it never occurs.
    """
    tagged = df.select(outcome().alias("reason"))
    counts = tagged.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in OUTCOMES])
    return counts.unpivot([], OUTCOMES, "reason", "n")


def tag_outcome(df: DataFrame, column: str = "reason") -> DataFrame:
    """Add the outcome column to every row."""
    return df.withColumn(column, outcome())
