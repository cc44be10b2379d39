"""Flags and range buckets over integer and string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_equals(c: Column | str, value: str) -> Column:
    """1 when the column equals ``value`` exactly (case and spaces matter), else 0, NULL included."""
    return F.when(_col(c) == F.lit(value), 1).otherwise(0)


def range_flag(c: Column | str, low: int, high: int) -> Column:
    """1 when ``low <= c <= high``, else 0; NULL gives 0."""
    return F.when(_col(c).between(low, high), 1).otherwise(0)


def range_bucket(c: Column | str, buckets: Sequence[tuple[int, int, int]], other: int) -> Column:
    """Map inclusive ranges ``(low, high, value)`` to values; the first matching range wins.

    Values outside every range, and NULL, give ``other``.
    """
    c = _col(c)
    expr = None
    for low, high, value in buckets:
        cond = c.between(low, high)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.lit(other) if expr is None else expr.otherwise(other)
