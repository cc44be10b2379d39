"""Folds re-delivered and corrected feed records into one current record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_records(df: DataFrame, keys: Sequence[str], delivered_at: str) -> DataFrame:
    """One row per key: its latest delivery, with ``n_deliveries`` and ``n_versions``.

    Among deliveries of the same time the greatest row counts, comparing the other columns one by
    one in table order, numbers by value, text by code points, NULL lowest.  All columns come from
    that one delivery.  ``n_versions`` counts rows that differ in any column but ``delivered_at``;
    NULL equals NULL.

    Equal rows are merged first, on all columns.  So a key with very many deliveries is spread over
    the tasks, and what is left of it is folded before the shuffle by key.
    """
    keys = list(keys)
    content = [c for c in df.columns if c not in (*keys, delivered_at)]
    versions = df.groupBy(*keys, *content).agg(F.max(delivered_at).alias(delivered_at), F.count(F.lit(1)).alias("__n"))
    folded = versions.groupBy(*keys).agg(
        F.max(F.struct(delivered_at, *content)).alias("__row"),
        F.sum("__n").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    columns = [F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns]
    return folded.select(*columns, "n_deliveries", "n_versions")
