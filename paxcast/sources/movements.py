"""Readers of the delivered movement tables (Parquet, declared schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paxcast.preset import FEED_SCHEMA
from paxcast.storage import table_path

TRAIN_TABLE = "train_flights"
TEST_TABLE = "test_flights"


def read_movements(spark: SparkSession, path: str) -> DataFrame:
    """Read a movement table with the feed's declared schema (no inference pass)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training feed of a data folder."""
    return read_movements(spark, table_path(data_dir, TRAIN_TABLE))


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out test feed of a data folder."""
    return read_movements(spark, table_path(data_dir, TEST_TABLE))
