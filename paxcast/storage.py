"""Shared storage for intermediate and result tables.

Jobs that must cut lineage or write a table use the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system, never a machine-local folder).  Every
run writes under a fresh, uniquely named sub-folder, so a job never overwrites or deletes
anything it did not create itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: paxcast needs a shared folder for its tables"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/paxcast/{purpose}-{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table in a data folder laid out as ``<dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` (error if it exists) and read it back.

    Cuts the lineage: later stages read the written files instead of recomputing the plan,
    which also makes them survive lost executors.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
