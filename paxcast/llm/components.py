"""Connected components of a link table, in Spark.

Alternates two steps on the links until each node points at its component's smallest node:
every node's larger neighbours are linked to its smallest neighbour, then its smaller ones
are.  Minima are aggregated before they are shuffled and joined back, so one node with very
many links does not fill a task.  Each round is written to the shared folder, which bounds the
plan and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.storage import new_run_dir, write_and_reload


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every linked node but the smallest of its component, which is the root.

    ``links`` holds pairs of long ids in either order.  Self links, repeated links and links
    with a null end are ignored; nodes without links are not returned.
    """
    spark = links.sparkSession
    base = new_run_dir(spark, "components")
    large, small = F.greatest(a, b), F.least(a, b)
    links = links.where(F.col(a) != F.col(b)).select(large.alias("u"), small.alias("v")).distinct()
    links = write_and_reload(links, f"{base}/links")
    rounds = 0
    while not _settled(links):
        rounds += 1
        links = write_and_reload(_link_to_smallest(links), f"{base}/round-{rounds}")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _link_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    links = (
        both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    lower = links.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lower.union(smallest.select("u", "m")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node with a smaller neighbour has just that one, and nothing is linked to the node itself."""
    ends = links.select(F.col("u").alias("node"), "v", F.lit(False).alias("above")).union(
        links.select("v", F.lit(None).cast("long"), F.lit(True))
    )
    nodes = ends.groupBy("node").agg(F.min("v").alias("least"), F.max("v").alias("most"), F.max("above").alias("above"))
    return nodes.where("least < most or (least is not null and above)").agg(F.count(F.lit(1))).first()[0] == 0
