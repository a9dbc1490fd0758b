"""Connected components of a graph of long ids, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Join every neighbour above a node to the node's least neighbour (or itself)."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _lift(edges: DataFrame) -> DataFrame:
    """Join each node and its lower neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node has two lower neighbours or stands between two others, so components aren't stars."""
    nodes = edges.select("a").union(edges.select("b").distinct())
    return not nodes.groupBy("a").count().filter("count > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected edges (a, b) to the least node it is joined to: id, component.

    Alternates two steps that keep components whole and turn them into stars;
    the number of rounds grows with the logarithm of their size.  Every round
    is written to the shared work folder, which also cuts the lineage.
    """
    spark, root, rounds = edges.sparkSession, work_dir(edges.sparkSession, "components"), 0

    def stored(found: DataFrame) -> DataFrame:
        found.distinct().write.parquet(f"{root}/{rounds}")
        return spark.read.parquet(f"{root}/{rounds}")

    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while _unfinished(now):
        rounds += 1
        now = stored(_lift(_point_to_least(now).distinct()))
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
