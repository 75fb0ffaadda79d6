"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.tables import stored


def _hung_on_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Moves neighbours of each node to its least neighbour: the larger ones, or the smaller and itself."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    moved = edges.join(least, "a").where("b > a" if larger else "true").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved if larger else moved.unionByName(least.select("a", F.col("m").alias("b")))).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots, the least of their components.

    Nodes hang themselves on their least neighbour until nothing changes, which takes about as
    many rounds as the logarithm of the longest path. Each round is stored; only sums reach the driver.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = stored(_hung_on_least(stored(_hung_on_least(now, True), "edges"), False), "edges")
