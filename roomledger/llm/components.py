"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links from the smallest neighbour of each node to its larger (or else its other) neighbours.

    ``links`` run from the larger node ``a`` to the smaller node ``b``.
    """
    ends = links.select("a", "b")
    if larger:
        ends = ends.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = ends.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node that it can reach: columns ``node``, ``component``.

    Alternates the large-star and small-star steps of Kiveris and others until the links form
    stars, which takes a number of rounds that grows with the logarithm of the nodes. Every round
    is written to the shared folder. Links from a node to itself and links with a null are left out.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"{a} <> {b}").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = stored(_star(_star(links, True), False), "links")
