"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.tables import saved


def _pull_to_least(edges: DataFrame, keep: str) -> DataFrame:
    """Tie each end ``v`` of the edges ``(u, v)`` to the least node known to ``u``."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    tied = edges.join(least, "u").where(keep).select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    return tied.unionByName(least.select(F.col("u").alias("hi"), F.col("m").alias("lo"))).where("hi > lo").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every linked node: the least node that it can reach.

    ``links`` has columns ``hi > lo``. Nodes without a link get no row. Each
    round is written to the shared folder; links already shaped as stars end
    after one round, long chains shrink by a factor each round.
    """
    edges = saved(links.select("hi", "lo").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("root"))
        state = now
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        large = _pull_to_least(both, "v > u")
        edges = saved(_pull_to_least(large.select(F.col("hi").alias("u"), F.col("lo").alias("v")), "true"), "links")
