"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """For each node ``u`` the smallest of itself and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (columns a, b).

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are.  Each step
    is an aggregation and a join, so no task holds the neighbours of a node,
    and the number of steps grows with the logarithm of the graph's diameter.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = (both.where("v > u").join(_smallest(both), "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
                 .where("u <> v").distinct())
        roots = _smallest(links)
        links = materialize(links.join(roots, "u").select(F.explode(F.array(
            F.struct("u", F.col("root").alias("v")), F.struct(F.col("v").alias("u"), F.col("root").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
