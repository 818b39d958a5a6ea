"""Connected components of an edge table, by alternating star contractions.

Each step points a node's neighbours at the smallest node among them, so every component
shrinks to a star around its smallest node in a logarithmic number of steps. A step is an
aggregate (combined before the shuffle) and a join that adaptive execution can split, so a
node with a large share of all edges does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.workspace import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at each node's smallest neighbour (or itself).

    ``larger``: move the neighbours above the node; otherwise those below it, and the node. Only
    the latter gives each edge once.
    """
    if larger:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        moved = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.where("a != b")
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    moved = moved.union(low.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (a, b); the component is its smallest id.

    Ids are of any orderable type. Edges with a null end and self-loops are ignored, so a
    node that has only those is absent; an empty table gives an empty result.
    """
    links = edges.select("a", "b").where("a != b").distinct()
    mark = None
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
