"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import materialize


def _towards_smallest(edges: DataFrame, hub: str, other: str, keep_larger: bool) -> DataFrame:
    """Hang the ``other`` ends of each ``hub`` on the smallest node among them and the hub."""
    pairs = edges.select(F.col(hub).alias("hub"), F.col(other).alias("node"))
    if keep_larger:
        pairs = pairs.unionByName(edges.select(F.col(other).alias("hub"), F.col(hub).alias("node")))
    least = pairs.groupBy("hub").agg(F.min("node").alias("least")).withColumn("least", F.least("least", "hub"))
    joined = pairs.join(least.hint("merge"), "hub")
    if keep_larger:
        return joined.filter(F.col("node") > F.col("hub")).select(F.col("node").alias("src"), F.col("least").alias("dst"))
    hung = joined.filter(F.col("node") > F.col("least")).select(F.col("node").alias("src"), F.col("least").alias("dst"))
    return hung.unionByName(least.select(F.col("hub").alias("src"), F.col("least").alias("dst")))


def _settled(stars: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, which itself hangs on none."""
    ends = stars.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    by_node = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return by_node.filter((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``(node, component)``: the smallest node that each node of an edge can reach.

    Large-star and small-star steps alternate until all groups are stars: the first hangs
    the larger neighbours of every node on its smallest one, the second does the same for
    the smaller neighbours. Edges never grow in number and long chains shrink by about half
    each round, so the rounds follow the logarithm of the graph's size. Each round is
    written to the shared checkpoint folder. Its joins are merge joins, as a broadcast would
    hold a table of all nodes in the driver's memory. Edges with a null end are ignored.
    """
    start, end = F.col(a), F.col(b)
    stars = edges.filter(start != end).select(F.greatest(start, end).alias("src"), F.least(start, end).alias("dst"))
    stars = materialize(stars.distinct())
    while not _settled(stars):
        stars = _towards_smallest(stars, "src", "dst", keep_larger=True).distinct()
        stars = _towards_smallest(stars, "src", "dst", keep_larger=False).filter("src != dst").distinct()
        stars = materialize(stars)
    labels = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
