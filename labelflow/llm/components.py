"""Connected components of a large graph by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then
does the same among the smaller neighbours, so paths shrink quickly and every
component ends as a star around its smallest node.  All of it is grouped
minima and equi-joins; edges and labels stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import materialize


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Join neighbours (of each node, on one side of it) to the smallest node among them and the node itself."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sided = both if larger else both.where("b < a")
    least = sided.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = sided.join(least, "a")
    if larger:
        made = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        made = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return made.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the edges ``a``-``b``.

    Nodes are longs.  Self-links, repeated and reversed edges are fine; an
    empty edge table gives an empty result.
    """
    def settled(frame: DataFrame):
        return frame.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()

    stars = materialize(edges.where("a != b").select("a", "b").distinct())
    state = None
    while (now := settled(stars)) != state:
        state = now
        stars = materialize(_contract(_contract(stars, larger=True), larger=False))
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
