"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.session import checkpoint_root


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Each node's neighbours and the smallest of them and itself: ``node, other, least``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)`` that is not itself its component's smallest node.

    Each round links every node to the smallest node among its neighbours, so
    components shrink to stars in about log(n) rounds. Only a count and a
    checksum of the edges reach the driver; each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.withColumnRenamed("other", "root")
        before = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _hang_on_smallest(both).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        hung = _hang_on_smallest(larger)
        stars = (
            hung.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(hung.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct().checkpoint()
        )
