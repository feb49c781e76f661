"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.session import materialize


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: tie each node's neighbours to the smallest one known to it.

    With `both_ways`, the larger neighbours move; else the smaller ones and the
    node itself do. The two steps in turn end in one star per component.
    """
    if both_ways:
        near = links.union(links.select("b", "a")).toDF("node", "near")
        moved = "near > node"
    else:
        near = links.select(F.greatest("a", "b"), F.least("a", "b")).toDF("node", "near")
        moved = "near <> low"
    low = near.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("low", "node"))
    joined = near.join(low, "node")
    out = joined.where(moved).select(F.col("near").alias("a"), F.col("low").alias("b"))
    if not both_ways:
        out = out.union(low.where("node <> low").select("node", "low"))
    return out.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), where component is the smallest node it can reach.

    Each round halves the distances or better, so rounds grow with the logarithm
    of the longest chain. Every round is written to the shared folder, and only a
    count and a checksum of it reach the driver.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
        links = materialize(_stars(_stars(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
