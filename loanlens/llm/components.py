"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import saved


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose two columns hold the linked nodes.

    A component is named by its smallest node. In turns, every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows,
    until each component is a star around its smallest node. Each turn moves at
    most one row per link; the number of turns grows with the logarithm of the
    longest chain, not with its length.
    """
    a, b = links.columns
    links = saved(spark, links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low"), "links")
    before = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        # Larger neighbours go to the root of the node.
        large = both.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        large = saved(spark, large.distinct(), "links")
        # Then each node's smaller neighbours, and the node itself, go to the smallest of them.
        roots = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        small = (
            large.withColumnRenamed("high", "node")
            .join(roots, "node")
            .select(F.explode(F.array("node", "low")).alias("high"), F.col("root").alias("low"))
            .where("high > low")
        )
        links = saved(spark, small.distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tops = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "component").union(tops.select("node", F.col("node").alias("component")))
