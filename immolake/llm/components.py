"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.text import kept


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it can reach: columns node, component. ``links`` has a and b, one row a link.

    Each round hangs a node's larger neighbours on its smallest one, then its smaller ones, until nothing moves; the number of rounds
    grows with the logarithm of the longest path. Rounds are written to the shared folder, and only their sums reach the driver.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = kept(spark, links, "links"), None
    while True:
        least = F.min("b")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.least(least, F.col("a")).alias("root"))
        links = both.join(root, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = links.groupBy("a").agg(least.alias("root"))
        down = links.join(root, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = kept(spark, down.unionByName(root.withColumnRenamed("root", "b")).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
