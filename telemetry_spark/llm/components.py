"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it reaches) for each node of ``links`` (columns ``a``, ``b``) that has a smaller one.

    Each pass links a node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until every node is linked to its root alone. A pass is
    written to the shared checkpoint folder, so that a lost executor costs no
    earlier passes.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        now = smaller.unionByName(least.withColumnRenamed("low", "root")).distinct().checkpoint()
    return now
