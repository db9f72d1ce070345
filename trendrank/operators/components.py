"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.session import scratch_path


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, root``.

    ``links`` has the columns ``a`` and ``b``, of one type that has an order.
    Links of a node to itself don't count, and nodes without others don't appear.

    Each pass ties a node's larger neighbours, then its smaller ones, to the
    smallest of them, which about halves long chains; it ends once every link
    leads to a root.  Each pass is written to the checkpoint folder, so a lost
    executor costs one pass, and nothing but two numbers reaches the driver.
    """
    spark = links.sparkSession

    def kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        edges.where("a != b").distinct().write.parquet(path)
        found = spark.read.parquet(path)
        return found, tuple(found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges, mark = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        around = edges.union(edges.select("b", "a"))
        least = smallest(around).select("a", F.least("a", "least").alias("least"))
        larger = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = smallest(larger)
        edges, after = kept(larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least))
        if after == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = after
