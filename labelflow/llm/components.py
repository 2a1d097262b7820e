"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``edges(a, b)``; the root is the smallest node reachable.

    Alternates large-star and small-star steps, which need about log(n) rounds. Each round is a
    written table, so a lost executor costs at most one round. The driver sees two numbers a round.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{step}")
        pairs = spark.read.parquet(f"{folder}/{step}")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct())
        before, step = state, step + 1
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                               .alias("a"), F.col("low").alias("b"))
        pairs = small.where("a <> b").distinct()
