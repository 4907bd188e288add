"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelab.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links`` (columns ``a`` and ``b``).

    Links are redrawn until they form stars: in each round a node ties its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of rounds grows with the logarithm of a component's width.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "components")

    def starred(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        tied = both.join(least, "a")
        if larger:
            return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a != b").distinct()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    known, turn = None, 0
    while True:
        starred(starred(edges, True), False).write.parquet(f"{path}/{turn}")
        edges = spark.read.parquet(f"{path}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known, turn = state, turn + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())
