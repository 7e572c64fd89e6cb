"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.running import written


def state(edges: DataFrame) -> tuple:
    """A number for the edges as a set, to see whether a round changed them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for nodes that aren't their own root.

    ``edges`` has the columns ``a`` and ``b``. Each round hangs the neighbours
    of every node on the smallest of them, first those above it, then those
    below (large-star and small-star); paths shrink to stars in about as many
    rounds as the logarithm of their length. Minima combine before they are
    shuffled, and no node's neighbours are gathered in one place.
    """
    hung = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    hung = written(spark, hung, "edges")
    seen = state(hung)
    while True:
        both = hung.union(hung.select("root", "node")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.where("b > a").join(least, "a").select(
            F.col("b").alias("node"), F.least("a", "least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"))
        hung = written(spark, small.union(least.select("node", "least")).distinct(), "edges")
        now = state(hung)
        if now == seen:
            return hung
        seen = now
