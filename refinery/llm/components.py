"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.sources.workspace import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``: of one type that has an order); the component is its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The edge
    count never grows, minima combine before the shuffle, and each step is
    checkpointed to shared storage. Loops and repeated edges have no effect; an
    empty table gives an empty one.
    """
    shared_dir(edges.sparkSession)
    edges = (edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m"))
        edges = (both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .distinct())
        least = edges.groupBy("high").agg(F.min("low").alias("m"))
        joined = edges.join(least, "high")
        edges = (joined.select(F.col("low").alias("high"), F.col("m").alias("low")).filter("high <> low")
                 .union(least.select("high", F.col("m").alias("low"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select("low", "low").distinct()))
