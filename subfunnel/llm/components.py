"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.storage import stored


def _fold(links: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's larger (``upward``) or smaller neighbours on the least node it knows, itself included."""
    if upward:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least"))
    joined = links.join(least, F.col("high") == F.col("node"))
    if upward:
        moved = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.toDF("high", "low"))
    return moved.where(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named after its least node.

    Alternates two local folds (Kiveris et al., "Connected Components in MapReduce and Beyond"): links to larger
    neighbours and then links to smaller ones move to the least known node.  The link count never grows and long
    chains shrink fast.  Least nodes are partial aggregates, so a node with very many links burdens no single task.
    """
    current = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                     .where(F.col("high") > F.col("low")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, current = state, stored(_fold(_fold(current, upward=True), upward=False))
    roots = current.select(F.col("low").alias("node")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
