"""Ordering helpers that stay distributed.

``global_row_number`` numbers rows 1..n in a total order without moving all
rows into one task: the rows are range-partitioned by a distributed sort and
stored, each partition is numbered locally, and a per-partition offset (one
row per partition) is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = position 1..n in ``order`` (which must be a total order)."""
    part = "__part"
    ranged = df.orderBy(*order).withColumn(part, F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        part,
        F.coalesce(
            F.sum("__rows").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    local = Window.partitionBy(part).orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), part)
        .withColumn(name, (F.row_number().over(local) + F.col("__offset")).cast("int"))
        .drop(part, "__offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    Each task keeps its own best ``k`` rows, so only ``k`` rows per task meet
    at the end.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
