"""Profiles of a table computed from its data: a data dictionary and a summary row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, MapType, ArrayType, StructType


def _comparable(field) -> bool:
    return not isinstance(field.dataType, (BinaryType, MapType, ArrayType, StructType))


def data_dictionary(df: DataFrame, approximate: bool = False, relative_error: float = 0.01) -> DataFrame:
    """One row per column in table order: type, NULL count, distinct count, min and max as text.

    With ``approximate`` the distinct counts are HyperLogLog++ estimates
    (``relative_error`` standard deviation) taken in the same single aggregate
    as the other statistics, so no column values are shuffled at all; use it
    for a quick profile of a very large table.

    NULL counts, minima and maxima come from one ungrouped aggregate.  Distinct
    counts come from a long form of (column position, value text) pairs: the
    pairs are deduplicated before the shuffle and counted per position, which
    costs two shuffles however many columns the table has (distinct aggregates
    side by side would copy every row once per column instead).  Minimum and
    maximum compare values by their own type (text by code point) and are
    shown in the standard text form of that type.
    """
    fields = df.schema.fields

    def text(f) -> Column:
        c = F.col(f"`{f.name}`")
        return c.cast("string") if _comparable(f) else F.to_json(c)

    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if _comparable(f):
            probe = c.cast("int") if isinstance(f.dataType, BooleanType) else c
            lo, hi = F.min(probe), F.max(probe)
            if isinstance(f.dataType, BooleanType):
                lo, hi = lo.cast("boolean"), hi.cast("boolean")
            aggs += [lo.cast("string").alias(f"lo{i}"), hi.cast("string").alias(f"hi{i}")]
        else:
            aggs += [F.lit(None).cast("string").alias(f"lo{i}"), F.lit(None).cast("string").alias(f"hi{i}")]
    if approximate:
        aggs += [F.approx_count_distinct(text(f), relative_error).alias(f"d{i}") for i, f in enumerate(fields)]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
            (F.col(f"d{i}") if approximate else F.lit(None).cast("bigint")).alias("approx_distinct"),
        )
        for i, f in enumerate(fields)
    ]
    described = stats.select(F.inline(F.array(*entries)))
    if approximate:
        return described.select(
            "position", "column_name", "data_type", "null_count",
            F.col("approx_distinct").cast("bigint").alias("distinct_count"), "min_value", "max_value",
        )

    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("position"), text(f).alias("v")) for i, f in enumerate(fields)]))
    ).filter(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("position").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count"))
    # At most one row per column of the table: a bounded broadcast.
    return described.join(F.broadcast(distinct), "position", "left").select(
        "position", "column_name", "data_type", "null_count",
        F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
        "min_value", "max_value",
    )


def table_summary(df: DataFrame, date_col: str, measures: Sequence[str], dimensions: Sequence[str],
                  measure_names: Sequence[str], dimension_names: Sequence[str]) -> DataFrame:
    """Rows, date span, measure totals and distinct non-NULL values per dimension, in one row."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
        *[F.sum(m).alias(n) for m, n in zip(measures, measure_names)],
        *[F.count_distinct(d).alias(n) for d, n in zip(dimensions, dimension_names)],
    )
