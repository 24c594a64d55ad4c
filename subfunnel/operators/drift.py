"""Row counts between the steps of a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def step_count_drift(steps: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per step in order: rows, change from the previous step and the change in percent.

    Each step is counted by its own aggregate; the window then runs over one
    row per step only.
    """
    counts = None
    for i, (name, df) in enumerate(steps):
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"), "rows"
        )
        counts = row if counts is None else counts.unionByName(row)
    previous = F.lag("rows").over(Window.orderBy("step"))
    return counts.select(
        "step", "step_name", "rows",
        (F.col("rows") - previous).cast("bigint").alias("change"),
        F.try_divide((F.col("rows") - previous).cast("double") * 100.0, previous.cast("double")).alias("pct_change"),
    )
