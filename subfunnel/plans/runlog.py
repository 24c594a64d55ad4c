"""The load log of published data sets: freshness rows and expected-date resets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.dates import business_date
from subfunnel.sources import sinks

REPORTING_ZONE = "America/Los_Angeles"
LOG_COLUMNS = ["dataset", "max_date", "expected_date", "run_ts", "status", "row_count", "error"]


def freshness_row(df: DataFrame, dataset: str, date_col: str, now: dt.datetime, zone: str = REPORTING_ZONE) -> DataFrame:
    """One log row for ``df``: latest date, expected date (yesterday in ``zone``), rows and status.

    The row exists even for empty input, because an ungrouped aggregate
    always returns one row.
    """
    stats = df.agg(F.max(date_col).alias("max_date"), F.count(F.lit(1)).alias("row_count"))
    expected = business_date(now, zone)
    stale = F.col("max_date").isNull() | (F.col("max_date") < F.col("expected_date"))
    return stats.select(
        F.lit(dataset).alias("dataset"),
        F.col("max_date").cast("date").alias("max_date"),
        expected.alias("expected_date"),
        F.lit(now).cast("timestamp_ntz").alias("run_ts"),
        "row_count",
    ).select(
        "dataset", "max_date", "expected_date", "run_ts",
        F.when(F.col("row_count") == 0, F.lit("FAILED")).when(stale, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        "row_count",
        F.when(F.col("row_count") == 0, F.lit("No rows found in dataset"))
        .when(stale, F.lit("Max date is stale"))
        .alias("error"),
    )



def reset_expected_date(run_log: DataFrame, dataset: str, today: dt.date) -> DataFrame:
    """The run log with ``expected_date`` set to yesterday on the rows of ``dataset``."""
    return sinks.update_where(
        run_log.select(*LOG_COLUMNS),
        F.col("dataset") == dataset,
        {"expected_date": F.lit(today - dt.timedelta(days=1))},
    )
