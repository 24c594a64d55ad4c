"""Date expressions: week and month anchors and the business date of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from subfunnel.functions.columns import col


def week_start(d: str | Column) -> Column:
    """The Sunday on or before ``d`` (Spark numbers Sunday as weekday 1)."""
    d = col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def saturday_on_or_before(d: str | Column) -> Column:
    d = col(d)
    return F.date_sub(d, F.dayofweek(d) % 7)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def is_month_end(d: str | Column) -> Column:
    return col(d) == F.last_day(col(d))


def business_date(now: dt.datetime, zone: str) -> Column:
    """Yesterday in ``zone`` for a UTC wall-clock ``now``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit(now).cast("timestamp_ntz"))
    return F.date_sub(F.to_date(local), 1)


def days_since_epoch(d: str | Column) -> Column:
    return F.datediff(col(d), F.lit(dt.date(1970, 1, 1)))
