"""Reports over the published site performance table.

All read the table as published: a code in two marketing groups appears on two
rows and counts twice, and NULL dimensions already show their placeholders.
Shares of a total use a scalar subquery for the total, so no row set is joined
against another to attach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.columns import safe_ratio
from subfunnel.operators.ranking import top_k
from subfunnel.plans.attribution import NOT_ATTRIBUTED


def _revenue() -> F.Column:
    return F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)"))).cast("decimal(28,2)")


def _share(part: str, total) -> F.Column:
    return F.try_divide(F.col(part).cast("double") * F.lit(100.0), total.cast("double"))


def top_codes(perf: DataFrame, k: int = 20) -> DataFrame:
    """Attributed codes with most revenue, with sessions, purchase sessions and revenue share."""
    per_code = (
        perf.filter(F.col("winning_code") != NOT_ATTRIBUTED)
        .groupBy("winning_code")
        .agg(
            _revenue().alias("revenue"),
            F.sum("session_cnt").cast("bigint").alias("session_cnt"),
            F.sum("purchase_sessions").cast("bigint").alias("purchase_sessions"),
        )
    )
    total = per_code.select(F.sum("revenue")).scalar()
    shaped = per_code.select(
        "winning_code", "revenue", "session_cnt", "purchase_sessions",
        safe_ratio("revenue", "purchase_sessions").alias("revenue_per_purchase"),
        _share("revenue", total).alias("revenue_share"),
    )
    best = top_k(shaped, [F.col("revenue").desc_nulls_last(), F.col("winning_code").asc()], k)
    return best.select(
        "position", "winning_code", "revenue", "session_cnt", "purchase_sessions", "revenue_per_purchase",
        "revenue_share",
    )


def traffic_breakdown(perf: DataFrame, dim: str = "channel") -> DataFrame:
    """Sessions, revenue, revenue share and distinct attributed codes by one traffic dimension."""
    per_channel = perf.groupBy(dim).agg(
        F.sum("session_cnt").cast("bigint").alias("session_cnt"),
        _revenue().alias("revenue"),
        F.count_distinct(F.when(F.col("winning_code") != NOT_ATTRIBUTED, F.col("winning_code"))).alias(
            "distinct_codes"
        ),
    )
    total = perf.select(_revenue()).scalar()
    return per_channel.select(
        dim, "session_cnt", "revenue", _share("revenue", total).alias("revenue_share"), "distinct_codes"
    )


def codes_by_stage(perf: DataFrame) -> DataFrame:
    """Per funnel stage of the winning code: distinct codes, sessions, purchase sessions and revenue.

    Sessions are the once-per-session-day ``session_cnt`` sums, which add up
    across rows, unlike the distinct-session counts of the published rows.
    """
    return perf.groupBy("stage").agg(
        F.count_distinct(F.when(F.col("winning_code") != NOT_ATTRIBUTED, F.col("winning_code"))).alias("distinct_codes"),
        F.sum("session_cnt").cast("bigint").alias("session_cnt"),
        F.sum("purchase_sessions").cast("bigint").alias("purchase_sessions"),
        _revenue().alias("revenue"),
    ).withColumn("conversion", safe_ratio("purchase_sessions", "session_cnt"))


def conversion_by_plan(perf: DataFrame) -> DataFrame:
    """Conversion, units and revenue by channel, plan and payment class."""
    zero = F.lit(0).cast("bigint")
    return perf.groupBy("channel", "plan_type", "payment_class").agg(
        F.coalesce(F.sum("session_cnt"), zero).cast("bigint").alias("session_cnt"),
        F.coalesce(F.sum("purchase_sessions"), zero).cast("bigint").alias("purchase_sessions"),
        F.coalesce(F.sum("units"), zero).cast("bigint").alias("units"),
        _revenue().alias("revenue"),
    ).withColumn("conversion", safe_ratio("purchase_sessions", "session_cnt"))


def daily_trend(perf: DataFrame) -> DataFrame:
    """Daily sessions, purchase sessions, revenue, conversion and revenue per session."""
    zero = F.lit(0).cast("bigint")
    return perf.groupBy("activity_date").agg(
        F.coalesce(F.sum("session_cnt"), zero).cast("bigint").alias("session_cnt"),
        F.coalesce(F.sum("purchase_sessions"), zero).cast("bigint").alias("purchase_sessions"),
        _revenue().alias("revenue"),
    ).select(
        "activity_date", "session_cnt", "purchase_sessions", "revenue",
        safe_ratio("purchase_sessions", "session_cnt").alias("conversion"),
        safe_ratio("revenue", "session_cnt").alias("revenue_per_session"),
    )


def funnel_rates(perf: DataFrame) -> DataFrame:
    """Page-advance, new-revenue and purchase sessions as shares of all sessions (one row)."""
    zero = F.lit(0).cast("bigint")
    sums = perf.agg(
        *[
            F.coalesce(F.sum(c), zero).cast("bigint").alias(c)
            for c in ["session_cnt", "advance_sessions", "new_revenue_sessions", "purchase_sessions"]
        ]
    )
    return sums.select(
        "session_cnt", "advance_sessions", "new_revenue_sessions", "purchase_sessions",
        safe_ratio("advance_sessions", "session_cnt").alias("advance_rate"),
        safe_ratio("new_revenue_sessions", "session_cnt").alias("new_revenue_rate"),
        safe_ratio("purchase_sessions", "session_cnt").alias("purchase_rate"),
    )


def attribution_rate(perf: DataFrame) -> DataFrame:
    """Sessions attributed against not attributed, and each status's share (two rows)."""
    attributed = F.col("winning_code") != NOT_ATTRIBUTED
    zero = F.lit(0).cast("bigint")
    sums = perf.agg(
        F.coalesce(F.sum(F.when(attributed, F.col("session_cnt"))), zero).cast("bigint").alias("attributed"),
        F.coalesce(F.sum(F.when(~attributed, F.col("session_cnt"))), zero).cast("bigint").alias("not_attributed"),
    )
    total = F.col("attributed") + F.col("not_attributed")
    rows = F.array(
        F.struct(F.lit("attributed").alias("status"), F.col("attributed").alias("session_cnt")),
        F.struct(F.lit("not attributed").alias("status"), F.col("not_attributed").alias("session_cnt")),
    )
    return sums.select(F.inline(rows), total.alias("_total")).select(
        "status", "session_cnt",
        F.try_divide(F.col("session_cnt").cast("double") * 100.0, F.col("_total").cast("double")).alias("share"),
    )


def daily_anomalies(perf: DataFrame, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Days whose revenue is below ``low`` or above ``high`` times the mean day."""
    per_day = perf.groupBy("activity_date").agg(_revenue().alias("revenue"))
    mean = per_day.select(F.avg(F.col("revenue").cast("double"))).scalar()
    scored = per_day.withColumn("mean_revenue", mean)
    rev = F.col("revenue").cast("double")
    kind = (
        F.when(F.col("mean_revenue") == 0, F.lit(None))
        .when(rev < F.lit(low) * F.col("mean_revenue"), F.lit("low"))
        .when(rev > F.lit(high) * F.col("mean_revenue"), F.lit("high"))
    )
    return scored.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "activity_date", "revenue", "mean_revenue", "kind"
    )
