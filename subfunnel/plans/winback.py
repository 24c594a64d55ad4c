"""Win-back after cancellation.

For every cancelled subscription, did the same customer buy something new in
the same product family 30 to 60 days later, and did that purchase share the
cancelled line's group, subline, line or version?

The question is an existence test over a date band, so the job never pairs
bill lines with each other.  Both sides are first reduced to distinct
(customer, family, level, value, date) probes; a customer holding a large share
of all rows then contributes at most one probe per day.  The band join runs on
those probes with a date bucket in the key, so each probe meets at most one
band's worth of distinct purchase days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Output flag and the hierarchy column it compares between cancellation and purchase.
LEVELS = [
    ("group_flag", "prior_group"),
    ("subline_flag", "prior_subline"),
    ("line_flag", "prior_line"),
    ("version_flag", "prior_version"),
]

# Product group left out of win-back analysis (compared in lower case).
EXCLUDED_GROUP = "domains"

KEY = ["resource_id", "family", "customer_id", "cancel_date"]


def eligible_lines(subs: DataFrame, excluded_group: str = EXCLUDED_GROUP) -> DataFrame:
    """Primary, non-excluded lines outside the excluded group; a NULL group drops."""
    return subs.filter(
        F.col("prior_exclude_reason").isNull()
        & (F.col("prior_primary") == F.lit(True))
        & (F.lower(F.col("prior_group")) != F.lit(excluded_group))
    )


def new_purchases(lines: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """First bills of new purchases from ``start`` to the day before ``as_of``."""
    return lines.filter(
        (F.col("prior_purchase_kind") == "New Purchase")
        & (F.col("sequence_number") == 1)
        & F.col("purchase_date").between(F.lit(start), F.lit(as_of - dt.timedelta(days=1)))
    )


def unsupported_flags(flags: DataFrame, subs: DataFrame, start: dt.date, as_of: dt.date, lo: int = 30, hi: int = 60) -> DataFrame:
    """Rows of a published win-back table flagged as rebuys for which no qualifying purchase exists.

    Purchases are reduced to one row per customer, family and day, so a customer with very many lines meets each
    cancellation at most once a day.
    """
    f = flags.filter(F.col("rebuy_flag") == 1)
    b = new_purchases(eligible_lines(subs), start, as_of).select(
        F.col("prior_customer_id").alias("buyer"), F.col("family").alias("bought"), "purchase_date").distinct()
    in_band = F.col("purchase_date").between(F.date_add("cancel_date", lo), F.date_add("cancel_date", hi))
    return f.join(b, (F.col("customer_id") == F.col("buyer")) & (F.col("family") == F.col("bought")) & in_band, "left_anti")


def _stack_levels(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and level: the overall level with an empty value, then each hierarchy level."""
    entries = [F.struct(F.lit("rebuy").alias("level"), F.lit("").alias("value"))] + [
        F.struct(F.lit(flag).alias("level"), F.col(column).alias("value")) for flag, column in LEVELS
    ]
    return df.select(*keep, F.inline(F.array(*entries)))


def winback_flags(
    subs: DataFrame,
    start: dt.date,
    as_of: dt.date,
    lo: int = 30,
    hi: int = 60,
    excluded_group: str = EXCLUDED_GROUP,
) -> DataFrame:
    """One row per distinct (resource, family, customer, cancel date) with rebuy and level flags.

    Cancellations run from ``start`` to ``as_of - hi``; new first-bill purchases
    from ``start`` to ``as_of - 1``.  A purchase matches a cancellation when
    customer and family are equal and it falls ``lo`` to ``hi`` days after it.
    """
    eligible = eligible_lines(subs, excluded_group).select(
        "resource_id", "family", F.col("prior_customer_id").alias("customer_id"),
        "cancel_date", "purchase_date", "prior_purchase_kind", "sequence_number",
        *[c for _, c in LEVELS],
    )
    cancels = eligible.filter(F.col("cancel_date").between(F.lit(start), F.lit(as_of - dt.timedelta(days=hi))))
    buys = new_purchases(eligible, start, as_of)

    width = hi - lo + 1
    epoch = F.lit(dt.date(1970, 1, 1))
    probe_keys = ["customer_id", "family", "level", "value"]

    cancel_levels = _stack_levels(cancels, ["resource_id", "family", "customer_id", "cancel_date"])
    probes = (
        cancel_levels.select(*probe_keys, "cancel_date")
        .filter(F.col("customer_id").isNotNull() & F.col("family").isNotNull() & F.col("value").isNotNull())
        .distinct()
        .withColumn(
            "bucket",
            F.explode(
                F.array_distinct(
                    F.array(
                        F.floor(F.datediff(F.date_add("cancel_date", lo), epoch) / width),
                        F.floor(F.datediff(F.date_add("cancel_date", hi), epoch) / width),
                    )
                )
            ),
        )
    )
    hits = (
        _stack_levels(buys, ["customer_id", "family", "purchase_date"])
        .filter(F.col("customer_id").isNotNull() & F.col("family").isNotNull() & F.col("value").isNotNull())
        .select(*probe_keys, "purchase_date")
        .distinct()
        .withColumn("bucket", F.floor(F.datediff("purchase_date", epoch) / width))
    )
    p, h = probes.alias("p"), hits.alias("h")
    cond = [F.col(f"p.{k}") == F.col(f"h.{k}") for k in probe_keys + ["bucket"]] + [
        F.col("h.purchase_date").between(F.date_add(F.col("p.cancel_date"), lo), F.date_add(F.col("p.cancel_date"), hi))
    ]
    matched = (
        p.join(h, cond, "inner")
        .select(*[F.col(f"p.{k}") for k in probe_keys], F.col("p.cancel_date"))
        .distinct()
        .withColumn("matched", F.lit(1))
    )

    flagged = cancel_levels.join(matched, probe_keys + ["cancel_date"], "left")
    flag_cols = [("rebuy_flag", "rebuy")] + [(flag, flag) for flag, _ in LEVELS]
    return flagged.groupBy(*KEY).agg(
        *[
            F.max(F.when((F.col("level") == level) & (F.col("matched") == 1), 1).otherwise(0)).cast("int").alias(name)
            for name, level in flag_cols
        ]
    )


def winback_rate(flags: DataFrame, by: Sequence[str] = ("family",)) -> DataFrame:
    """Cancellations, rebuys, rebuy rate and cancellations per customer by ``by`` (one row overall when empty)."""
    return flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.coalesce(F.sum("rebuy_flag"), F.lit(0)).cast("bigint").alias("rebuys"),
        F.count_distinct("customer_id").alias("customers"),
    ).select(
        *by, "cancellations", "rebuys", "customers",
        F.try_divide(F.col("rebuys").cast("double"), F.col("cancellations").cast("double")).alias("rebuy_rate"),
        F.try_divide(F.col("cancellations").cast("double"), F.col("customers").cast("double")).alias(
            "cancellations_per_customer"
        ),
    )


def winback_monthly_trend(flags: DataFrame) -> DataFrame:
    """Cancellations, rebuys and rebuy rate by month of cancellation."""
    return flags.groupBy(F.trunc("cancel_date", "month").alias("cancel_month")).agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.sum("rebuy_flag").cast("bigint").alias("rebuys"),
    ).withColumn("rebuy_rate", F.try_divide(F.col("rebuys").cast("double"), F.col("cancellations").cast("double")))


def winback_loyalty(flags: DataFrame) -> DataFrame:
    """How rebuys split across hierarchy levels, and how many changed group."""
    sums = flags.agg(
        F.coalesce(F.sum("rebuy_flag"), F.lit(0)).cast("bigint").alias("rebuys"),
        *[F.coalesce(F.sum(flag), F.lit(0)).cast("bigint").alias(flag) for flag, _ in LEVELS],
    )
    shares = [
        F.try_divide(F.col(flag).cast("double"), F.col("rebuys").cast("double")).alias(flag.replace("_flag", "_share"))
        for flag, _ in LEVELS
    ]
    return sums.select(
        "rebuys", *shares, (F.col("rebuys") - F.col("group_flag")).cast("bigint").alias("switched_group")
    )


def winback_product_flows(subs: DataFrame, start: dt.date, as_of: dt.date, lo: int = 30, hi: int = 60) -> DataFrame:
    """Which product lines win-back customers leave and which they return to, with the revenue of the new purchases.

    Each returning purchase counts once and is credited to the latest matching
    cancellation (the least product line among several of that day).  Both sides
    meet as distinct customer days, so a customer with very many lines adds at
    most one row a day; a date bucket in the key bounds the days compared.
    """
    eligible = eligible_lines(subs).filter("prior_customer_id IS NOT NULL AND family IS NOT NULL")
    who, width = ["prior_customer_id", "family"], hi - lo + 1
    epoch = F.lit(dt.date(1970, 1, 1))
    left = eligible.filter(F.col("cancel_date").between(F.lit(start), F.lit(as_of - dt.timedelta(days=hi)))).groupBy(
        *who, "cancel_date").agg(F.min(F.struct(F.col("prior_line").isNull().alias("unnamed"), "prior_line")).alias("line"))
    buys = new_purchases(eligible, start, as_of).dropDuplicates(["prior_bill_id", "prior_line_number"]).select(
        *who, "purchase_date", F.col("prior_line").alias("bought_line"), "prior_revenue")

    def bucket(day: Column) -> Column:
        return F.floor(F.datediff(day, epoch) / width)

    days = buys.select(*who, "purchase_date").distinct().withColumn("bucket", F.explode(F.array_distinct(F.array(
        bucket(F.date_sub("purchase_date", hi)), bucket(F.date_sub("purchase_date", lo))))))
    band = F.datediff("purchase_date", "cancel_date").between(lo, hi)
    credited = days.join(left.withColumn("bucket", bucket(F.col("cancel_date"))), [*who, "bucket"]).filter(band).groupBy(
        *who, "purchase_date").agg(F.max_by("line.prior_line", "cancel_date").alias("left_line"))
    flows = buys.join(credited, [*who, "purchase_date"]).groupBy("family", "left_line", "bought_line").agg(
        F.count(F.lit(1)).alias("returns"), F.coalesce(F.sum("prior_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return flows.withColumn("share", F.col("returns") / F.sum("returns").over(Window.partitionBy("family", "left_line")))
