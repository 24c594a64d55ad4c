"""Renewal outlook: retention curve, forecast, receipt bridge and the drivers of a change in rate.

All four reduce the bill lines to their reporting key first, so what is joined
or ordered afterwards is a small table of segments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.plans import renewals

MONEY = "decimal(28,2)"


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _total(value: str | Column, kind: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def retention_curve(subs: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Share of newly bought subscriptions that survive each renewal, by month of purchase and family.

    A resource belongs to the month and family of its first line (number 1;
    the earliest purchase, then the least family, if there are several).
    ``survival`` is the running product of the renewal rates up to a line
    number.  One aggregation reduces each resource to the numbers it expired
    and renewed at, so repeated lines change nothing and a reseller's many lines
    meet partially aggregated.
    """
    lines = subs.filter(renewals.cohort_filter(start, as_of) & (F.col("sequence_number") >= 1))
    first = F.struct("purchase_date", F.col("family").isNull().alias("unnamed"), "family")
    renewed = F.col("renewal_purchase_kind") == "Renewal"
    resources = lines.groupBy("resource_id").agg(
        F.min(F.when(F.col("sequence_number") == 1, first)).alias("first"),
        F.collect_set("sequence_number").alias("expired_at"),
        F.collect_set(F.when(renewed, F.col("sequence_number"))).alias("renewed_at"),
    ).filter("first IS NOT NULL")
    steps = resources.select(
        F.trunc("first.purchase_date", "month").alias("cohort_month"), F.col("first.family").alias("family"),
        "renewed_at", F.explode("expired_at").alias("sequence_number"),
    )
    key = ["cohort_month", "family", "sequence_number"]
    rates = steps.groupBy(*key).agg(
        F.count(F.lit(1)).alias("expired"),
        F.count_if(F.array_contains("renewed_at", F.col("sequence_number"))).alias("renewed"),
    ).withColumn("renewal_rate", F.col("renewed") / F.col("expired"))
    so_far = Window.partitionBy("cohort_month", "family").orderBy("sequence_number")
    return rates.select(*key, "expired", "renewed", "renewal_rate", F.product("renewal_rate").over(so_far).alias("survival"))


def renewal_forecast(
    base: DataFrame, past_start: dt.date, past_end: dt.date, as_of: dt.date, until: dt.date
) -> DataFrame:
    """Expected renewals and receipts of lines that expire after ``as_of``, by month, family and term.

    ``base`` holds :func:`subfunnel.plans.renewals.cohort_base` rows covering
    both periods.  A segment (family and term unit, NULL being a value) renews
    at its rate of ``[past_start, past_end]``, or at the rate of all past lines
    if it had no expiries then.  Renewals recorded on coming lines play no part.
    """
    segment = ["family", "term_unit"]
    past = base.filter(F.col("paid_through_date").between(F.lit(past_start), F.lit(past_end)))
    sums = {"e": "expiry_qty", "r": "renewal_qty", "p": "potential_receipt", "c": "renewal_receipt"}
    by_segment = past.groupBy(*segment).agg(*[F.sum(m).alias(k) for k, m in sums.items()])
    overall = by_segment.agg(*[F.sum(k).alias(f"all_{k}") for k in sums])

    def rate(done: str, due: str) -> Column:
        """The segment's ratio, else that of all past lines, else NULL."""
        def of(prefix: str) -> Column:
            return F.when(F.col(prefix + due) > 0, _ratio(F.coalesce(prefix + done, F.lit(0)), F.col(prefix + due)))

        return F.coalesce(of(""), of("all_"))

    coming = base.filter((F.col("paid_through_date") > F.lit(as_of)) & (F.col("paid_through_date") <= F.lit(until)))
    due = coming.groupBy(F.trunc("paid_through_date", "month").alias("month"), *segment).agg(
        _total("expiry_qty", "bigint").alias("expiry_qty"), _total("potential_receipt", MONEY).alias("potential_receipt"))
    d, s = due.alias("d"), by_segment.alias("s")
    matched = d.join(s, [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in segment], "left")
    # One row of totals beside every segment.
    rated = matched.join(F.broadcast(overall)).select(
        "d.month", *[F.col(f"d.{k}") for k in segment], "d.expiry_qty", "d.potential_receipt",
        rate("r", "e").alias("renewal_rate"), rate("c", "p").alias("receipt_retention"))
    return rated.withColumns({
        "expected_renewals": F.col("expiry_qty") * F.col("renewal_rate"),
        "expected_receipt": F.col("potential_receipt").cast("double") * F.col("receipt_retention"),
    })


def receipt_bridge(subs: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """From expected to received amounts by month and family: what was lost, lowered and raised.

    Per row, ``expected - lost - lowered + raised = received``.  Gross retention
    leaves raises out, net retention counts them.
    """
    renewed = F.coalesce(F.col("renewal_purchase_kind") == "Renewal", F.lit(False))
    expected = F.coalesce("expected_receipt", F.lit(0))
    received = F.when(renewed, F.coalesce("renewal_receipt", F.lit(0))).otherwise(F.lit(0))
    change = received - expected
    amounts = {
        "expected": expected,
        "lost": F.when(~renewed, expected),
        "lowered": F.when(renewed & (change < 0), -change),
        "raised": F.when(renewed & (change > 0), change),
        "received": received,
    }
    sums = subs.filter(renewals.cohort_filter(start, as_of)).groupBy(
        F.trunc("paid_through_date", "month").alias("month"), "family"
    ).agg(*[_total(amount, MONEY).alias(name) for name, amount in amounts.items()])
    return sums.withColumns({
        "gross_retention": _ratio(F.col("expected") - F.col("lost") - F.col("lowered"), F.col("expected")),
        "net_retention": _ratio(F.col("received"), F.col("expected")),
    })


def change_drivers(
    facts: DataFrame, prior_lo: dt.date, prior_hi: dt.date, lo: dt.date, hi: dt.date
) -> DataFrame:
    """What each family and region adds to the change in renewal rate from the prior to the current period.

    ``rate_effect`` is the change of the segment's own rate at its mean share of
    expiries, ``mix_effect`` the change of its share times how far its mean
    rate lies from the overall one.  Over all segments both add up to the change
    in the overall rate.  A segment missing in one period takes its rate from
    the other one, so it only has a mix effect.  ``facts`` are cohort-basis rows.
    """
    segment = ["family", "region"]
    periods = {"p": (prior_lo, prior_hi), "c": (lo, hi)}

    def period_sum(measure: str, bounds: tuple[dt.date, dt.date]) -> Column:
        inside = F.col("bill_date").between(F.lit(bounds[0]), F.lit(bounds[1]))
        return _total(F.when(inside, F.col(measure)), "bigint")

    sums = facts.groupBy(*segment).agg(
        *[period_sum(m, bounds).alias(f"{k}_{n}") for k, bounds in periods.items()
          for n, m in (("expiries", "expiry_qty"), ("renewals", "renewal_qty"))])
    # Without expiries a segment is absent from a period, renewals included.
    present = sums.select(*segment, *[
        F.when(F.col(f"{k}_expiries") > 0, F.col(f"{k}_{n}")).otherwise(F.lit(0)).alias(f"{k}_{n}")
        for k in periods for n in ("expiries", "renewals")
    ]).filter("p_expiries > 0 OR c_expiries > 0")
    overall = present.agg(*[F.sum(f"{k}_{n}").alias(f"all_{k}_{n}") for k in periods for n in ("expiries", "renewals")])
    rates = present.join(F.broadcast(overall)).withColumns(
        {f"{k}_rate": _ratio(F.col(f"{k}_renewals"), F.col(f"{k}_expiries")) for k in periods}
        | {f"{k}_share": _ratio(F.col(f"{k}_expiries"), F.col(f"all_{k}_expiries")) for k in periods}
        | {f"{k}_overall": _ratio(F.col(f"all_{k}_renewals"), F.col(f"all_{k}_expiries")) for k in periods})
    p_rate, c_rate = F.coalesce("p_rate", "c_rate"), F.coalesce("c_rate", "p_rate")
    mean_overall = (F.col("p_overall") + F.col("c_overall")) / 2
    return rates.select(
        *segment, F.col("p_expiries").alias("prior_expiries"), F.col("p_renewals").alias("prior_renewals"),
        F.col("c_expiries").alias("expiries"), F.col("c_renewals").alias("renewals"),
        ((c_rate - p_rate) * (F.col("p_share") + F.col("c_share")) / 2).alias("rate_effect"),
        ((F.col("c_share") - F.col("p_share")) * ((p_rate + c_rate) / 2 - mean_overall)).alias("mix_effect"))
