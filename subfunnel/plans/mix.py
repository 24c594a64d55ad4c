"""Relative calendar, baseline mix, period actuals and the fixed-mix report.

The fixed-mix report sets each period's actual renewals and expiries beside
totals over one fixed baseline period, per (basis, family, region).  Periods
are days, Sunday-start weeks or months, aligned across years by the relative
calendar so the current year lines up with the two before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.dates import is_month_end, month_start, saturday_on_or_before, week_start
from subfunnel.operators.joins import checked_broadcast

CURRENT = "Current Year"
MIX_DIMENSIONS = ["basis", "family", "region"]
GRAINS = {
    "Daily": ("relative_date", "date_period"),
    "Weekly": ("relative_week", "week_period"),
    "Monthly": ("relative_month", "month_period"),
}
ACTUALS = [("revenue", "renewal_revenue"), ("product_months", "renewal_month_qty"),
           ("renewals", "renewal_qty"), ("expiries", "expiry_qty")]
BASELINES = [("baseline_revenue", "renewal_revenue"), ("baseline_product_months", "renewal_month_qty"),
             ("baseline_renewals", "renewal_qty"), ("baseline_expiries", "expiry_qty")]
# Days before the last full week's Saturday that the weekly view reaches back.
WEEKLY_LOOKBACK_DAYS = 91


def _label(k: Column) -> Column:
    return F.when(k == 0, F.lit(CURRENT)).otherwise(F.concat(F.lit("Prior Year ("), k.cast("string"), F.lit(")")))


def earliest_bill_date(subs: DataFrame) -> Column:
    """Scalar subquery: the earliest due, paid-through or renewal date of the bill lines."""
    return subs.select(
        F.least(F.min("billing_due_date"), F.min("paid_through_date"), F.min("renewal_date"))
    ).scalar()


def relative_calendar(spark: SparkSession, start: Column | dt.date, as_of: dt.date) -> DataFrame:
    """One row per date from ``start`` to yesterday (``as_of - 1``) in the current or two prior years.

    Days and weeks of earlier years are shifted by whole multiples of 364 days
    (52 weeks, keeping weekdays); months by whole years.
    """
    max_date = F.lit(as_of - dt.timedelta(days=1))
    start_col = start if isinstance(start, Column) else F.lit(start)
    days = spark.range(1).select(
        F.explode(F.when(start_col <= max_date, F.sequence(start_col, F.greatest(start_col, max_date)))).alias("calendar_date"))
    d = F.col("calendar_date")
    k_day = F.floor(F.datediff(max_date, d) / 364)
    k_week = F.floor(F.datediff(week_start(max_date), week_start(d)) / 364)
    months = (F.year(max_date) - F.year(d)) * 12 + F.month(max_date) - F.month(d)
    k_month = F.floor(months / 12)
    next_day = F.date_add(max_date, 1)
    cal = days.select(
        "calendar_date",
        max_date.alias("max_date"),
        F.date_add(d, (k_day * 364).cast("int")).alias("relative_date"),
        F.date_add(week_start(d), (k_week * 364).cast("int")).alias("relative_week"),
        F.add_months(month_start(d), (k_month * 12).cast("int")).alias("relative_month"),
        _label(k_day).alias("date_period"),
        _label(k_week).alias("week_period"),
        _label(k_month).alias("month_period"),
        F.when(F.dayofweek(max_date) == 7, next_day).otherwise(week_start(max_date)).alias("anchor_date_week"),
        F.when(is_month_end(max_date), next_day).otherwise(month_start(max_date)).alias("anchor_date_month"),
        saturday_on_or_before(max_date).alias("max_date_week"),
        F.when(is_month_end(max_date), next_day).otherwise(month_start(max_date)).alias("max_date_month"),
    )
    kept = [CURRENT, "Prior Year (1)", "Prior Year (2)"]
    return cal.filter(
        F.col("date_period").isin(*kept) | F.col("week_period").isin(*kept) | F.col("month_period").isin(*kept)
    )


def _sums(pairs, zero_when_empty: bool) -> list[Column]:
    out = []
    for name, src in pairs:
        kind = "decimal(28,2)" if "revenue" in name else "bigint"
        total = F.sum(src)
        out.append((F.coalesce(total, F.lit(0)) if zero_when_empty else total).cast(kind).alias(name))
    return out


def baseline_mix(facts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Baseline totals over ``[lo, hi]`` per (basis, family, region); empty sums are 0."""
    return (
        facts.filter(F.col("bill_date").between(F.lit(lo), F.lit(hi)))
        .groupBy(*MIX_DIMENSIONS)
        .agg(*_sums(BASELINES, zero_when_empty=True))
    )


def period_actuals(facts: DataFrame, calendar: DataFrame, grains: Sequence[str] = tuple(GRAINS)) -> DataFrame:
    """Actual measures per period of each grain, for the current and prior year."""
    cal = checked_broadcast(calendar)
    dated = facts.join(cal, facts["bill_date"] == cal["calendar_date"], "inner")
    parts = []
    for grain in grains:
        period_col, label_col = GRAINS[grain]
        kept = dated.filter(F.col(label_col).isin(CURRENT, "Prior Year (1)"))
        if grain == "Daily":
            earliest = kept.select(F.min("bill_date")).scalar()
            kept = kept.filter(F.col(period_col) > earliest)
        elif grain == "Weekly":
            kept = kept.filter(F.col(period_col) > F.date_sub(F.col("max_date_week"), WEEKLY_LOOKBACK_DAYS))
        parts.append(
            kept.groupBy(
                F.lit(grain).alias("grain"), F.col(period_col).alias("period"), F.col(label_col).alias("period_label"),
                *MIX_DIMENSIONS,
            ).agg(*_sums(ACTUALS, zero_when_empty=False))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fixed_mix(actuals: DataFrame, baseline: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Actual cells beside whole-period baseline totals, with zero rows for missing cells.

    A filler row (zero actuals) survives the final all-zero filter only when it
    meets a baseline row with some non-zero measure, and a baseline row with a
    NULL dimension never matches.  So the grid is built from the observed
    periods of each grain and the matchable non-zero baseline combinations
    only; every row it produces is a row of the result.  The periods of a grain
    are bounded by the calendar (at most a few hundred), so they are broadcast.
    """
    b = baseline.alias("b")
    cells = actuals.alias("a").join(
        b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in MIX_DIMENSIONS], "left"
    ).select(
        "a.grain", "a.period", "a.period_label", *[F.col(f"a.{k}") for k in MIX_DIMENSIONS],
        *[F.col(f"a.{n}") for n, _ in ACTUALS],
        *[F.coalesce(F.col(f"b.{n}"), F.lit(0)).cast("decimal(28,2)" if "revenue" in n else "bigint").alias(n)
          for n, _ in BASELINES],
    )
    nonzero = " OR ".join(f"coalesce({n}, 0) <> 0" for n, _ in BASELINES)
    matchable = baseline.filter(" AND ".join(f"{k} IS NOT NULL" for k in MIX_DIMENSIONS)).filter(nonzero)
    periods = checked_broadcast(actuals.select("grain", "period", "period_label").distinct())
    combos = matchable.select(
        F.explode(F.array(*[F.lit(g) for g in GRAINS])).alias("grain"), *MIX_DIMENSIONS,
        *[n for n, _ in BASELINES],
    )
    grid = combos.join(periods, "grain")
    fillers = grid.join(
        actuals.select("grain", "period", "period_label", *MIX_DIMENSIONS),
        ["grain", "period", "period_label", *MIX_DIMENSIONS],
        "left_anti",
    ).select(
        "grain", "period", "period_label", *MIX_DIMENSIONS,
        *[F.lit(0).cast("decimal(28,2)" if "revenue" in n else "bigint").alias(n) for n, _ in ACTUALS],
        *[n for n, _ in BASELINES],
    )
    measures = [n for n, _ in ACTUALS] + [n for n, _ in BASELINES]
    keep = " OR ".join(f"coalesce({m}, 0) <> 0" for m in measures)
    return cells.unionByName(fillers).filter(keep).withColumn(
        "baseline_label", F.lit(f"{lo.isoformat()} to {hi.isoformat()}")
    )


def fixed_mix_rate(mix: DataFrame) -> DataFrame:
    """Renewals over actual expiries and over baseline expiries per grain, period and basis.

    This is not a mix-weighted rate; baseline values are summed as they stand on each row.
    """
    sums = mix.groupBy("grain", "period", "period_label", F.lower("basis").alias("basis")).agg(
        F.sum("renewals").cast("bigint").alias("renewals"),
        F.sum("expiries").cast("bigint").alias("expiries"),
        F.sum("baseline_expiries").cast("bigint").alias("baseline_expiries"),
    )
    return sums.withColumn(
        "actual_rate", F.try_divide(F.col("renewals").cast("double"), F.col("expiries").cast("double"))
    ).withColumn(
        "baseline_rate", F.try_divide(F.col("renewals").cast("double"), F.col("baseline_expiries").cast("double"))
    )


def mix_adjusted_rate(actuals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Renewal rate per period with the family and region mix held at the baseline period, beside the actual rate.

    Each (family, region) cell of a period counts with its expiries of the
    baseline period, so two years compare by their rates alone: if all weighted
    cells share one rate, that is the adjusted rate under any mix.  A cell
    without baseline expiries weighs nothing; ``weight_covered`` tells which
    share of the baseline's expiries the cells of the period stand for.
    """
    weighted = baseline.filter(F.col("baseline_expiries") > 0)
    whole = weighted.groupBy("basis").agg(F.sum("baseline_expiries").alias("whole")).alias("t")
    a, w = actuals.alias("a"), weighted.alias("w")
    counts = F.col("a.expiries") > 0
    weight = F.when(counts, F.col("w.baseline_expiries"))
    rate = F.when(counts, F.coalesce("a.renewals", F.lit(0)) / F.col("a.expiries"))
    key = ["grain", "period", "period_label", "basis"]
    sums = a.join(w, [F.col(f"a.{k}") == F.col(f"w.{k}") for k in MIX_DIMENSIONS], "left").groupBy(
        *[F.col(f"a.{k}") for k in key]
    ).agg(
        F.sum("a.renewals").alias("renewals"), F.sum("a.expiries").alias("expiries"),
        F.sum(weight).alias("weight"), F.sum(weight * rate).alias("weighted_rates"),
    ).alias("s")
    return sums.join(whole, F.col("s.basis") == F.col("t.basis"), "left").select(
        *[F.col(f"s.{k}") for k in key], "renewals", "expiries",
        F.try_divide(F.col("renewals").cast("double"), F.col("expiries").cast("double")).alias("actual_rate"),
        F.try_divide(F.col("weighted_rates"), F.col("weight").cast("double")).alias("mix_adjusted_rate"),
        (F.coalesce("weight", F.lit(0)) / F.col("whole")).alias("weight_covered"),
    )
