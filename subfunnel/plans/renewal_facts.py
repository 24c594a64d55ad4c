"""Renewal facts and summary at full reporting width.

The facts table holds both bases of the renewal report on one key: the bill
date, the basis and 35 product, customer, channel and finance dimensions, with
the ten renewal measures and the twelve columns of the relative calendar (59
columns in all).  The summary labels eight flags and re-aggregates the facts
on 55 keys for the reporting layer.

Plan shape:

* Each kept line gives one entry per basis and date window it falls in: expiring
  by paid-through date (cohort), expiring by billing due date (cash), and
  renewed by renewal date (cash).  All entries are summed in one aggregation.
* Entries are shuffled once, by :data:`PLACE`.  These columns are part of every
  later key, so the labels, the facts and the summary find their rows in place.
  The number of tasks grows with the lines, so each sorts and sums its wide rows
  in memory.
* Customer lookups grow with the customer base.  They are joined to the few key
  columns of the entries, and the labels found go to the entries' tasks as rows of
  their own, from which the entries take them.
* Lookups are reduced to one row per key before joining, so every bill line is
  counted once and the facts' totals agree with the narrow bases.  Fixed
  lookups (products, country map) are broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.functions.columns import (
    category_band,
    first_true_label,
    impute_customer_type,
    impute_region,
    term_qty,
    term_unit,
    two_way_label,
)
from subfunnel.operators.joins import checked_broadcast
from subfunnel.plans import renewals
from subfunnel.plans.enrichment import MIGRATED_CUSTOMER, MIGRATED_SUBSCRIPTION, OTHER, subline_derivation
from subfunnel.sources.sinks import conform_schema

# Labels of the flags pillar_1 .. pillar_5, in priority order, unless a report names them otherwise, and the label of a
# line with none of them set.
PILLAR_LABELS = [f"Pillar {i}" for i in range(1, 6)]
NO_PILLAR = "Not Evaluated"

WIDE_DIMENSIONS = [
    "pillar", "region", "subregion", "country", "customer_type", "auto_renew", "first_expiry",
    "product_group", "product_category", "product_line", "product_version", "product_subline",
    "channel", "term_unit", "term_qty", "bulk", "timing", "reseller_type", "family",
    "payable", "has_revenue", "primary_product",
    "fin_group", "fin_category", "fin_line", "fin_subline", "fin_class", "fin_subclass", "fin_segment",
    "renewal_month", "multi_product_hist", "multi_product_current",
    "migrated_customer", "migrated_subscription", "category_band",
]

CALENDAR_COLUMNS = [
    ("relative_date", "date"), ("relative_week", "date"), ("relative_month", "date"),
    ("date_period", "string"), ("week_period", "string"), ("month_period", "string"),
    ("calendar_date", "date"), ("max_date", "date"), ("anchor_date_week", "date"),
    ("anchor_date_month", "date"), ("max_date_week", "date"), ("max_date_month", "date"),
]

_DIMENSION_TYPES = {
    "auto_renew": "boolean", "first_expiry": "boolean", "bulk": "boolean", "payable": "boolean",
    "has_revenue": "boolean", "primary_product": "boolean", "multi_product_hist": "boolean",
    "multi_product_current": "boolean", "term_qty": "int", "renewal_month": "date",
}

# The declared schema of the published facts table.
FACTS_SCHEMA = (
    [("bill_date", "date"), ("basis", "string")]
    + [(d, _DIMENSION_TYPES.get(d, "string")) for d in WIDE_DIMENSIONS]
    + [(m, "bigint" if m in renewals.QUANTITIES else "decimal(28,2)") for m in renewals.COHORT_MEASURES]
    + CALENDAR_COLUMNS
)

# Flag labels of the summary: (label column, flag column, label when true, label otherwise).
SUMMARY_LABELS = [
    ("first_expiry_label", "first_expiry", "1st Expiry", "2nd-Nth Expiry"),
    ("bulk_label", "bulk", "Bulk", "Non-Bulk"),
    ("payable_label", "payable", "Paid", "Free"),
    ("auto_renew_label", "auto_renew", "Auto", "Manual"),
    ("primary_product_label", "primary_product", "Primary", "Add-on"),
    ("has_revenue_label", "has_revenue", "Paid", "Free"),
    ("multi_product_current_label", "multi_product_current", "True", "False"),
    ("multi_product_hist_label", "multi_product_hist", "True", "False"),
]

# Facts columns kept as summary keys (the two multi-product flags survive only as labels).
SUMMARY_KEYS = (
    ["bill_date"] + [c for c, _ in CALENDAR_COLUMNS] + ["renewal_month", "basis"]
    + [d for d in WIDE_DIMENSIONS if d not in ("renewal_month", "multi_product_hist", "multi_product_current")]
)

# Columns by which entries, facts and summary are dealt out to tasks and files.  Neither is ever NULL.
PLACE = ["bill_date", "pillar"]
LINE_KEY = ["resource_id", "family", "bill_id", "line_number"]
# A line gives about three wide rows, which take some 15 kB while they are labelled and summed.
LINES_PER_TASK = 25_000


@dataclass
class Lookups:
    """Dimension lookups, each with one row per key."""

    products: DataFrame
    subregions: DataFrame
    snapshots: DataFrame
    customers: DataFrame
    migrated_lines: DataFrame
    excluded_customer: int
    pillar_labels: Sequence[str]


def lookups(
    products: DataFrame,
    country_map: DataFrame,
    history: DataFrame,
    current: DataFrame,
    migrations: DataFrame,
    excluded_customer: int,
    current_source: str,
    migration_kinds: Sequence[str] | None = None,
    pillar_labels: Sequence[str] = PILLAR_LABELS,
) -> Lookups:
    """Reduce the dimension inputs to one row per join key.

    A key with conflicting rows (a country code with two subregions, a customer
    snapshot or current state delivered twice with different values) takes the
    largest value, so joining a lookup never multiplies bill lines.  Customer
    snapshots with an exclude reason or of another source type than
    ``current_source`` set no label, nor do migrations of other kinds than
    ``migration_kinds`` (all kinds by default).
    """
    if migration_kinds is not None:
        migrations = migrations.filter(F.col("kind").isin(*migration_kinds))
    reporting = subline_derivation(products).select("product_id", F.col("reporting_subline").alias("l_subline"))
    prod = products.join(reporting, "product_id", "left").groupBy("product_id").agg(
        F.max("fin_group").alias("l_fin_group"), F.max("fin_category").alias("l_fin_category"),
        F.max("fin_line").alias("l_fin_line"), F.max("l_subline").alias("l_fin_subline"),
        F.max("class").alias("l_fin_class"), F.max("subclass").alias("l_fin_subclass"),
        F.max("segment").alias("l_fin_segment"),
    ).withColumnRenamed("product_id", "l_product_id")
    subregions = country_map.groupBy(F.col("country_code").alias("l_country_code")).agg(
        F.max("subregion").alias("l_subregion")
    )
    kept = F.col("snap_end").isNotNull() & F.col("exclude_reason").isNull() & (F.col("source_type") == current_source)
    snapshots = history.filter(kept).groupBy(
        F.col("customer_id").alias("l_snap_customer"), F.col("snap_end").alias("l_snap_end")
    ).agg(F.max("multi_product").alias("l_multi_product_hist"), F.max("category_count").alias("l_category_count"))
    now = current.filter(F.col("source_type") == current_source).groupBy("customer_id").agg(
        F.max("multi_product").alias("l_multi_product_current")
    )
    moved = migrations.select("customer_id").distinct().withColumn("l_migrated", F.lit(True))
    customers = now.join(moved, "customer_id", "full").withColumnRenamed("customer_id", "l_customer")
    lines = migrations.select(
        F.col("resource_id").alias("l_resource"), F.col("family").alias("l_family"),
        F.col("bill_id").alias("l_bill"), F.col("line_number").alias("l_line"),
    ).distinct().withColumn("l_migrated_line", F.lit(True))
    # The fixed lookups are size-checked once here; the customer lookups are
    # aggregates that grow with the business, so they are left to adaptive
    # execution, which broadcasts them only when their measured size is small.
    return Lookups(checked_broadcast(prod), checked_broadcast(subregions), snapshots, customers, lines,
                   excluded_customer, pillar_labels)


def _entries(
    subs: DataFrame, side: str, kind: str, keep: Column, date_col: str, timing_col: str, measures: dict[str, Column], lk: Lookups,
    ignore_type: str | None = None,
) -> DataFrame:
    """One row per kept line: its bill date, dimensions and measures on one bill side, and the keys of the lookups."""

    def c(name: str) -> Column:
        return F.col(f"{side}_{name}")

    ctype = c("customer_type")
    if ignore_type is not None:
        ctype = F.when(ctype == ignore_type, F.lit(None).cast("string")).otherwise(ctype)
    dimensions = {
        "pillar": first_true_label([(c(f"pillar_{i + 1}"), label) for i, label in enumerate(lk.pillar_labels)], NO_PILLAR),
        "region": impute_region(c("region"), ctype),
        "country": c("country"),
        "customer_type": impute_customer_type(ctype, c("region")),
        "auto_renew": F.col("auto_renew"),
        "first_expiry": F.coalesce(F.col("sequence_number") == 1, F.lit(False)),
        "product_group": c("group"),
        "product_category": c("category"),
        "product_line": c("line"),
        "product_version": c("version"),
        "product_subline": c("subline"),
        "channel": c("channel"),
        "term_unit": term_unit(c("term_unit")),
        "term_qty": term_qty(c("term_unit"), c("term_qty")),
        "bulk": c("bulk"),
        "timing": F.col(timing_col),
        "reseller_type": c("reseller_type"),
        "family": F.col("family"),
        "payable": c("payable"),
        "has_revenue": F.coalesce(c("revenue") > 0, F.lit(False)),
        "primary_product": c("primary"),
        "renewal_month": F.trunc("renewal_date", "month"),
    }
    keys = {k: c(k) for k in ("product_id", "country_code", "customer_id", "bill_id", "line_number")}
    keys |= {"resource_id": F.col("resource_id"), "may_be_migrated": F.col("prior_customer_id") != F.lit(lk.excluded_customer)}
    # Amounts keep the type of the lines, which takes less room than that of the sums.
    amounts = {m: measures[m] if m in measures else F.lit(None).cast("int" if m in renewals.QUANTITIES else "decimal(18,2)")
               for m in renewals.COHORT_MEASURES}
    return subs.filter(keep).select(
        F.lit(kind).alias("kind"), F.col(date_col).alias("bill_date"), *[v.alias(n) for n, v in (dimensions | keys | amounts).items()]
    )


def _expiry_entries(subs: DataFrame, lk: Lookups, start: dt.date, as_of: dt.date) -> DataFrame:
    cohort = _entries(subs, "prior", "cohort", renewals.cohort_filter(start, as_of), "paid_through_date", "timing",
                      renewals.cohort_measures(), lk)
    return cohort.unionByName(_entries(subs, "prior", "cash", renewals.cash_expiry_filter(start, as_of), "billing_due_date",
                                       "timing_monthly", renewals.cash_expiry_measures(), lk))


def _receipt_entries(subs: DataFrame, lk: Lookups, start: dt.date, as_of: dt.date) -> DataFrame:
    return _entries(subs, "renewal", "cash", renewals.receipt_filter(start, as_of), "renewal_date", "timing_monthly",
                    renewals.receipt_measures(), lk, renewals.UNEVALUATED_TYPE)


def _customer_labels(entries: DataFrame, lk: Lookups) -> DataFrame:
    """Per :data:`PLACE` and customer of the entries: its current state, and its snapshot ending exactly on the bill date."""
    s, c = lk.snapshots, lk.customers
    keys = entries.select("customer_id", *PLACE).repartition("customer_id", "bill_date").distinct()
    found = keys.join(
        s, (keys["customer_id"] == s["l_snap_customer"]) & (keys["bill_date"] == s["l_snap_end"]), "left"
    ).join(c, keys["customer_id"] == c["l_customer"], "left")
    labels = ["l_multi_product_hist", "l_category_count", "l_multi_product_current", "l_migrated"]
    return found.where(F.coalesce(*[F.col(n).cast("int") for n in labels]).isNotNull()).select(*PLACE, "customer_id", *labels)


def _migrated_labels(entries: DataFrame, lk: Lookups) -> DataFrame:
    """:data:`PLACE`, customer and key of the entries whose bill line was migrated."""
    lines, m = entries.select(*PLACE, "customer_id", *LINE_KEY), lk.migrated_lines
    keys = zip(LINE_KEY, ["l_resource", "l_family", "l_bill", "l_line"])
    return lines.join(m, [lines[k] == m[n] for k, n in keys]).select(*PLACE, "customer_id", *LINE_KEY, "l_migrated_line")


def _tasks(subs: DataFrame) -> int:
    """Number of tasks that share the wide rows of ``subs``.

    It divides the number of shuffle partitions or is a multiple of it, so a table with as many buckets gets each bucket
    from few tasks.
    """
    spark = subs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = max(-(-subs.count() // LINES_PER_TASK), spark.sparkContext.defaultParallelism)
    if needed > buckets:
        return -(-needed // buckets) * buckets
    return next(n for n in range(needed, buckets + 1) if buckets % n == 0)


def _labelled(entries: DataFrame, lk: Lookups, tasks: int) -> DataFrame:
    """Entries with all reporting dimensions, dealt out by :data:`PLACE` to ``tasks`` tasks."""
    rows = entries.unionByName(_customer_labels(entries, lk), allowMissingColumns=True).unionByName(
        _migrated_labels(entries, lk), allowMissingColumns=True
    ).repartition(tasks, *PLACE)
    customer = Window.partitionBy(*PLACE, "customer_id")
    # The rows of one line, as peers in the customer's order: one sort serves both windows.
    line = customer.orderBy(*LINE_KEY).rangeBetween(Window.currentRow, Window.currentRow)
    of_customer = ["l_multi_product_hist", "l_category_count", "l_multi_product_current", "l_migrated"]
    found = rows.withColumn("l_migrated_line", F.max("l_migrated_line").over(line)).withColumns(
        {n: F.max(n).over(customer) for n in of_customer}).where(F.col("kind").isNotNull())
    p, g = lk.products, lk.subregions
    joined = found.join(p, found["product_id"] == p["l_product_id"], "left").join(
        g, found["country_code"] == g["l_country_code"], "left")
    labels = {
        "subregion": F.col("l_subregion"),
        "fin_group": F.col("l_fin_group"),
        "fin_category": F.col("l_fin_category"),
        "fin_line": F.col("l_fin_line"),
        "fin_subline": F.col("l_fin_subline"),
        "fin_class": F.col("l_fin_class"),
        "fin_subclass": F.col("l_fin_subclass"),
        "fin_segment": F.col("l_fin_segment"),
        "multi_product_hist": F.col("l_multi_product_hist"),
        "multi_product_current": F.col("l_multi_product_current"),
        "migrated_customer": two_way_label(F.col("l_migrated") & F.col("may_be_migrated"), MIGRATED_CUSTOMER, OTHER),
        "migrated_subscription": two_way_label(F.col("l_migrated_line"), MIGRATED_SUBSCRIPTION, OTHER),
        "category_band": category_band("l_category_count"),
    }
    return joined.select(
        "kind", "bill_date", *[labels[d].alias(d) if d in labels else found[d] for d in WIDE_DIMENSIONS], *renewals.COHORT_MEASURES)


def _summed(entries: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return entries.groupBy(*keys, *WIDE_DIMENSIONS).agg(*[F.sum(m).cast(renewals._measure_type(m)).alias(m) for m in measures])


def expiry_bases(subs: DataFrame, lk: Lookups, start: dt.date, as_of: dt.date) -> DataFrame:
    """Cohort and cash expiry bases of the expiring side, in one aggregation.

    Returns ``kind`` (``cohort`` or ``cash``), ``bill_date``, the dimensions
    and the union of both measure sets; a measure a kind does not define is
    NULL on its rows.
    """
    return _summed(_labelled(_expiry_entries(subs, lk, start, as_of), lk, _tasks(subs)), ["kind", "bill_date"], renewals.COHORT_MEASURES)


def receipt_base(subs: DataFrame, lk: Lookups, start: dt.date, as_of: dt.date) -> DataFrame:
    """Renewal bills with revenue by renewal date, on their own (renewal-side) dimensions."""
    return _summed(_labelled(_receipt_entries(subs, lk, start, as_of), lk, _tasks(subs)), ["bill_date"], renewals.RECEIPT_MEASURES)


def stacked_facts(subs: DataFrame, lk: Lookups, start: dt.date, as_of: dt.date) -> DataFrame:
    """Cohort basis and aligned cash basis rows on the full reporting key (without calendar columns).

    Cash expiries and receipts with equal keys, NULLs included, share a row;
    there a measure that neither side has is NULL, and one that the cash basis
    does not define is 0.  On the cohort basis missing amounts add 0.
    """
    entries = _expiry_entries(subs, lk, start, as_of).unionByName(_receipt_entries(subs, lk, start, as_of))
    sums = _summed(_labelled(entries, lk, _tasks(subs)), ["kind", "bill_date"], renewals.COHORT_MEASURES)
    cohort = F.col("kind") == "cohort"
    defined = {"expiry_qty", "potential_receipt", *renewals.RECEIPT_MEASURES}
    return sums.select(
        "bill_date", F.when(cohort, renewals.COHORT_BASIS).otherwise(renewals.CASH_BASIS).alias("basis"), *WIDE_DIMENSIONS,
        *[(F.when(cohort, F.coalesce(m, F.lit(0))).otherwise(F.col(m)) if m in defined else F.coalesce(m, F.lit(0)))
          .cast(renewals._measure_type(m)).alias(m) for m in renewals.COHORT_MEASURES],
    )


def renewal_facts(stacked: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stacked bases with the calendar columns of their bill date, in the declared facts schema.

    The join is inner: bill dates outside the calendar are not reported.
    """
    cal = checked_broadcast(calendar)
    dated = stacked.join(cal, stacked["bill_date"] == cal["calendar_date"], "inner")
    return conform_schema(dated, FACTS_SCHEMA)


def renewal_summary(facts: DataFrame) -> DataFrame:
    """Title-case basis, eight flag labels, and the ten measures summed over 55 keys.

    Labels take their false side for NULL flags, so the two multi-product
    flags, kept only as labels, merge their NULL and false rows.
    """
    keyed = facts.select(
        *[F.initcap(F.trim(F.col(k))).alias(k) if k == "basis" else F.col(k) for k in SUMMARY_KEYS],
        *[two_way_label(F.col(flag), yes, no).alias(name) for name, flag, yes, no in SUMMARY_LABELS],
        *renewals.COHORT_MEASURES,
    )
    keys = SUMMARY_KEYS + [name for name, *_ in SUMMARY_LABELS]
    return keyed.groupBy(*keys).agg(
        *[F.sum(m).cast(renewals._measure_type(m)).alias(m) for m in renewals.COHORT_MEASURES]
    )
