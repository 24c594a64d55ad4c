"""Renewal analytics: expiries and renewals on a cohort basis and a cash basis.

* Cohort basis: expiring lines by paid-through date, with the renewals they
  eventually got (:func:`cohort_base`, reduced by :func:`cohort_basis`).
* Cash basis: expiries by billing due date (:func:`cash_expiry_base`) set
  beside renewal bills by renewal date (:func:`receipt_base`), aligned on
  shared dimensions by :func:`cash_basis` (or :func:`cash_basis_union`).

One builder (:func:`_base`) serves the three bases: a date filter, derived
dimensions, and a grouped sum.  Every base aggregates before anything is
joined, so the only shuffles move partial aggregates keyed by date and
dimensions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.columns import impute_customer_type, impute_region, term_qty, term_unit

DIMENSIONS = ["family", "region", "customer_type", "term_unit", "term_qty"]
BASIS_KEY = ["bill_date"] + DIMENSIONS

# Line whose non-payable expiries count zero on the cash basis.
NON_PAYABLE_LINE = "Websites and Marketing"
# Renewal-side customer type that means "not known yet".
UNEVALUATED_TYPE = "Not Evaluated"

COHORT_MEASURES = [
    "expiry_qty", "renewal_qty", "ontime_renewal_qty", "renewal_month_qty", "renewal_revenue", "renewal_receipt",
    "ontime_renewal_receipt", "potential_receipt", "renewal_list_price", "renewal_revenue_cc",
]
CASH_MEASURES = [
    "expiry_qty", "potential_receipt", "renewal_qty", "ontime_renewal_qty", "renewal_month_qty", "renewal_revenue",
    "renewal_receipt", "ontime_renewal_receipt", "renewal_list_price", "renewal_revenue_cc",
]
RECEIPT_MEASURES = [
    "renewal_qty", "renewal_month_qty", "renewal_revenue", "renewal_receipt", "renewal_list_price",
    "renewal_revenue_cc",
]
QUANTITIES = {"expiry_qty", "renewal_qty", "ontime_renewal_qty", "renewal_month_qty"}

COHORT_BASIS = "cohort basis"
CASH_BASIS = "cash basis"


def _measure_type(name: str) -> str:
    return "bigint" if name in QUANTITIES else "decimal(28,2)"


def side_dimensions(side: str, ignore_type: str | None = None) -> list[Column]:
    """Family, imputed region and customer type, and the normalised term of one bill side.

    Region and type are both imputed from the raw values of the other, so a
    line missing both keeps a NULL type.
    """
    ctype = F.col(f"{side}_customer_type")
    if ignore_type is not None:
        ctype = F.when(ctype == ignore_type, F.lit(None).cast("string")).otherwise(ctype)
    region = F.col(f"{side}_region")
    return [
        F.col("family"),
        impute_region(region, ctype).alias("region"),
        impute_customer_type(ctype, region).alias("customer_type"),
        term_unit(f"{side}_term_unit").alias("term_unit"),
        term_qty(f"{side}_term_unit", f"{side}_term_qty").alias("term_qty"),
    ]


def _base(
    rows: DataFrame, date_col: str, dims: Sequence[Column], measures: dict[str, Column],
    names: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    grouped = rows.groupBy(F.col(date_col), *dims).agg(
        *[F.sum(expr).cast(_measure_type(name)).alias(name) for name, expr in measures.items()]
    )
    return grouped.select(date_col, *names, *measures.keys())


def _between(c: str, start: dt.date, as_of: dt.date) -> Column:
    return F.col(c).between(F.lit(start), F.lit(as_of))


def cohort_filter(start: dt.date, as_of: dt.date) -> Column:
    """Kept expiring lines paid through a date of ``[start, as_of]``."""
    return _between("paid_through_date", start, as_of) & F.col("prior_exclude_reason").isNull()


def cohort_measures() -> dict[str, Column]:
    """Per-line cohort measures: renewal amounts count only lines renewed as Renewal."""
    renewed = F.col("renewal_purchase_kind") == "Renewal"
    on_time = renewed & (F.col("on_time") == F.lit(True))

    def when(cond: Column, c: str) -> Column:
        return F.when(cond, F.col(c)).otherwise(F.lit(0))

    return {
        "expiry_qty": F.col("expiry_qty"),
        "renewal_qty": when(renewed, "renewal_qty"),
        "ontime_renewal_qty": when(on_time, "renewal_qty"),
        "renewal_month_qty": when(renewed, "renewal_month_qty"),
        "renewal_revenue": when(renewed, "renewal_revenue"),
        "renewal_receipt": when(renewed, "renewal_receipt"),
        "ontime_renewal_receipt": when(on_time, "renewal_receipt"),
        "potential_receipt": F.col("expected_receipt"),
        "renewal_list_price": when(renewed, "renewal_list_price"),
        "renewal_revenue_cc": when(renewed, "renewal_revenue_cc"),
    }


def cash_expiry_filter(start: dt.date, as_of: dt.date) -> Column:
    """Kept expiring lines billed (due) on a date of ``[start, as_of]``."""
    return _between("billing_due_date", start, as_of) & F.col("prior_exclude_reason").isNull()


def cash_expiry_measures() -> dict[str, Column]:
    """Trial conversions count their original quantity; non-payable lines of one
    product line count 0 (an unknown payable flag counts in full)."""
    expiry = (
        F.when(F.col("bill_type") == "Trial Conversion", F.col("original_expiry_qty"))
        .when((F.col("prior_line") == NON_PAYABLE_LINE) & (F.col("prior_payable") == F.lit(False)), F.lit(0))
        .otherwise(F.col("expiry_qty"))
    )
    return {"expiry_qty": expiry, "potential_receipt": F.col("expected_receipt")}


def receipt_filter(start: dt.date, as_of: dt.date) -> Column:
    """Kept renewal bills with non-zero revenue, renewed on a date of ``[start, as_of]``."""
    return (
        _between("renewal_date", start, as_of)
        & F.col("renewal_exclude_reason").isNull()
        & F.col("renewal_revenue").isNotNull()
        & (F.col("renewal_revenue") != 0)
    )


def receipt_measures() -> dict[str, Column]:
    """Per-bill renewal measures: bills of another purchase kind than Renewal, and missing amounts, add 0."""
    renewed = F.col("renewal_purchase_kind") == "Renewal"
    return {m: F.coalesce(F.when(renewed, F.col(m)), F.lit(0)) for m in RECEIPT_MEASURES}


def cohort_base(subs: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Expiring lines by paid-through date, with renewal measures of lines renewed as Renewal."""
    rows = subs.filter(cohort_filter(start, as_of))
    return _base(rows, "paid_through_date", side_dimensions("prior"), cohort_measures())


def cash_expiry_base(subs: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Expiring lines by billing due date, on the cash basis."""
    rows = subs.filter(cash_expiry_filter(start, as_of))
    return _base(rows, "billing_due_date", side_dimensions("prior"), cash_expiry_measures())


def receipt_base(subs: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Renewal bills with revenue by renewal date, described by their own (renewal-side) attributes."""
    rows = subs.filter(receipt_filter(start, as_of))
    return _base(rows, "renewal_date", side_dimensions("renewal", UNEVALUATED_TYPE), receipt_measures())


def _zero(name: str) -> Column:
    return F.lit(0).cast(_measure_type(name)).alias(name)


def cash_basis(expiries: DataFrame, receipts: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Full outer alignment of expiries and renewals on date and dimensions.

    Keys match by plain equality, so a row with a NULL key never matches and
    both sides appear unmatched; keys then take the expiry side's value, else
    the renewal side's, and rows are regrouped.  A measure whose side is missing
    from every merged row stays NULL.

    Each base holds one row per key (NULLs grouping together), so the join
    pairs at most one row per side and the regrouping merges exactly the
    unmatched NULL-key pairs the join left apart.  The result is therefore that
    of stacking both bases and summing per key, which is how it is computed:
    one aggregation shuffle instead of a join shuffle followed by another.
    """
    return cash_basis_union(expiries, receipts, dims)


def cash_basis_union(expiries: DataFrame, receipts: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Null-safe alignment: stack both bases and sum per key, NULL keys merging."""
    e = expiries.withColumnRenamed("billing_due_date", "bill_date")
    r = receipts.withColumnRenamed("renewal_date", "bill_date")
    stacked = e.unionByName(r, allowMissingColumns=True)
    return _regroup_cash(stacked, dims)


def _regroup_cash(rows: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    summed = ["expiry_qty", "potential_receipt"] + RECEIPT_MEASURES
    grouped = rows.groupBy("bill_date", *dims).agg(*[F.sum(m).cast(_measure_type(m)).alias(m) for m in summed])
    measures = [F.col(m) if m in summed else _zero(m) for m in CASH_MEASURES]
    return grouped.select("bill_date", F.lit(CASH_BASIS).alias("basis"), *dims, *measures)


def cohort_basis(base: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The cohort base on the shared reporting key; missing amounts add 0."""
    grouped = base.withColumnRenamed("paid_through_date", "bill_date").groupBy("bill_date", *dims).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(_measure_type(m)).alias(m) for m in COHORT_MEASURES]
    )
    return grouped.select("bill_date", F.lit(COHORT_BASIS).alias("basis"), *dims, *COHORT_MEASURES)


def stacked_bases(subs: DataFrame, start: dt.date, as_of: dt.date, null_safe: bool = False) -> DataFrame:
    """Cohort and cash basis rows stacked, on one column list."""
    cohort = cohort_basis(cohort_base(subs, start, as_of))
    align = cash_basis_union if null_safe else cash_basis
    cash = align(cash_expiry_base(subs, start, as_of), receipt_base(subs, start, as_of))
    return cohort.unionByName(cash)


def renewal_rates(stacked: DataFrame, by: str = "family") -> DataFrame:
    """Renewal rate, on-time rate and receipt retention by basis, year and one dimension (family by default)."""
    sums = stacked.groupBy("basis", F.year("bill_date").alias("year"), by).agg(
        F.sum("expiry_qty").cast("bigint").alias("expiry_qty"),
        F.sum("renewal_qty").cast("bigint").alias("renewal_qty"),
        F.sum("ontime_renewal_qty").cast("bigint").alias("ontime_renewal_qty"),
        F.sum("renewal_receipt").alias("renewal_receipt"),
        F.sum("potential_receipt").alias("potential_receipt"),
    )

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return sums.select(
        "basis", F.col("year").cast("int").alias("year"), by, "expiry_qty", "renewal_qty",
        ratio("renewal_qty", "expiry_qty").alias("renewal_rate"),
        ratio("ontime_renewal_qty", "expiry_qty").alias("ontime_rate"),
        ratio("renewal_receipt", "potential_receipt").alias("receipt_retention"),
    )
