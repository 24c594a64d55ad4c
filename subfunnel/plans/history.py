"""The renewal facts as a stored history: filled month by month, and refreshed from late bill lines.

The stored table is partitioned by the month of the bill date.  Facts are sums
per bill date, so a month can be recomputed alone, and a filter on the months
reaches the scan of the bill lines.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel import workspace
from subfunnel.plans import renewals
from subfunnel.sources import loads, sinks

MONTH = "month"
BASES = [renewals.COHORT_BASIS, renewals.CASH_BASIS]
SUMS = {"expiry_qty": "bigint", "potential_receipt": "decimal(28,2)", "renewal_qty": "bigint", "renewal_receipt": "decimal(28,2)"}


def months_between(start: dt.date, as_of: dt.date) -> list[dt.date]:
    """First days of the months from ``start``'s to ``as_of``'s."""
    first, last = (d.year * 12 + d.month - 1 for d in (start, as_of))
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(first, last + 1)]


def _create(spark: SparkSession, facts: DataFrame, target: str) -> None:
    if not sinks.table_exists(spark, target):
        facts.limit(0).write.partitionBy(MONTH).saveAsTable(target)


def _replace_months(spark: SparkSession, staged: DataFrame, target: str, months: list[dt.date]) -> None:
    """Put the staged facts in place of exactly these months."""
    filled = {r[0] for r in staged.select(MONTH).distinct().collect()}
    if filled:
        sinks.overwrite_partitions(staged.hint("rebalance", F.col(MONTH)), target)
    sinks.drop_partitions(spark, target, MONTH, sorted(set(months) - filled))


def backfill(
    spark: SparkSession, facts: DataFrame, target: str, ledger: str, start: dt.date, as_of: dt.date, months_at_once: int = 12
) -> DataFrame:
    """Store ``facts`` (stacked renewal bases) month by month, going on at the first unfinished month.

    ``months_at_once`` months share one scan of the bill lines and one write, which replaces those months only; then they
    are entered in ``ledger``.  A run that stopped before the entry left months that are not listed, and the next run
    replaces them whole, so no row is lost or repeated.  Returns the ledger: rows and sums per month and basis.
    """
    dated = facts.withColumn(MONTH, F.trunc("bill_date", "month"))
    _create(spark, dated, target)
    finished = {r[0] for r in spark.table(ledger).select(MONTH).distinct().collect()} if sinks.table_exists(spark, ledger) else set()
    todo = [m for m in months_between(start, as_of) if m not in finished]
    for i in range(0, len(todo), months_at_once):
        months = todo[i : i + months_at_once]
        staging = f"{target}_staged_{uuid.uuid4().hex[:8]}"
        staged = workspace.materialise(dated.filter(F.col(MONTH).isin(months)), staging)
        _replace_months(spark, staged, target, months)
        every = spark.createDataFrame([(m, b) for m in months for b in BASES], f"{MONTH} date, basis string")
        stored = staged.groupBy(MONTH, "basis").agg(
            F.count(F.lit(1)).alias("row_count"), *[F.sum(m).alias(m) for m in SUMS])
        entries = every.join(stored, [MONTH, "basis"], "left").select(
            MONTH, "basis", F.coalesce("row_count", F.lit(0)).alias("row_count"),
            *[F.coalesce(m, F.lit(0)).cast(kind).alias(m) for m, kind in SUMS.items()])
        # One task writes the entries of these months, so they appear together.
        sinks.append_rows(entries.coalesce(1), ledger)
        spark.sql(f"DROP TABLE {staging}")
    return spark.table(ledger)


def _date_sums(facts: DataFrame, suffix: str) -> DataFrame:
    measures = ["expiry_qty", "renewal_qty", "renewal_receipt"]
    return facts.groupBy("basis", "bill_date").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(SUMS[m]).alias(f"{m}_{suffix}") for m in measures])


def refresh(
    spark: SparkSession, subs: DataFrame, target: str, state_table: str, start: dt.date, as_of: dt.date, until: dt.datetime
) -> DataFrame:
    """Bring the stored facts from the mark in ``state_table`` up to the bill lines loaded by ``until``.

    Only months that a line loaded since the mark falls into (by its paid-through, due or renewal date) are recomputed and
    replaced.  The new mark is stored after the write, so a stopped run is simply repeated.  Returns one row per basis and
    bill date whose sums changed, with the figures before and after.
    """
    mark = loads.stored_mark(spark, state_table)
    arrived = F.col("loaded_at") <= F.lit(until)
    late = subs.filter(arrived if mark is None else arrived & (F.col("loaded_at") > F.lit(mark)))
    dates = F.array("paid_through_date", "billing_due_date", "renewal_date")
    inside = F.col("day").between(F.lit(start), F.lit(as_of))
    touched = late.select(F.explode(dates).alias("day")).filter(inside).select(F.trunc("day", "month").alias(MONTH)).distinct()
    # As many values as the reporting period has months.
    months = sorted(r[0] for r in touched.collect())
    facts = renewals.stacked_bases(subs.filter(arrived), start, as_of).withColumn(MONTH, F.trunc("bill_date", "month"))
    _create(spark, facts, target)
    run = uuid.uuid4().hex[:8]
    staged = workspace.materialise(facts.filter(F.col(MONTH).isin(months)), f"{target}_staged_{run}")
    before = _date_sums(spark.table(target).filter(F.col(MONTH).isin(months)), "before")
    after = _date_sums(staged, "after")
    sums = [c for m in ("expiry_qty", "renewal_qty", "renewal_receipt") for c in (f"{m}_before", f"{m}_after")]
    both = before.join(after, ["basis", "bill_date"], "full").select("basis", "bill_date", *[F.coalesce(c, F.lit(0)).cast(
        SUMS[c.rsplit("_", 1)[0]]).alias(c) for c in sums])
    changed = F.lit(False)
    for old, new in zip(sums[::2], sums[1::2]):
        changed = changed | (F.col(old) != F.col(new))
    report = workspace.materialise(both.filter(changed), f"{target}_restated_{run}")
    _replace_months(spark, staged, target, months)
    sinks.append_rows(spark.createDataFrame([(until,)], "mark timestamp_ntz"), state_table)
    spark.sql(f"DROP TABLE {target}_staged_{run}")
    return report
