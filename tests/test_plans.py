"""Physical plans of the main jobs: no Python evaluation, no Cartesian products, pushed filters, pruned reads."""

import contextlib
import io
import re

import pytest

from subfunnel import jobs, workspace
from subfunnel.plans import  renewal_facts, renewal_run, renewals
from subfunnel.sources.tables import Tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scan_lines(plan: str, table: str) -> list[str]:
    """The detail blocks of the Parquet scans of ``table``."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_results_do_not_depend_on_partition_count(spark, odd):
    t = Tables(spark, odd)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = renewals.stacked_bases(t.subscriptions, jobs.BILLING_START, jobs.BILLING_AS_OF).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = renewals.stacked_bases(t.subscriptions, jobs.BILLING_START, jobs.BILLING_AS_OF)
        assert b.count() == len(a)
        assert b.exceptAll(spark.createDataFrame(a, b.schema)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _wide_shuffles(plan: str) -> int:
    """Exchanges that move rows with all reporting dimensions."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return sum(b.startswith("Exchange") and "product_group" in b.split("Arguments")[0] for b in blocks)


def test_summary_needs_no_further_shuffle(spark, sf0001):
    t = Tables(spark, sf0001)
    assert _wide_shuffles(_plan(renewal_facts.renewal_summary(jobs._renewal_facts(spark, t)))) == 1


def test_rates_by_band_need_no_further_wide_shuffle(spark, sf0001):
    assert _wide_shuffles(_plan(jobs.renewal_rates_by_band(spark, sf0001))) == 1


def test_published_facts_are_summed_in_place(spark, sf0001):
    db = workspace.new_database(spark)
    inputs = jobs.renewal_inputs(Tables(spark, sf0001))
    renewal_run.run_renewal_analytics(spark, inputs, jobs.RENEWAL_PARAMS, db, until="renewal_facts")
    assert _wide_shuffles(_plan(renewal_facts.renewal_summary(spark.table(f"{db}.renewal_facts")))) == 0


def test_tasks_of_the_wide_facts_grow_with_the_lines(spark, sf0001, monkeypatch):
    monkeypatch.setattr(renewal_facts, "LINES_PER_TASK", 10)
    t = Tables(spark, sf0001)
    wide = renewal_facts.stacked_facts(t.subscriptions, jobs._renewal_lookups(t), jobs.BILLING_START, jobs.BILLING_AS_OF)
    assert wide.rdd.getNumPartitions() >= t.subscriptions.count() / 10


def test_rates_by_band_sort_wide_rows_once(spark, sf0001):
    # Both windows over the wide rows need them by day, pillar and customer.
    blocks = re.split(r"\n\(\d+\) ", _plan(jobs.renewal_rates_by_band(spark, sf0001)))
    assert sum(b.startswith("Sort") and "product_group" in b.split("Arguments")[0] for b in blocks) == 1
