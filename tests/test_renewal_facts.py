"""The wide renewal facts, the labelled summary and the restartable renewal job."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from subfunnel import jobs, workspace
from subfunnel.plans import mix, renewal_facts, renewal_run, renewals
from subfunnel.sources.tables import Tables


def _totals(df, by="basis"):
    ms = renewals.COHORT_MEASURES
    return {r[by]: tuple(r[m] for m in ms) for r in df.groupBy(by).agg(*[F.sum(m).alias(m) for m in ms]).collect()}


def _stacked(spark, tables_dir):
    t = Tables(spark, tables_dir)
    lk = jobs._renewal_lookups(t)
    wide = renewal_facts.stacked_facts(t.subscriptions, lk, jobs.BILLING_START, jobs.BILLING_AS_OF)
    narrow = renewals.stacked_bases(t.subscriptions, jobs.BILLING_START, jobs.BILLING_AS_OF)
    return t, wide, narrow


def test_wide_bases_count_each_line_once(spark, odd):
    # Repeated lookup keys (two subregions for one code, doubled snapshots) must not multiply lines.
    _, wide, narrow = _stacked(spark, odd)
    assert _totals(wide) == _totals(narrow)


def test_wide_bases_refine_the_narrow_key(spark, odd):
    _, wide, narrow = _stacked(spark, odd)
    key = ["bill_date", "basis"] + renewals.DIMENSIONS
    ms = renewals.COHORT_MEASURES
    rolled = wide.groupBy(*key).agg(*[F.sum(m).alias(m) for m in ms]).select(*key, *ms)
    plain = narrow.groupBy(*key).agg(*[F.sum(m).alias(m) for m in ms]).select(*key, *ms)
    # Set differences compare NULLs as equal, as the grouping does.
    assert rolled.count() == plain.count()
    assert rolled.exceptAll(plain).count() == 0 and plain.exceptAll(rolled).count() == 0


def test_facts_have_declared_schema_and_calendar(spark, odd):
    t, wide, _ = _stacked(spark, odd)
    cal = mix.relative_calendar(spark, mix.earliest_bill_date(t.subscriptions), jobs.BILLING_AS_OF)
    facts = renewal_facts.renewal_facts(wide, cal)
    assert [(f.name, f.dataType.simpleString()) for f in facts.schema.fields] == renewal_facts.FACTS_SCHEMA
    assert len(facts.columns) == 59
    assert facts.filter(F.col("bill_date") != F.col("calendar_date")).count() == 0
    kept = wide.join(cal.select(F.col("calendar_date").alias("bill_date")), "bill_date", "left_semi")
    assert _totals(facts) == _totals(kept)


def test_summary_labels_and_totals(spark, odd):
    t, wide, _ = _stacked(spark, odd)
    cal = mix.relative_calendar(spark, mix.earliest_bill_date(t.subscriptions), jobs.BILLING_AS_OF)
    facts = renewal_facts.renewal_facts(wide, cal)
    summary = renewal_facts.renewal_summary(facts)
    assert len(renewal_facts.SUMMARY_KEYS) + len(renewal_facts.SUMMARY_LABELS) == 55
    assert {r[0] for r in summary.select("basis").distinct().collect()} <= {"Cohort Basis", "Cash Basis"}
    labels = {r[0] for r in summary.select("multi_product_hist_label").distinct().collect()}
    assert labels <= {"True", "False"}
    by_label = {k.lower(): v for k, v in _totals(summary).items()}
    assert by_label == _totals(facts)
    # NULL flags take the false label.
    nulls = facts.filter(F.col("payable").isNull()).count()
    if nulls:
        assert summary.filter(F.col("payable").isNull() & (F.col("payable_label") != "Free")).count() == 0


def test_run_resumes_after_a_stop(spark, odd):
    inputs = jobs.renewal_inputs(Tables(spark, odd))
    db = workspace.new_database(spark)
    first = renewal_run.run_renewal_analytics(spark, inputs, jobs.RENEWAL_PARAMS, db, until="renewal_facts")
    assert {r.step for r in first.collect()} == set(renewal_run.STEPS[:4])
    ledger = renewal_run.run_renewal_analytics(spark, inputs, jobs.RENEWAL_PARAMS, db)
    steps = [r.step for r in ledger.collect()]
    assert sorted(steps) == sorted(renewal_run.STEPS)
    again = renewal_run.run_renewal_analytics(spark, inputs, jobs.RENEWAL_PARAMS, db)
    assert again.count() == len(renewal_run.STEPS)
    log = spark.table(f"{db}.run_log")
    ours = log.filter(F.col("run_ts") == F.lit(jobs.RUN_NOW))
    assert sorted(r.dataset for r in ours.collect()) == sorted(d for d, _ in renewal_run.PUBLISHED)
    assert log.count() == inputs.run_log.count() + len(renewal_run.PUBLISHED)
    # The resumed job publishes what a single run publishes.
    one = workspace.new_database(spark)
    renewal_run.run_renewal_analytics(spark, inputs, jobs.RENEWAL_PARAMS, one)
    for table in ("renewal_facts", "renewal_summary", "renewal_fixed_mix"):
        a = spark.table(f"{db}.{table}")
        b = spark.table(f"{one}.{table}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_later_run_in_the_same_database_publishes_anew(spark, odd):
    db = workspace.new_database(spark)
    inputs = jobs.renewal_inputs(Tables(spark, odd))
    later = jobs.RENEWAL_PARAMS
    early = replace(later, as_of=later.as_of - dt.timedelta(days=90), now=later.now - dt.timedelta(days=90))
    newest = []
    for params in (early, later):
        ledger = renewal_run.run_renewal_analytics(spark, inputs, params, db)
        assert ledger.count() == len(renewal_run.STEPS)
        newest.append(spark.table(f"{db}.renewal_facts").agg(F.max("bill_date")).first()[0])
    assert newest[0] < newest[1]
    logged = spark.table(f"{db}.run_log").filter(F.col("dataset") == "renewal_facts").select("run_ts")
    assert {early.now, later.now} <= {r[0] for r in logged.collect()}
