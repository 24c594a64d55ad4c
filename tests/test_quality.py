import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from subfunnel import jobs
from subfunnel.operators import quality as Q
from subfunnel.plans import reference_sql, validation

PARAMS = dict(
    start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF, today=jobs.TODAY, lo=jobs.WEB_LO, hi=jobs.WEB_HI,
)

CHECKS = [
    "check_row_count", "check_not_null", "check_placeholder_rate", "check_unique", "check_fanout",
    "check_orphans", "check_join_coverage", "check_date_range", "check_value_range", "check_accepted_values",
    "check_row_rule", "check_filter_leak", "check_string_length", "check_reconcile", "check_daily_volume",
    "check_freshness", "check_group_metric", "check_run_log", "date_alignment_check", "single_flag_check",
    "table_summary",
]


@pytest.mark.parametrize("name", CHECKS)
def test_checks_match_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    sql = reference_sql.load(name, **PARAMS)
    if name == "check_group_metric":
        sql = reference_sql.load(name, start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF)
    if name == "check_filter_leak":
        sql = reference_sql.load(name, start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF)
    assert_same(df, sf001, sql)


def _status(df, metric=None):
    rows = df.collect()
    return {(r["subject"], r["metric"]): (r["value"], r["status"]) for r in rows}


def test_unique_passes_and_fails(spark):
    good = spark.createDataFrame([(1, 1), (1, 2), (None, 1)], "a int, b int")
    bad = spark.createDataFrame([(1, 1), (1, 1), (None, None), (None, None)], "a int, b int")
    assert {s for _, s in _status(Q.check_unique(good, ["a", "b"])).values()} == {"PASS"}
    got = _status(Q.check_unique(bad, ["a", "b"]))
    assert got[("a,b", "duplicate_groups")] == (2.0, "FAIL")
    assert got[("a,b", "surplus_rows")] == (2.0, "FAIL")


def test_row_rule_ignores_unknown(spark):
    df = spark.createDataFrame([(1, 2), (3, 2), (None, 2)], "renewal_qty int, expiry_qty int")
    got = _status(Q.check_row_rule(df, {"within": "renewal_qty <= expiry_qty"}))
    assert got[("within", "violations")] == (1.0, "FAIL")


def test_accepted_values_lists_offenders(spark):
    df = spark.createDataFrame([("a",), ("b",), ("B",), (None,), ("b",)], "v string")
    got = _status(Q.check_accepted_values(df, "v", ["a"]))
    assert got[("v", "violations")] == (3.0, "FAIL")
    assert got[("v", "value=b")] == (2.0, "INFO")
    assert got[("v", "value=B")] == (1.0, "INFO")


def test_freshness_empty_and_stale(spark):
    empty = spark.createDataFrame([], "d date")
    assert _status(Q.check_freshness(empty, "d", dt.date(2024, 1, 10), "t"))[("t", "lag_days")] == (None, "FAIL")
    stale = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    assert _status(Q.check_freshness(stale, "d", dt.date(2024, 1, 10), "t"))[("t", "lag_days")] == (9.0, "WARN")
    fresh = spark.createDataFrame([(dt.date(2024, 1, 9),)], "d date")
    assert _status(Q.check_freshness(fresh, "d", dt.date(2024, 1, 10), "t"))[("t", "lag_days")] == (1.0, "PASS")


def test_daily_volume_counts_missing_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 1),), (dt.date(2024, 1, 3),)], "d date")
    got = _status(Q.check_daily_volume(df, "d", dt.date(2024, 1, 1), dt.date(2024, 1, 4), "t"))
    assert got[("t", "missing_days")] == (2.0, "WARN")
    assert got[("t", "max_day_rows")] == (2.0, "INFO")
    assert got[("t", "mean_day_rows")] == (0.75, "INFO")


def test_schema_check_finds_changes(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    expected = [("name", "string"), ("id", "int"), ("extra", "date")]
    got = _status(Q.check_schema(spark, df, "t", expected))
    assert got[("t", "missing_columns")] == (1.0, "FAIL")
    assert got[("t", "extra_columns")] == (0.0, "PASS")
    assert got[("t", "type_mismatches")] == (1.0, "FAIL")
    assert got[("t", "order_mismatches")] == (3.0, "FAIL")


def test_run_log_latest_per_dataset(spark):
    ts = dt.datetime
    log = spark.createDataFrame(
        [
            ("a", dt.date(2024, 1, 1), dt.date(2024, 1, 2), ts(2024, 1, 2, 5), "SUCCESS", 1, None),
            ("a", dt.date(2024, 1, 1), dt.date(2024, 1, 1), ts(2024, 1, 1, 5), "FAILED", 0, "x"),
            ("b", dt.date(2024, 1, 1), dt.date(2024, 1, 1), ts(2024, 1, 1, 5), "FAILED", 0, "x"),
        ],
        "dataset string, max_date date, expected_date date, run_ts timestamp_ntz, status string, row_count bigint, error string",
    )
    got = _status(Q.check_run_log(spark, log, ["a", "b", "c"]))
    assert got[("a", "latest_failed")] == (0.0, "PASS")
    assert got[("a", "lag_days")] == (1.0, "WARN")
    assert got[("b", "latest_failed")] == (1.0, "FAIL")
    assert got[("c", "runs")] == (0.0, "FAIL")


def test_validation_report_refuses_failing_load(spark, sf001):
    from subfunnel import workspace
    from subfunnel.sources.tables import Tables

    t = Tables(spark, sf001)
    db = workspace.new_database(spark)
    spec = jobs.subscription_spec(t, stop_on_fail=True)
    with pytest.raises(validation.LoadRefused):
        validation.validate_table(t.subscriptions, spec, f"{db}.report")
    report = spark.table(f"{db}.report")
    assert report.filter(F.col("status") == "FAIL").count() > 0
    assert set(r[0] for r in report.select("check_name").distinct().collect()) == {
        "row_count", "not_null", "unique", "date_range", "value_range", "orphans", "accepted_values"
    }
