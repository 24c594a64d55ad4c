"""Each data-quality check on a small passing input and a small failing one."""

import datetime as dt

from pyspark.sql import functions as F

from subfunnel.operators import quality as Q

D = dt.date


def _got(result):
    return {(r.subject, r.metric): (r.value, r.status) for r in result.collect()}


def _statuses(result):
    return {s for _, s in _got(result).values()}


def test_row_count_and_not_null(spark):
    empty = spark.createDataFrame([], "k int, d date")
    rows = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 3)), (2, None)], "k int, d date")
    assert _got(Q.check_row_count(empty, "t", ["k"], "d"))[("t", "rows")] == (0.0, "FAIL")
    got = _got(Q.check_row_count(rows, "t", ["k"], "d"))
    assert got[("t", "rows")] == (3.0, "PASS") and got[("t", "distinct_keys")] == (2.0, "INFO")
    assert got[("t", "max_date")][0] - got[("t", "min_date")][0] == 2
    assert _got(Q.check_not_null(rows, ["k", "d"])) == {("k", "null_rows"): (0.0, "PASS"), ("d", "null_rows"): (1.0, "FAIL")}


def test_placeholder_rate_by_rows_and_weight(spark):
    df = spark.createDataFrame([("Unknown", 1), (None, 1), ("x", 8)], "v string, w int")
    assert _got(Q.check_placeholder_rate(df, "v", "Unknown", 50.0))[("v", "pct")][1] == "WARN"
    assert _got(Q.check_placeholder_rate(df, "v", "Unknown", 50.0, "w"))[("v", "pct")] == (20.0, "PASS")
    empty = spark.createDataFrame([], "v string")
    assert _got(Q.check_placeholder_rate(empty, "v"))[("v", "pct")] == (None, "INFO")


def test_fanout(spark):
    one = spark.createDataFrame([(1, 10), (2, 20), (2, 20)], "p int, c int")
    many = spark.createDataFrame([(1, c) for c in range(12)] + [(None, 1), (None, 2)], "p int, c int")
    assert _got(Q.check_fanout(one, ["p"], "c", 10))[("p", "max_children")] == (1.0, "PASS")
    got = _got(Q.check_fanout(many, ["p"], "c", 10))
    assert got[("p", "max_children")] == (12.0, "WARN") and got[("p", "parents_with_many")] == (1.0, "INFO")


def test_orphans_and_join_coverage(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    child = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    lost = spark.createDataFrame([(1,), (3,), (3,), (None,)], "k int")
    assert _statuses(Q.check_orphans(child, parent, ["k"], "c->p")) == {"PASS", "INFO"}
    got = _got(Q.check_orphans(lost, parent, ["k"], "c->p"))
    # The NULL key tuple counts as one distinct key beside 3.
    assert got[("c->p", "orphan_rows")] == (3.0, "FAIL") and got[("c->p", "orphan_keys")][0] == 2.0
    codes = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "code string")
    ranking = spark.createDataFrame([("a",)], "code string")
    got = _got(Q.check_join_coverage(codes, "code", ranking, "code", "codes", warn_pct=40.0, warn_count=0))
    assert got[("codes", "unmatched_pct")] == (50.0, "WARN")
    assert got[("codes", "unmatched_codes")] == (1.0, "WARN")
    assert got[("codes", "unmatched_rows")] == (2.0, "INFO")


def test_date_and_value_ranges(spark):
    lo, hi, today = D(2024, 1, 1), D(2024, 12, 31), D(2024, 6, 30)
    ok = spark.createDataFrame([(D(2024, 3, 1), 5)], "d date, x int")
    bad = spark.createDataFrame([(D(2023, 12, 31), -1), (D(2025, 1, 1), 200), (lo, None), (None, 0)], "d date, x int")
    assert _statuses(Q.check_date_range(ok, "d", lo, hi, today)) <= {"PASS", "INFO"}
    got = _got(Q.check_date_range(bad, "d", lo, hi, today))
    assert got[("d", "below_lo")] == (1.0, "FAIL") and got[("d", "above_hi")] == (1.0, "FAIL")
    assert got[("d", "on_edges")] == (1.0, "INFO") and got[("d", "future")] == (1.0, "WARN")
    assert got[("d", "null_dates")] == (1.0, "INFO")
    assert _statuses(Q.check_value_range(ok, ["x"], 0, 100)) == {"PASS"}
    got = _got(Q.check_value_range(bad, ["x"], 0, 100))
    assert got[("x", "below_lo")] == (1.0, "FAIL") and got[("x", "above_hi")] == (1.0, "FAIL")


def test_string_length(spark):
    df = spark.createDataFrame([("a" * 501, "p" * 600), (None, None)], "v string, page_paths string")
    got = _got(Q.check_string_length(df, "t", ["v", "page_paths"]))
    assert got[("t.v", "max_length")] == (501.0, "WARN")
    assert got[("t.page_paths", "max_length")] == (600.0, "PASS")


def test_filter_leak(spark):
    out = spark.createDataFrame([(1,), (2,)], "k int")
    src = spark.createDataFrame([(1, True), (1, False), (2, False)], "k int, excluded boolean")
    only_bad = spark.createDataFrame([(1, True), (2, False)], "k int, excluded boolean")
    bad, clean = F.col("excluded"), ~F.col("excluded")
    assert _got(Q.check_filter_leak(out, src, "t", ["k"], ["k"], bad, clean))[("t", "leaked_rows")] == (0.0, "PASS")
    assert _got(Q.check_filter_leak(out, only_bad, "t", ["k"], ["k"], bad, clean))[("t", "leaked_rows")] == (1.0, "FAIL")


def test_group_metric(spark):
    base = spark.createDataFrame([("a", 10, 5), ("b", 0, 0), ("c", 4, 8), (None, 2, 1)], "family string, expiry_qty int, renewal_qty int")
    got = _got(Q.check_group_metric(base))
    assert got[("a", "expiry_qty")] == (10.0, "PASS") and got[("a", "renewal_rate")] == (0.5, "PASS")
    assert got[("b", "expiry_qty")] == (0.0, "FAIL") and got[("b", "renewal_rate")] == (None, "WARN")
    assert got[("c", "renewal_rate")] == (2.0, "FAIL")
    assert got[("NULL", "renewal_rate")] == (0.5, "PASS")


def test_date_alignment_and_single_flag(spark):
    lo, hi = D(2024, 1, 1), D(2024, 1, 31)
    a = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 5),)], "d date")
    b_same = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 5),)], "d date")
    b_off = spark.createDataFrame([(D(2024, 1, 2),), (D(2024, 1, 5),)], "d date")
    assert _statuses(Q.check_date_alignment(a, b_same, "d", lo, hi, "a~b")) == {"PASS"}
    got = _got(Q.check_date_alignment(a, b_off, "d", lo, hi, "a~b"))
    assert got[("a~b", "min_date_gap")] == (1.0, "FAIL") and got[("a~b", "dates_only_in_one")] == (2.0, "WARN")
    empty = spark.createDataFrame([], "d date")
    assert _got(Q.check_date_alignment(a, empty, "d", lo, hi, "a~b"))[("a~b", "min_date_gap")] == (None, "FAIL")
    good = spark.createDataFrame([("s", 1), ("s", 0), ("t", 0)], "g string, f int")
    bad = spark.createDataFrame([("s", 1), ("s", 1), ("t", 0), ("t", 0)], "g string, f int")
    assert _got(Q.check_single_flag(good, "g", "f", "x"))[("x", "groups_without_flag")] == (0.0, "PASS")
    got = _got(Q.check_single_flag(bad, "g", "f", "x"))
    assert got[("x", "groups_without_flag")] == (1.0, "FAIL") and got[("x", "groups_with_many_flags")] == (1.0, "FAIL")


def test_reconcile_within_and_beyond_tolerance(spark):
    src = spark.createDataFrame([(10, 100.0), (5, 50.0)], "n int, r double")
    close = spark.createDataFrame([(15, 1000.0)], "n int, r double")
    far = spark.createDataFrame([(14, 2000.0)], "n int, r double")
    kw = dict(source={"n": F.sum("n"), "r": F.sum("r")}, target={"n": F.sum("n"), "r": F.sum("r")},
              source_df={"n": src, "r": src}, subject="t", tolerances={"n": 0, "r": 1000})
    assert _statuses(Q.check_reconcile(target_df=close, **kw)) == {"PASS"}
    got = _got(Q.check_reconcile(target_df=far, **kw))
    assert got[("t", "n_diff")] == (1.0, "FAIL") and got[("t", "r_diff")] == (1850.0, "FAIL")
