from decimal import Decimal
import os
import re
import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from subfunnel import jobs
from subfunnel.plans import attribution, reference_sql

WEB = dict(lo=jobs.WEB_LO, hi=jobs.WEB_HI)


def test_refresh_equals_build_of_window_and_is_repeatable(spark, sf001):
    from subfunnel import workspace
    from subfunnel.sources import sinks
    from subfunnel.sources.tables import Tables

    t = Tables(spark, sf001)
    db = workspace.new_database(spark)
    target = f"{db}.site_performance"
    as_of = dt.date(2026, 3, 31)
    full = attribution.site_performance(t.sessions, t.purchases, t.code_ranking, t.code_groups, jobs.WEB_LO, jobs.WEB_HI)
    sinks.replace_table(full, target, partition_by=["activity_date"])
    before_outside = spark.table(target).filter(F.col("activity_date") < dt.date(2026, 3, 15)).count()
    args = (t.sessions, t.purchases, t.code_ranking, t.code_groups, target, f"{db}.staging", as_of)
    attribution.refresh_site_performance(*args)
    first = spark.table(target).select(*attribution.PERFORMANCE_COLUMNS).collect()
    attribution.refresh_site_performance(*args)
    second = spark.table(target).select(*attribution.PERFORMANCE_COLUMNS).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    window = spark.table(target).filter(F.col("activity_date").between(as_of - dt.timedelta(days=16), as_of))
    sql = reference_sql.load("site_performance_build", lo=as_of - dt.timedelta(days=16), hi=as_of)
    assert_same(window.select(*attribution.PERFORMANCE_COLUMNS), sf001, sql)
    assert spark.table(target).filter(F.col("activity_date") < dt.date(2026, 3, 15)).count() == before_outside


def test_refresh_drops_dates_left_without_rows(spark, sf001):
    from subfunnel import workspace
    from subfunnel.sources import sinks
    from subfunnel.sources.tables import Tables

    t = Tables(spark, sf001)
    db = workspace.new_database(spark)
    target = f"{db}.site_performance"
    full = attribution.site_performance(t.sessions, t.purchases, t.code_ranking, t.code_groups, jobs.WEB_LO, jobs.WEB_HI)
    sinks.replace_table(full, target, partition_by=["activity_date"])
    as_of = dt.date(2026, 6, 30)
    gone = dt.date(2026, 6, 20)
    sessions = t.sessions.filter(F.col("activity_date") != gone)
    attribution.refresh_site_performance(sessions, t.purchases, t.code_ranking, t.code_groups, target, f"{db}.st", as_of)
    assert spark.table(target).filter(F.col("activity_date") == gone).count() == 0
    assert spark.table(target).filter(F.col("activity_date") == gone - dt.timedelta(days=1)).count() > 0


def test_ranking_ties_and_unit_order(spark):
    # Made up for the test: codes with equal revenue rank by code, codes without revenue by units.
    base = dict(activity_date=dt.date(2026, 1, 1), session_id="s", term_qty=1, term_unit="year", subline="basic", trial_converted="False",
                line="Website Builder", channel="Web", exclude_reason=None, purchase_kind="New Purchase", refunded=False, charged_back=False)
    bought = [("b", 9, 5), ("a", 1, 5), ("d", 1, 0), ("c", 7, 0), ("e", 7, None)]
    schema = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/purchases.parquet").schema
    rows = [base | dict(bill_id=i, line_number=1, code=c, units=u, revenue=None if r is None else Decimal(r)) for i, (c, u, r) in enumerate(bought)]
    purchases = spark.createDataFrame([tuple(r[n] for n in schema.names) for r in rows], schema)
    ranked = attribution.code_ranking(purchases, dt.date(2026, 1, 1), dt.date(2026, 1, 2))
    assert dict(ranked.dtypes)["revenue"] == "decimal(28,2)"
    assert [r["code"] for r in ranked.orderBy("rank").collect()] == ["a", "b", "c", "e", "d"]


def test_patterns_find_what_like_finds_in_the_whole_list(spark):
    # Made-up codes and lists: wildcards at any place, separators inside codes, stray separator characters in lists.
    codes = ["a_c", "abc", "%z", "q%", "a|~|b", "_____", "x_|", "", "n%m%o", "~", "__|~|b"]
    lists = ["abc", "abc|~|b", "a|~|b", "aXc|~|xyz", "qrs", "xy||~|", "|~|", "", None, "abcd", "n1m|~|2o", "|~|~|~|", "12|~|b|~|~", "a\nc"]
    ranking = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, rank int")
    rows = spark.createDataFrame([(str(i), dt.date(2026, 1, 1), None, x, None, None, None) for i, x in enumerate(lists)],
                                 "session_id string, activity_date date, payment_codes string, checkout_codes string,"
                                 " cart_codes string, click_codes string, impression_codes string")
    got = {int(r.session_id): r.ranked_code for r in attribution._like_best(rows, ranking, "|~|").collect()}
    want = {}
    for i, text in enumerate(lists):
        for code in reversed(codes):
            pattern = "".join({"_": ".", "%": ".*"}.get(ch, re.escape(ch)) for ch in f"%|~|{code}|~|%")
            if any(re.fullmatch(pattern, f"|~|{x}|~|", re.S) for x in (text or "", "")):
                want[i] = code
    assert got == want
