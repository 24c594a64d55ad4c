"""Shared credit and the funnel of tracking codes."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import assert_same
from subfunnel import jobs
from subfunnel.plans import code_paths, reference_sql
from subfunnel.sources import schemas

DAY = dt.date(2025, 3, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["multi_touch_revenue", "code_funnel"])
def test_jobs_match_sql(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql.load(name, lo=jobs.WEB_LO, hi=jobs.WEB_HI))


def _frame(spark, columns, rows):
    names = [n for n, _ in columns]
    return spark.createDataFrame([{n: None for n in names} | r for r in rows], schemas.struct_type(columns))


@pytest.fixture
def visits(spark):
    # Made-up visits: one sees three codes and buys with one of them, one sees none and buys, one only looks.
    seen = dict(activity_date=DAY, sales_eligible=True)
    sessions = _frame(spark, schemas.SESSIONS, [
        seen | dict(session_id="a", cart_codes="x|~|y|~|x", impression_codes="x|~|wb12"),
        seen | dict(session_id="b", cart_codes=""), seen | dict(session_id="c", click_codes="y"),
    ])
    bought = dict(activity_date=DAY, line="Website Builder", channel="Web", refunded=False, charged_back=False,
                  purchase_kind="New Purchase", line_number=1, units=1, term_qty=1, term_unit="year")
    purchases = _frame(spark, schemas.PURCHASES, [
        bought | dict(bill_id=1, session_id="a", code="x", revenue=Decimal(30)),
        bought | dict(bill_id=2, session_id="b", revenue=Decimal(10)),
        bought | dict(bill_id=3, session_id="elsewhere", code="z", revenue=Decimal(99)),
    ])
    return sessions, purchases


def test_codes_of_a_visit_share_its_revenue(spark, visits):
    ranking = spark.createDataFrame([("y", 1)], "code string, rank int")
    rows = code_paths.multi_touch_revenue(*visits, ranking, DAY, DAY).collect()
    assert {r.code: (r.visits, r.shared_revenue, r.ranked_revenue) for r in rows} == {
        "x": (1, 10.0, 30), "y": (2, 10.0, 0), "wb12": (1, 10.0, 0), "Not attributed": (1, 10.0, 10)}


def test_both_revenue_columns_have_one_total(spark, sf001):
    rows = jobs.multi_touch_revenue(spark, sf001).collect()
    assert sum(r.shared_revenue for r in rows) == pytest.approx(float(sum(r.ranked_revenue for r in rows)))


def test_a_code_goes_on_to_later_stages(spark, visits):
    rows = code_paths.code_funnel(*visits, DAY, DAY).collect()
    assert {(r.code, r.stage): (r.visits, r.continued, r.ordered) for r in rows} == {
        ("x", "impression"): (1, 1, 1), ("x", "cart"): (1, 1, 1), ("x", "order"): (1, 0, 1),
        ("wb12", "impression"): (1, 0, 0), ("y", "cart"): (1, 0, 0), ("y", "click"): (1, 0, 0)}
