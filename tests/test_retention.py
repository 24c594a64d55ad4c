"""Retention curve, forecast, receipt bridge, change drivers and mix-adjusted rates."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import assert_same
from subfunnel import jobs
from subfunnel.plans import mix, reference_sql, retention
from subfunnel.sources import schemas

D = dt.date
BILLING = dict(start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF)
PARAMS = {
    "renewal_retention_curve": BILLING,
    "renewal_receipt_bridge": BILLING,
    "winback_product_flows": BILLING,
    "renewal_forecast": dict(
        start=jobs.FORECAST_PAST[0], as_of=jobs.FORECAST_UNTIL, past_start=jobs.FORECAST_PAST[0],
        past_end=jobs.FORECAST_PAST[1], today=jobs.FORECAST_AS_OF, until=jobs.FORECAST_UNTIL),
    "renewal_change_drivers": BILLING | dict(
        prior_lo=jobs.CHANGE_PRIOR[0], prior_hi=jobs.CHANGE_PRIOR[1], lo=jobs.CHANGE_CURRENT[0], hi=jobs.CHANGE_CURRENT[1]),
    "mix_adjusted_renewal_rate": BILLING | dict(lo=jobs.BASELINE_LO, hi=jobs.BASELINE_HI),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", PARAMS)
def test_jobs_match_sql(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql.load(name, **PARAMS[name]))


def _lines(spark, rows):
    names = [name for name, _ in schemas.SUBSCRIPTIONS]
    return spark.createDataFrame([{n: None for n in names} | r for r in rows], schemas.struct_type(schemas.SUBSCRIPTIONS))


def _line(resource, number, kind, family="F", bought=D(2025, 1, 5), **more):
    return dict(resource_id=resource, sequence_number=number, renewal_purchase_kind=kind, family=family, purchase_date=bought,
                paid_through_date=D(2025, 1, 1) + dt.timedelta(days=30 * number)) | more


def test_survival_is_the_product_of_the_rates_and_never_rises(spark):
    # Made-up lines: four resources bought in January, of which two renew once and one of those twice.
    rows = [
        _line("a", 1, "Renewal"), _line("a", 2, "Renewal"), _line("a", 3, None),
        _line("b", 1, "Renewal"), _line("b", 2, "Upgrade"), _line("b", 2, "Upgrade"),
        _line("c", 1, None), _line("d", 1, None, family=None), _line("d", 1, None, family="F", bought=D(2025, 1, 9)),
        _line("late", 2, "Renewal"), _line("out", 1, "Renewal", prior_exclude_reason="test account"),
    ]
    curve = retention.retention_curve(_lines(spark, rows), D(2025, 1, 1), D(2025, 12, 31)).collect()
    got = {(r.family, r.sequence_number): (r.expired, r.renewed, r.survival) for r in curve}
    assert {r.cohort_month for r in curve} == {D(2025, 1, 1)}
    assert got == {("F", 1): (3, 2, pytest.approx(2 / 3)), ("F", 2): (2, 1, pytest.approx(1 / 3)), ("F", 3): (1, 0, 0.0),
                   (None, 1): (1, 0, 0.0)}


def test_survival_lies_between_0_and_1(spark, sf001):
    last = {}
    for r in jobs.renewal_retention_curve(spark, sf001).orderBy("cohort_month", "family", "sequence_number").collect():
        key = (r.cohort_month, r.family)
        assert 0 <= r.survival <= last.get(key, 1.0)
        last[key] = r.survival


def _base(spark, rows):
    return spark.createDataFrame(rows, "paid_through_date date, family string, term_unit string, expiry_qty bigint,"
                                 " renewal_qty bigint, potential_receipt decimal(28,2), renewal_receipt decimal(28,2)")


def test_forecast_uses_past_rates_only(spark):
    periods = (D(2025, 1, 1), D(2025, 12, 31), D(2026, 1, 31), D(2026, 3, 31))

    def forecast(renewed):
        # Made-up base rows: a segment with a past, one without, and a row between both periods.
        return retention.renewal_forecast(_base(spark, [
            (D(2025, 5, 1), "F", "Year", 10, 4, Decimal(100), Decimal(50)),
            (D(2025, 6, 1), None, "Month", 10, 10, Decimal(100), Decimal(100)),
            (D(2026, 1, 31), "F", "Year", 99, 99, Decimal(99), Decimal(99)),
            (D(2026, 2, 3), "F", "Year", 5, renewed, Decimal(20), Decimal(renewed)),
            (D(2026, 3, 31), "New", "Year", 8, renewed, Decimal(10), Decimal(renewed)),
            (D(2026, 3, 31), None, "Month", 2, renewed, None, None),
        ]), *periods).orderBy("month", "expiry_qty").collect()

    rows = forecast(0)
    assert rows == forecast(5)
    assert [(r.month, r.family, r.expiry_qty, r.renewal_rate, r.receipt_retention) for r in rows] == [
        (D(2026, 2, 1), "F", 5, 0.4, 0.5), (D(2026, 3, 1), None, 2, 1.0, 1.0), (D(2026, 3, 1), "New", 8, 0.7, 0.75)]
    assert [r.expected_renewals for r in rows] == pytest.approx([2.0, 2.0, 5.6])
    assert [r.expected_receipt for r in rows] == pytest.approx([10.0, 0.0, 7.5])


def test_receipt_bridge_adds_up(spark, odd):
    for r in jobs.renewal_receipt_bridge(spark, odd).collect():
        assert r.expected - r.lost - r.lowered + r.raised == r.received


def test_change_effects_add_up_to_the_change_in_rate(spark, sf001):
    rows = jobs.renewal_change_drivers(spark, sf001).collect()
    total = {n: sum(r[n] for r in rows) for n in ("prior_expiries", "prior_renewals", "expiries", "renewals", "rate_effect", "mix_effect")}
    change = total["renewals"] / total["expiries"] - total["prior_renewals"] / total["prior_expiries"]
    assert total["rate_effect"] + total["mix_effect"] == pytest.approx(change)


def test_equal_cell_rates_give_that_rate_under_any_mix(spark):
    actuals = spark.createDataFrame(
        [("Monthly", D(2025, 1, 1), "Current Year", "cohort basis", "F", "US", 5, 10),
         ("Monthly", D(2025, 1, 1), "Current Year", "cohort basis", "G", "US", 500, 1000),
         ("Monthly", D(2025, 1, 1), "Current Year", "cohort basis", None, "US", 9, 10),
         ("Monthly", D(2025, 2, 1), "Current Year", "cohort basis", "F", "US", None, 0)],
        "grain string, period date, period_label string, basis string, family string, region string, renewals bigint, expiries bigint")
    baseline = spark.createDataFrame(
        [("cohort basis", "F", "US", 900), ("cohort basis", "G", "US", 100), ("cohort basis", None, "US", 1000)],
        "basis string, family string, region string, baseline_expiries bigint")
    first, second = mix.mix_adjusted_rate(actuals, baseline).orderBy("period").collect()
    assert (first.renewals, first.expiries, first.mix_adjusted_rate, first.weight_covered) == (514, 1020, 0.5, 0.5)
    assert (second.actual_rate, second.mix_adjusted_rate, second.weight_covered) == (None, None, 0.0)
