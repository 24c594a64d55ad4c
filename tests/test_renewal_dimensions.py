"""Dimension rules of the wide renewal bases on hand-built bill lines."""

import datetime as dt
from decimal import Decimal

from subfunnel.plans import renewal_facts, renewals
from subfunnel.sources import schemas

D = dt.date


def _line(**values):
    row = {name: None for name, _ in schemas.SUBSCRIPTIONS}
    row.update(values)
    return row


def _frame(spark, name, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in columns))


def test_wide_dimensions_follow_their_rules(spark):
    # Made-up bill lines: one renewed line with two pillar flags set, one unrenewed line with none.
    lines = [
        _line(resource_id="r1", family="F", paid_through_date=D(2025, 3, 10), billing_due_date=D(2025, 3, 1),
              renewal_date=D(2025, 3, 12), sequence_number=1, bill_type="Renewal", timing="Early",
              timing_monthly="Same Month", auto_renew=True, on_time=True, expiry_qty=1, renewal_qty=1,
              renewal_month_qty=12, expected_receipt=Decimal("10.00"), renewal_receipt=Decimal("9.00"),
              renewal_revenue=Decimal("8.00"), prior_customer_id=7, prior_bill_id=100, prior_line_number=1,
              prior_product_id=1, prior_country_code="US", prior_country="United States", prior_region=None,
              prior_customer_type="Partner", prior_pillar_2=True, prior_pillar_4=True, prior_term_unit="6-month",
              prior_term_qty=1, prior_revenue=Decimal("5.00"), prior_purchase_kind="Renewal",
              renewal_customer_id=7, renewal_bill_id=200, renewal_line_number=1, renewal_product_id=1,
              renewal_country_code="US", renewal_region="United States", renewal_customer_type="Not Evaluated",
              renewal_term_unit="year", renewal_term_qty=1, renewal_purchase_kind="Renewal",
              renewal_revenue_cc=Decimal("8.00"), loaded_at=dt.datetime(2025, 3, 12)),
        _line(resource_id="r2", family="F", paid_through_date=D(2025, 3, 10), billing_due_date=D(2025, 2, 1),
              sequence_number=2, bill_type="Renewal", timing="Late", timing_monthly="Prior Month", expiry_qty=2,
              prior_customer_id=8, prior_bill_id=101, prior_line_number=1, prior_product_id=2,
              prior_country_code="XX", prior_region="Europe", prior_revenue=Decimal("0.00"),
              loaded_at=dt.datetime(2025, 3, 12)),
    ]
    subs = spark.createDataFrame(lines, schemas.struct_type(schemas.SUBSCRIPTIONS))
    products = _frame(spark, "products", schemas.PRODUCTS, [
        (1, "G", "C", "Office Apps", "Basic", "Office Apps Premium", "K", None, "S"),
    ])
    # Made-up country map with one code mapped to two subregions.
    country_map = _frame(spark, "country_map", schemas.COUNTRY_MAP, [("US", "North"), ("US", "South")])
    history = _frame(spark, "history", schemas.CUSTOMER_HISTORY, [
        (7, D(2025, 1, 1), D(2025, 3, 10), True, 3, None, "Organic"),
        (7, D(2025, 1, 1), D(2025, 3, 10), False, 5, None, "Organic"),
        (8, D(2025, 1, 1), D(2025, 3, 10), True, 5, "test account", "Organic"),
        (8, D(2025, 1, 1), D(2025, 3, 10), True, 5, None, "x"),
    ])
    current = _frame(spark, "current", schemas.CUSTOMER_CURRENT, [(7, True, "Organic"), (8, True, "Other")])
    migrations = _frame(spark, "migrations", schemas.MIGRATIONS, [(7, "r1", "F", 100, 1, "move")])
    lk = renewal_facts.lookups(products, country_map, history, current, migrations, 999, "Organic",
                               pillar_labels=["One", "Two", "Three", "Four", "Five"])

    bases = renewal_facts.expiry_bases(subs, lk, D(2025, 1, 1), D(2025, 12, 31))
    got = {(r.kind, r.bill_date, r.family, r.expiry_qty): r for r in bases.collect()}
    cohort = got[("cohort", D(2025, 3, 10), "F", 1)]
    assert cohort.pillar == "Two"
    assert (cohort.region, cohort.customer_type) == ("United States", "Partner")
    assert (cohort.term_unit, cohort.term_qty) == ("Month", 6)
    assert cohort.first_expiry is True and cohort.has_revenue is True and cohort.timing == "Early"
    assert cohort.subregion == "South"
    assert (cohort.fin_line, cohort.fin_subline) == ("Office Apps", "Premium")
    assert cohort.renewal_month == D(2025, 3, 1)
    assert (cohort.multi_product_hist, cohort.category_band, cohort.multi_product_current) == (True, "4 + Products", True)
    assert (cohort.migrated_customer, cohort.migrated_subscription) == ("Migrated Customer", "Migrated Subscription")
    assert (cohort.renewal_qty, cohort.renewal_revenue) == (1, Decimal("8.00"))
    cash = got[("cash", D(2025, 3, 1), "F", 1)]
    assert cash.timing == "Same Month" and cash.category_band == "Not 2+ Product"
    other = got[("cohort", D(2025, 3, 10), "F", 2)]
    assert other.pillar == "Not Evaluated" and other.first_expiry is False and other.has_revenue is False
    assert (other.region, other.customer_type) == ("Europe", "International Independent")
    assert other.subregion is None and other.fin_group is None and other.multi_product_current is None
    assert (other.migrated_customer, other.migrated_subscription) == ("Other", "Other")
    assert (other.multi_product_hist, other.category_band) == (None, "Not 2+ Product")

    receipts = renewal_facts.receipt_base(subs, lk, D(2025, 1, 1), D(2025, 12, 31)).collect()
    assert len(receipts) == 1
    r = receipts[0]
    assert (r.bill_date, r.customer_type, r.term_unit, r.timing) == (D(2025, 3, 12), "US Independent", "Year", "Same Month")
    assert r.renewal_revenue == Decimal("8.00") and r.category_band == "Not 2+ Product"


def test_bills_of_another_purchase_kind_add_nothing(spark):
    # Made-up renewal bills of one day: two count, the others only show that their dimensions occur.
    bill = dict(renewal_date=D(2025, 3, 12), renewal_revenue=Decimal("8.00"), renewal_qty=1)
    lines = [_line(**bill, family=f, renewal_purchase_kind=k) for f, k in (("F", "Renewal"), ("F", "Upgrade"), ("F", None), ("G", "renewal"))]
    lines.append(_line(**bill | dict(renewal_qty=None), family="F", renewal_purchase_kind="Renewal"))
    subs = spark.createDataFrame(lines, schemas.struct_type(schemas.SUBSCRIPTIONS))
    base = renewals.receipt_base(subs, D(2025, 1, 1), D(2025, 12, 31)).collect()
    assert {r.family: (r.renewal_qty, r.renewal_revenue, r.renewal_receipt) for r in base} == {"F": (1, 16, 0), "G": (0, 0, 0)}
