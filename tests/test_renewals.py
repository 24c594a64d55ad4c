import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from subfunnel import jobs
from subfunnel.plans import reference_sql, renewals

PARAMS = dict(start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF, lo=jobs.BASELINE_LO, hi=jobs.BASELINE_HI)


@pytest.mark.parametrize(
    "name",
    [
        "renewal_cohort_base",
        "renewal_cash_expiry_base",
        "renewal_receipt_base",
        "renewal_cash_basis",
        "renewal_cash_basis_union",
        "renewal_cohort_basis",
        "renewal_rates",
        "relative_calendar",
        "baseline_mix",
        "period_actuals",
        "fixed_mix_report",
        "fixed_mix_rate",
    ],
)
def test_renewal_jobs_match_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, reference_sql.load(name, **PARAMS))


def test_union_alignment_keeps_totals(spark, odd):
    subs = spark.read.parquet(f"{odd}/subscriptions.parquet")
    e = renewals.cash_expiry_base(subs, jobs.BILLING_START, jobs.BILLING_AS_OF)
    r = renewals.receipt_base(subs, jobs.BILLING_START, jobs.BILLING_AS_OF)
    measures = ["expiry_qty", "potential_receipt", "renewal_qty", "renewal_revenue", "renewal_revenue_cc"]
    a = renewals.cash_basis(e, r).agg(*[F.sum(m).alias(m) for m in measures]).first()
    b = renewals.cash_basis_union(e, r).agg(*[F.sum(m).alias(m) for m in measures]).first()
    assert a == b
