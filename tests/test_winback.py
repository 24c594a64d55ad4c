import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same
from subfunnel import jobs
from subfunnel.plans import reference_sql, winback


def test_winback_flags_match_sql(spark, sf001):
    df = jobs.winback_flags(spark, sf001)
    sql = reference_sql.load("winback_flags", start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF)
    assert_same(df, sf001, sql)


def test_level_flags_imply_rebuy(spark, odd):
    flags = winback.winback_flags(spark.read.parquet(f"{odd}/subscriptions.parquet"), jobs.BILLING_START, jobs.BILLING_AS_OF)
    bad = flags.filter(
        (F.col("group_flag") > F.col("rebuy_flag"))
        | (F.col("subline_flag") > F.col("rebuy_flag"))
        | (F.col("line_flag") > F.col("rebuy_flag"))
        | (F.col("version_flag") > F.col("rebuy_flag"))
    )
    assert bad.count() == 0
    assert flags.count() == flags.select(*winback.KEY).distinct().count()


def _line(**kw):
    base = dict(
        resource_id="r1", family="Hosting", prior_customer_id=1, cancel_date=None,
        purchase_date=dt.date(2024, 1, 1), prior_purchase_kind="Renewal", sequence_number=2,
        prior_group="G", prior_subline="S", prior_line="L", prior_version="V",
        prior_exclude_reason=None, prior_primary=True,
    )
    base.update(kw)
    return base


SCHEMA = (
    "resource_id string, family string, prior_customer_id bigint, cancel_date date, purchase_date date, "
    "prior_purchase_kind string, sequence_number int, prior_group string, prior_subline string, "
    "prior_line string, prior_version string, prior_exclude_reason string, prior_primary boolean"
)


def test_band_edges_nulls_and_levels(spark):
    c = dt.date(2024, 3, 1)
    new = dict(prior_purchase_kind="New Purchase", sequence_number=1)
    rows = [
        _line(resource_id="a", cancel_date=c),
        _line(resource_id="a", cancel_date=c),  # repeated delivery
        _line(resource_id="b", cancel_date=c, prior_customer_id=2),
        _line(resource_id="c", cancel_date=c, family=None),
        _line(resource_id="d", cancel_date=c, prior_customer_id=3),
        _line(resource_id="x", purchase_date=c + dt.timedelta(days=30), prior_group="H", **new),
        _line(resource_id="y", prior_customer_id=2, purchase_date=c + dt.timedelta(days=61), **new),
        _line(resource_id="z", prior_customer_id=3, purchase_date=c + dt.timedelta(days=60), prior_version="V2", **new),
        _line(resource_id="w", family=None, purchase_date=c + dt.timedelta(days=40), **new),
        _line(resource_id="e", cancel_date=c, prior_group=" Domains"),
        _line(resource_id="f", cancel_date=c, prior_group="domains"),
        _line(resource_id="g", cancel_date=c, prior_primary=None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        r["resource_id"]: (r["rebuy_flag"], r["group_flag"], r["subline_flag"], r["line_flag"], r["version_flag"])
        for r in winback.winback_flags(df, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    }
    assert got["a"] == (1, 0, 1, 1, 1)
    assert got["b"] == (0, 0, 0, 0, 0)
    assert got["c"] == (0, 0, 0, 0, 0)
    assert got["d"] == (1, 1, 1, 1, 0)
    assert got["e"] == (1, 0, 1, 1, 1)
    assert "f" not in got and "g" not in got


def test_a_false_flag_is_found(spark, odd):
    subs = spark.read.parquet(f"{odd}/subscriptions.parquet")
    flags = winback.winback_flags(subs, jobs.BILLING_START, jobs.BILLING_AS_OF)
    unsupported = lambda table: winback.unsupported_flags(table, subs, jobs.BILLING_START, jobs.BILLING_AS_OF).count()
    assert unsupported(flags) == 0
    false = flags.filter("rebuy_flag = 0").limit(1).withColumn("rebuy_flag", F.lit(1))
    assert unsupported(flags.unionByName(false)) == 1
