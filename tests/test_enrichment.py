import contextlib
import datetime as dt
import io
import re

import pytest

from helpers import spark_rows
from subfunnel import jobs
from subfunnel.operators import profile

PARAMS = dict(
    start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF, today=jobs.TODAY, now=jobs.RUN_NOW,
    zone="America/Los_Angeles", excluded_customer=jobs.EXCLUDED_CUSTOMER, current_source=jobs.CURRENT_SOURCE,
)


def test_dimension_key_separates_null_and_text(spark):
    from subfunnel.functions.columns import dimension_key

    df = spark.createDataFrame([(None, "a"), ("NULL", "a"), ("", "a"), ("~", "a"), ("a|", "b"), ("a", "|b")], "x string, y string")
    keys = [r[0] for r in df.select(dimension_key(["x", "y"])).collect()]
    assert len(set(keys)) == len(keys)
    assert all(len(k) == 32 for k in keys)


def test_ticket_tag_prefers_line_comments(spark):
    from subfunnel.functions.columns import ticket_tag

    # Made-up comment texts for the test.
    rows = [
        ("/* jira: AB-1 */ -- JIRA:cd-22",),
        ("-- jira:  XY-9 and -- jira: XY-10",),
        ("/*jira:QQ-3*/",),
        ("jira: NO-1",),
        (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(ticket_tag("t")).collect()]
    assert got == ["cd-22", "XY-9", "QQ-3", None, None]


def test_data_dictionary_matches_brute_force(spark, odd):
    df = spark.read.parquet(f"{odd}/purchases.parquet")
    got = {r["column_name"]: r for r in profile.data_dictionary(df).collect()}
    pdf = df.toPandas()
    for i, f in enumerate(df.schema.fields):
        r = got[f.name]
        assert r["position"] == i + 1
        assert r["data_type"] == f.dataType.simpleString()
        col = pdf[f.name]
        assert r["null_count"] == int(col.isna().sum())
        assert r["distinct_count"] == int(col.dropna().nunique())
        values = [v for v in col.tolist() if v is not None and v == v]
        if f.dataType.simpleString() == "string":
            assert r["min_value"] == (min(values) if values else None)
            assert r["max_value"] == (max(values) if values else None)
