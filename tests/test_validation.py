import datetime as dt

import pytest

from subfunnel import jobs, workspace
from subfunnel.operators import quality as Q
from subfunnel.plans import validation

DAY = dt.date(2025, 3, 1)
SCHEMA = "id long, day date, amount double, kind string"


def _spec(spark):
    parents = spark.createDataFrame([("a",), ("b",)], "name string")
    return validation.ValidationSpec(
        "lines", ["id"], "day", DAY, dt.date(2025, 3, 31), dt.date(2025, 4, 1), measures=["amount"], measure_hi=100,
        parents=[validation.Parent("kind", parents, "name", "kind")], accepted={"kind": ["a", "b"]})


def _rows(report):
    return sorted(tuple(r) for r in report.collect())


def test_only_valid_loads_are_published(spark):
    db, spec = workspace.new_database(spark), _spec(spark)
    good = spark.createDataFrame([(1, DAY, 5.0, "a"), (2, DAY, None, "b")], SCHEMA)
    assert validation.publish_validated(good, spec, f"{db}.lines", f"{db}.report").count() == 2
    assert _rows(spark.table(f"{db}.report")) == _rows(validation.validation_report(good, spec))

    for bad in [(3, DAY, -1.0, "a"), (3, DAY, 101.0, "a"), (None, DAY, 1.0, "a"), (3, dt.date(2025, 2, 1), 1.0, "a"),
                (3, DAY, 1.0, "c"), (1, DAY, 1.0, "a")]:
        load = good.unionByName(spark.createDataFrame([bad], SCHEMA))
        with pytest.raises(validation.LoadRefused):
            validation.publish_validated(load, spec, f"{db}.lines", f"{db}.report")
        assert _rows(spark.table(f"{db}.report")) == _rows(validation.validation_report(load, spec))
        assert spark.table(f"{db}.lines").count() == 2

    more = good.unionByName(spark.createDataFrame([(3, DAY, 1.0, "b")], SCHEMA))
    assert validation.publish_validated(more, spec, f"{db}.lines", f"{db}.report").count() == 3


def test_an_empty_load_is_refused(spark):
    db = workspace.new_database(spark)
    with pytest.raises(validation.LoadRefused):
        validation.publish_validated(spark.createDataFrame([], SCHEMA), _spec(spark), f"{db}.lines", f"{db}.report")
    assert not spark.catalog.tableExists(f"{db}.lines")


def test_checks_without_groups_share_one_scan(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([(1, DAY, 5.0, "a")], SCHEMA).write.parquet(path)
    df = spark.read.parquet(path)
    checks = [Q.not_null(["id", "day"]), Q.date_range("day", DAY, DAY, DAY), Q.value_range(["amount"])]
    plan = Q.run_scan_checks(df, checks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_reconciled_totals_are_computed_once(spark, sf0001):
    df = jobs.check_reconcile(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    computed = [line for line in plan.splitlines() if "Subquery subquery#" in line and "Reused" not in line]
    assert 0 < len(computed) <= 3
