import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from subfunnel import jobs, workspace
from subfunnel.plans import reference_sql
from subfunnel.sources import loads, schemas, sinks

PARAMS = dict(start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF, mark=jobs.MERGE_MARK, until=jobs.LOAD_UNTIL)


@pytest.mark.parametrize(
    "name",
    [
        "subscriptions_clean_load", "sessions_clean_load", "subscriptions_upsert",
        "subscriptions_incremental_load", "archive_old_rows", "step_count_drift",
    ],
)
def test_loads_match_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, reference_sql.load(name, **PARAMS))


def test_schema_validation_refuses_changed_feed(spark, sf0001, tmp_path):
    from subfunnel.sources.tables import read_declared

    changed = spark.read.parquet(f"{sf0001}/purchases.parquet").withColumn("units", F.col("units").cast("string"))
    changed.write.parquet(str(tmp_path / "purchases.parquet"))
    with pytest.raises(ValueError, match="schema differs"):
        read_declared(spark, str(tmp_path), "purchases")


def _table(spark, rows):
    return spark.createDataFrame(rows, "k int, v string, d date, loaded_at timestamp_ntz")


def test_upsert_is_repeatable_and_resumes(spark):
    db = workspace.new_database(spark)
    target = f"{db}.t"
    month = F.trunc("d", "month")
    base = _table(spark, [
        (1, "a", dt.date(2024, 1, 5), dt.datetime(2024, 1, 6)),
        (2, "b", dt.date(2024, 2, 5), dt.datetime(2024, 2, 6)),
        (3, "c", dt.date(2024, 3, 5), dt.datetime(2024, 3, 6)),
    ]).withColumn("m", month)
    sinks.replace_table(base, target, partition_by=["m"])
    changes = _table(spark, [
        (1, "a2", dt.date(2024, 2, 7), dt.datetime(2024, 4, 1)),
        (1, "a2", dt.date(2024, 2, 7), dt.datetime(2024, 4, 1)),
        (4, "d", dt.date(2024, 4, 1), dt.datetime(2024, 4, 2)),
    ])
    loads.upsert_by_key(spark, target, changes, ["k"], "m", month, f"{db}.log")
    first = sorted(tuple(r) for r in spark.table(target).select("k", "v", "d").collect())
    assert first == [(1, "a2", dt.date(2024, 2, 7)), (2, "b", dt.date(2024, 2, 5)), (3, "c", dt.date(2024, 3, 5)),
                     (4, "d", dt.date(2024, 4, 1))]
    loads.upsert_by_key(spark, target, changes, ["k"], "m", month, f"{db}.log")
    assert sorted(tuple(r) for r in spark.table(target).select("k", "v", "d").collect()) == first


def test_incremental_load_never_repeats_rows(spark):
    db = workspace.new_database(spark)
    src = _table(spark, [
        (1, "a", dt.date(2024, 1, 5), dt.datetime(2024, 1, 6)),
        (1, "a", dt.date(2024, 1, 5), dt.datetime(2024, 1, 6)),
        (2, "b", dt.date(2023, 6, 5), dt.datetime(2024, 2, 6)),
        (3, "c", dt.date(2024, 3, 5), dt.datetime(2024, 3, 6)),
    ])
    target, state = f"{db}.t", f"{db}.mark"
    got = loads.load_incremental(spark, src, target, state, dt.datetime(2024, 2, 1), keys=["k"], partition_col="m",
                                 partition_expr=F.trunc("d", "month"))
    assert got.count() == 1
    assert loads.stored_mark(spark, state) == dt.datetime(2024, 1, 6)
    loads.load_incremental(spark, src, target, state, dt.datetime(2024, 2, 1), keys=["k"], partition_col="m",
                           partition_expr=F.trunc("d", "month"))
    assert spark.table(target).count() == 1
    loads.load_incremental(spark, src, target, state, dt.datetime(2024, 12, 1), keys=["k"], partition_col="m",
                           partition_expr=F.trunc("d", "month"))
    assert sorted(r[0] for r in spark.table(target).select("k").collect()) == [1, 2, 3]
    assert loads.stored_mark(spark, state) == dt.datetime(2024, 3, 6)


@pytest.mark.parametrize("stop_at", ["before dropping", "after dropping"])
def test_changes_survive_a_stopped_merge(spark, monkeypatch, stop_at):
    db = workspace.new_database(spark)
    target, month = f"{db}.t", F.trunc("d", "month")
    row = lambda k, v: (k, v, dt.date(2024, k, 5), dt.datetime(2024, k, 6))
    sinks.replace_table(_table(spark, [row(1, "a"), row(2, "b"), row(3, "c")]).withColumn("m", month), target, partition_by=["m"])
    drop = sinks.drop_partitions

    def stopped(*args):
        if stop_at == "after dropping":
            drop(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "drop_partitions", stopped)
    with pytest.raises(RuntimeError):
        loads.upsert_by_key(spark, target, _table(spark, [row(2, "b2")]), ["k"], "m", month, f"{db}.log")
    monkeypatch.setattr(sinks, "drop_partitions", drop)
    loads.upsert_by_key(spark, target, _table(spark, [row(3, "c2")]), ["k"], "m", month, f"{db}.log")
    assert sorted(map(tuple, spark.table(target).select("k", "v").collect())) == [(1, "a"), (2, "b2"), (3, "c2")]


def test_merge_leaves_the_files_of_months_without_replaced_rows(spark):
    db = workspace.new_database(spark)
    target, month = f"{db}.t", F.trunc("d", "month")
    row = lambda k, v, m: (k, v, m and dt.date(2024, m, 5), dt.datetime(2024, 6, 6))
    sinks.replace_table(_table(spark, [row(1, "a", 1), row(2, "b", 2), row(3, "c", 3)]).withColumn("m", month), target, partition_by=["m"])
    files = lambda: {r[0].month: r[1] for r in spark.table(target).filter("v in ('a', 'b', 'c')").select("m", F.input_file_name()).collect()}
    before = files()
    loads.upsert_by_key(spark, target, _table(spark, [row(2, "b2", 3), row(4, "d", 1), row(5, "e", 4)]), ["k"], "m", month, f"{db}.log")
    assert sorted(map(tuple, spark.table(target).select("k", "v").collect())) == [(1, "a"), (2, "b2"), (3, "c"), (4, "d"), (5, "e")]
    assert files() == {m: f for m, f in before.items() if m != 2}


def test_merge_stopped_after_appending_adds_no_row_twice(spark, monkeypatch):
    db = workspace.new_database(spark)
    target, month = f"{db}.t", F.trunc("d", "month")
    row = lambda k, v, m: (k, v, m and dt.date(2024, m, 5), dt.datetime(2024, 6, 6))
    held = [row(1, "a", 1), row(2, "b", 2), row(None, "n", 3), row(6, "f", 2), row(6, "f", 5)]
    sinks.replace_table(_table(spark, held).withColumn("m", month), target, partition_by=["m"])
    record = loads._record

    def stopped(spark, state_table, staging, status):
        if status == "done":
            raise RuntimeError("stopped")
        record(spark, state_table, staging, status)

    monkeypatch.setattr(loads, "_record", stopped)
    changes = [row(2, "b2", 4), row(4, "d", 1), row(5, "e", None), row(None, "n", 3)]
    with pytest.raises(RuntimeError):
        loads.upsert_by_key(spark, target, _table(spark, changes), ["k"], "m", month, f"{db}.log")
    monkeypatch.setattr(loads, "_record", record)
    loads.upsert_by_key(spark, target, _table(spark, []), ["k"], "m", month, f"{db}.log")
    got = sorted(tuple(r) for r in spark.table(target).selectExpr("coalesce(k, 0)", "v", "coalesce(month(d), 0)").collect())
    assert got == [(0, "n", 3), (0, "n", 3), (1, "a", 1), (2, "b2", 4), (4, "d", 1), (5, "e", 0), (6, "f", 2), (6, "f", 5)]


def test_one_dominant_partition_is_written_by_several_tasks(spark):
    db = workspace.new_database(spark)
    rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), F.when(F.col("id") % 50 == 0, "rare").otherwise("hot").alias("p"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")
    try:
        written = sinks.replace_table(rows, f"{db}.skewed", partition_by=["p"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert written.count() == 400_000
    assert written.filter("p = 'hot'").select(F.input_file_name()).distinct().count() > 1
