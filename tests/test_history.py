"""The stored renewal history: backfill, refresh, archive and replaced dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from subfunnel import jobs, workspace
from subfunnel.plans import history, reference_sql, renewals
from subfunnel.sources import loads, sinks
from subfunnel.sources.tables import read_declared

D = dt.date
PERIOD = (D(2025, 1, 15), D(2025, 6, 10))


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backfill_matches_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    sql = reference_sql.load("renewal_history_backfill", start=jobs.BILLING_START, as_of=jobs.BILLING_AS_OF)
    assert_same(jobs.renewal_history_backfill(spark, folder), folder, sql)


def test_a_stopped_backfill_goes_on_without_lost_or_repeated_rows(spark, odd, monkeypatch):
    db = workspace.new_database(spark)
    facts = renewals.stacked_bases(read_declared(spark, odd, "subscriptions"), *PERIOD)
    whole = history.backfill(spark, facts, f"{db}.whole", f"{db}.whole_ledger", *PERIOD)

    class Stopped(Exception):
        pass

    real, calls = sinks.append_rows, []

    def stop_at_third_entry(df, table):
        calls.append(table)
        if len(calls) == 3:
            raise Stopped
        return real(df, table)

    monkeypatch.setattr(sinks, "append_rows", stop_at_third_entry)
    with pytest.raises(Stopped):
        history.backfill(spark, facts, f"{db}.part", f"{db}.part_ledger", *PERIOD, months_at_once=1)
    assert spark.table(f"{db}.part_ledger").select("month").distinct().count() == 2
    # The third month was written but not entered; let it hold rubbish too.
    spark.table(f"{db}.part").filter(F.col("month") == D(2025, 3, 1)).write.insertInto(f"{db}.part")
    resumed = history.backfill(spark, facts, f"{db}.part", f"{db}.part_ledger", *PERIOD, months_at_once=2)
    assert _same(resumed, whole)
    assert _same(spark.table(f"{db}.part"), spark.table(f"{db}.whole"))
    assert _same(spark.table(f"{db}.whole").drop("month"), facts)


def test_refresh_restates_what_late_lines_touch(spark, odd):
    subs = read_declared(spark, odd, "subscriptions")
    db = workspace.new_database(spark)
    marks = [dt.datetime(2025, 4, 1), dt.datetime(2025, 8, 1), dt.datetime(2027, 1, 1)]

    def refresh(name, until):
        return history.refresh(spark, subs, f"{db}.{name}", f"{db}.{name}_mark", *PERIOD, until)

    def sums(until):
        facts = renewals.stacked_bases(subs.filter(F.col("loaded_at") <= F.lit(until)), *PERIOD)
        rows = facts.groupBy("basis", "bill_date").agg(*[F.coalesce(F.sum(m), F.lit(0)) for m in ("expiry_qty", "renewal_qty", "renewal_receipt")])
        return {(r[0], r[1]): tuple(r)[2:] for r in rows.collect()}

    for mark in marks:
        refresh("steps", mark)
    refresh("once", marks[0])
    report = refresh("once", marks[2]).collect()
    full = renewals.stacked_bases(subs, *PERIOD)
    assert _same(spark.table(f"{db}.steps").drop("month"), full) and _same(spark.table(f"{db}.once").drop("month"), full)
    before, after = sums(marks[0]), sums(marks[2])
    want = {k: (before.get(k, (0, 0, 0)), after.get(k, (0, 0, 0))) for k in before.keys() | after.keys()}
    assert report and {(r.basis, r.bill_date): (tuple(r)[2::2], tuple(r)[3::2]) for r in report} == {k: v for k, v in want.items() if v[0] != v[1]}
    assert refresh("once", marks[2]).isEmpty()


def _months(spark, table, rows):
    # Made-up rows of a table partitioned by month.
    df = spark.createDataFrame(rows, "id int, paid_through_month date")
    return sinks.replace_table(df, table, partition_by=["paid_through_month"])


def test_archive_moves_old_months_only(spark):
    db = workspace.new_database(spark)
    table, archive, as_of = f"{db}.lines", f"{db}.archive", D(2026, 5, 20)
    _months(spark, table, [(1, D(2023, 4, 1)), (2, D(2023, 5, 1)), (3, D(2022, 1, 1)), (3, D(2022, 1, 1)), (4, None)])
    kept = set(spark.table(table).filter("id IN (2, 4)").inputFiles())
    assert loads.archive_months(spark, table, archive, as_of) == [D(2022, 1, 1), D(2023, 4, 1)]
    assert sorted(r.id for r in spark.table(archive).collect()) == [1, 3, 3]
    assert set(spark.table(table).inputFiles()) <= kept
    # A late row, and a month that a stopped run had archived but not yet dropped.
    _months(spark, table, [(2, D(2023, 5, 1)), (3, D(2022, 1, 1)), (3, D(2022, 1, 1)), (5, D(2023, 4, 1))])
    loads.archive_months(spark, table, archive, as_of)
    assert sorted(r.id for r in spark.table(archive).collect()) == [1, 3, 3, 5]
    assert [r.id for r in spark.table(table).collect()] == [2]
    assert loads.archive_months(spark, table, archive, as_of) == []


def test_replaced_dates_are_overwritten_and_emptied_ones_dropped(spark, monkeypatch):
    db = workspace.new_database(spark)
    table = f"{db}.lines"
    _months(spark, table, [(1, D(2025, 1, 1)), (2, D(2025, 2, 1)), (3, D(2025, 3, 1)), (4, D(2025, 4, 1))])
    staged = workspace.materialise(spark.createDataFrame([(20, D(2025, 2, 1)), (99, D(2026, 1, 1))], "id int, paid_through_month date"), f"{db}.staged")
    seen, drop = [], sinks.drop_partitions

    def look(spark_, name, column, values):
        seen.append(sorted(r.id for r in spark_.table(name).collect()))
        drop(spark_, name, column, values)

    monkeypatch.setattr(sinks, "drop_partitions", look)
    sinks.replace_date_range(staged, table, "paid_through_month", D(2025, 2, 1), D(2025, 3, 1))
    assert seen == [[1, 3, 4, 20]]
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 4, 20]
