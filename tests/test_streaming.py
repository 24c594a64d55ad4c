"""Streaming ingest and streamed site performance, fed with files landed in several batches."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from subfunnel import jobs, workspace
from subfunnel.plans import attribution
from subfunnel.sources import loads, schemas, sinks
from subfunnel.streaming import ingest
from subfunnel.streaming.site_performance import SitePerformanceStream


def _land(table, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _slices(table, parts):
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _stream(spark, folder, name):
    return spark.readStream.schema(schemas.struct_type(schemas.INPUTS[name])).option("maxFilesPerTrigger", 1).parquet(folder)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _ingest(spark, feed, db):
    return ingest.start_ingest(
        _stream(spark, feed, "subscriptions"), f"{db}.clean", f"{db}.quarantine",
        workspace.stream_checkpoint(spark, db, "ingest"), loads.LINE_KEY,
        F.col("paid_through_date").isNull(), loads.MONTH_COLUMN, F.trunc("paid_through_date", "month"),
    )


def test_ingest_keeps_each_line_once_across_batches_and_restarts(spark, odd):
    raw = pq.read_table(f"{odd}/subscriptions.parquet")
    by_load = raw.sort_by([("loaded_at", "ascending")])
    parts = _slices(by_load, 4)
    # A later file re-delivers copies of lines from the first file, and the
    # rows loaded last include lines months after their business date.
    copies = parts[0].slice(0, max(1, parts[0].num_rows // 3))
    feed = tempfile.mkdtemp(prefix="feed-")
    db = workspace.new_database(spark)
    _land(parts[0], feed, "a0")
    _land(parts[1], feed, "a1")
    _ingest(spark, feed, db).awaitTermination()
    first = sinks.fresh_table(spark, f"{db}.clean").count()
    assert first > 0
    _land(parts[2], feed, "a2")
    _land(copies, feed, "a3")
    _land(parts[3], feed, "a4")
    _ingest(spark, feed, db).awaitTermination()

    full = spark.read.parquet(f"{odd}/subscriptions.parquet").distinct()
    clean = sinks.fresh_table(spark, f"{db}.clean").drop(loads.MONTH_COLUMN)
    _same(clean.select(*full.columns), full.filter(F.col("paid_through_date").isNotNull()))
    _same(sinks.fresh_table(spark, f"{db}.quarantine").select(*full.columns), full.filter(F.col("paid_through_date").isNull()))
    late = full.filter(F.datediff(F.to_date("loaded_at"), F.col("paid_through_date")) > 100)
    assert late.count() == 0 or clean.join(late.select(*loads.LINE_KEY), loads.LINE_KEY, "left_semi").count() == late.count()

    # A batch replayed after a stop (sink done, progress not yet recorded) adds nothing.
    before = sinks.fresh_table(spark, f"{db}.clean").count()
    replay = spark.read.parquet(os.path.join(feed, "a2.parquet"))
    ingest.ingest_batch(replay, f"{db}.clean", f"{db}.quarantine", loads.LINE_KEY,
                        F.col("paid_through_date").isNull(), loads.MONTH_COLUMN, F.trunc("paid_through_date", "month"))
    assert sinks.fresh_table(spark, f"{db}.clean").count() == before


def test_one_line_per_key_is_kept_without_aggregating_whole_rows(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, None, "b"), (1, None, "b"), (None, None, None), (None, None, None), (2, 1, None)]
    kept = ingest.one_per_key(spark.createDataFrame(rows, "bill int, line int, text string"), ["bill", "line"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, set(rows)))
    # Repeats of a key are dropped on both sides of the shuffle, so a key with very many copies fills no task.
    assert plan.count("WindowGroupLimit") == 2 and "Aggregate" not in plan


def test_site_performance_stream_equals_a_full_build(spark, odd):
    sessions = pq.read_table(f"{odd}/sessions.parquet")
    purchases = pq.read_table(f"{odd}/purchases.parquet")
    s_parts = _slices(sessions.sort_by([("loaded_at", "ascending")]), 3)
    # Purchases arrive newest dates first, so older dates are restated late.
    p_parts = _slices(purchases.sort_by([("activity_date", "descending")]), 3)
    s_feed, p_feed = tempfile.mkdtemp(prefix="sessions-"), tempfile.mkdtemp(prefix="purchases-")
    t_ranking = spark.read.parquet(f"{odd}/code_ranking.parquet")
    t_groups = spark.read.parquet(f"{odd}/code_groups.parquet")
    db = workspace.new_database(spark)

    def run(together=False):
        job = SitePerformanceStream(spark, db, t_ranking, t_groups, jobs.WEB_LO, jobs.WEB_HI)
        if together:
            # Both feeds running at once, each query stopped once it has caught up.
            queries = job.start(_stream(spark, s_feed, "sessions"), _stream(spark, p_feed, "purchases"))
            for q in queries:
                q.processAllAvailable()
                q.stop()
        else:
            job.catch_up(_stream(spark, s_feed, "sessions"), _stream(spark, p_feed, "purchases"))
        return job

    _land(s_parts[0], s_feed, "s0")
    _land(p_parts[0], p_feed, "p0")
    _land(p_parts[1], p_feed, "p1")
    run(together=True)
    _land(s_parts[1], s_feed, "s1")
    _land(s_parts[2], s_feed, "s2")
    _land(p_parts[2], p_feed, "p2")
    # Purchase lines delivered a second time.
    mask = pc.equal(pc.bit_wise_and(purchases.column("line_number").fill_null(0), 1), 1)
    _land(purchases.filter(mask), p_feed, "p3")
    job = run()

    want = attribution.site_performance(
        spark.read.parquet(f"{odd}/sessions.parquet"), spark.read.parquet(f"{odd}/purchases.parquet"),
        t_ranking, t_groups, jobs.WEB_LO, jobs.WEB_HI,
    )
    _same(job.published(), want.select(*attribution.PERFORMANCE_COLUMNS))


def test_restating_shuffles_the_sessions_once_and_waits_for_them(spark, odd, monkeypatch):
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("sessions", "purchases", "code_ranking", "code_groups")}
    db = workspace.new_database(spark)
    job = SitePerformanceStream(spark, db, tables["code_ranking"], tables["code_groups"], jobs.WEB_LO, jobs.WEB_HI)
    job.declare(tables["sessions"].schema, tables["purchases"].schema)
    restated = []
    monkeypatch.setattr(job, "restate", restated.append)
    job.on_purchases(tables["purchases"], 0)
    assert restated == [] and job.published().count() == 0
    job.on_sessions(tables["sessions"], 0)
    job.on_purchases(tables["purchases"], 1)
    assert len(restated) == 2 and set(restated[1]) <= {r[0] for r in tables["purchases"].select("activity_date").collect()}

    # Without adaptive execution, the plan names shared shuffles before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job.recomputed(restated[0][:3])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    with_lists = [line for line in plan.splitlines() if "Scan parquet" in line and "page_paths" in line]
    assert len(with_lists) == 1
