"""Site performance maintained from streams of sessions and purchases.

Both feeds are read as streams.  Each micro-batch lands its raw rows in a
landed table (partitioned by month of activity) and then restates, in the
published table, every date the new rows can change:

* the dates of new session rows;
* the dates of new purchase rows, and every date holding a purchase row of the
  same session ids -- a session's purchase flag is placed on one row across
  all of its dates, so a late purchase can move it to another date.

Restating recomputes site performance over the landed tables and replaces
exactly those date partitions.  Only the session rows of the affected dates go
into it; purchases go in whole, because the per-session flag is taken over all
of a session's dates.  While no sessions have landed there is nothing to
restate, so purchases are only landed.

Landing is idempotent: purchase lines already landed are skipped by key, and
repeated session rows are harmless because the build counts each eligible
session row once.  A micro-batch replayed after a restart therefore changes
nothing, and the final table equals a full build over everything that landed,
however the rows were split into batches and however late they arrived.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subfunnel import workspace
from subfunnel.plans import attribution
from subfunnel.sources import sinks

# Landed rows are partitioned by month of activity; the published table by day.
LANDED_PARTITION = "activity_month"
PURCHASE_KEY = [LANDED_PARTITION, "activity_date", "bill_id", "line_number"]


def _month():
    return F.trunc(F.col("activity_date"), "month")


class SitePerformanceStream:
    """The landed tables, the published table and the restatement of one site-performance stream."""

    def __init__(
        self,
        spark: SparkSession,
        db: str,
        ranking: DataFrame,
        groups: DataFrame,
        lo: dt.date,
        hi: dt.date,
        match: str = "exact",
    ):
        self.spark = spark
        self.db = db
        self.ranking = ranking
        self.groups = groups
        self.lo = lo
        self.hi = hi
        self.match = match
        self.sessions = f"{db}.sessions_landed"
        self.purchases = f"{db}.purchases_landed"
        self.target = f"{db}.site_performance"
        # Micro-batches of the two streams run on separate threads; landing and
        # restating are serialised so each restatement sees both landed tables.
        self._lock = threading.Lock()

    def declare(self, sessions_schema, purchases_schema) -> None:
        """Create the landed tables (empty) when they do not exist yet."""
        for table, schema in ((self.sessions, sessions_schema), (self.purchases, purchases_schema)):
            if not sinks.table_exists(self.spark, table):
                empty = self.spark.createDataFrame([], schema).withColumn(LANDED_PARTITION, _month())
                empty.write.partitionBy(LANDED_PARTITION).saveAsTable(table)

    def _land(self, rows: DataFrame, table: str, key: list[str] | None) -> None:
        new = rows.withColumn(LANDED_PARTITION, _month())
        if key:
            # Only the months the batch touches are read back for the duplicate check.
            months = [r[0] for r in new.select(LANDED_PARTITION).distinct().collect()]
            held = sinks.fresh_table(self.spark, table).filter(F.col(LANDED_PARTITION).isin(months))
            new = new.dropDuplicates(key).join(held.select(*key), key, "left_anti")
        # One writer per month, so a batch adds one file to each month it touches.
        new.hint("rebalance", F.col(LANDED_PARTITION)).select(*self.spark.table(table).columns).write.insertInto(table)

    def _landed(self, table: str) -> DataFrame:
        return sinks.fresh_table(self.spark, table).drop(LANDED_PARTITION)

    def _dates(self, rows: DataFrame) -> list[dt.date]:
        """The distinct dates of ``rows`` inside the reporting window (at most one per day of it)."""
        in_window = rows.filter(F.col("activity_date").between(F.lit(self.lo), F.lit(self.hi)))
        return sorted(r[0] for r in in_window.select("activity_date").distinct().collect())

    def on_sessions(self, batch: DataFrame, _batch_id: int) -> None:
        with self._lock:
            rows = batch.persist()
            try:
                self._land(rows, self.sessions, None)
                self.restate(self._dates(rows))
            finally:
                rows.unpersist()

    def on_purchases(self, batch: DataFrame, _batch_id: int) -> None:
        with self._lock:
            rows = batch.persist()
            try:
                self._land(rows, self.purchases, PURCHASE_KEY)
                if not sinks.has_partitions(self.spark, self.sessions):
                    return
                touched = rows.select("session_id").filter(F.col("session_id").isNotNull()).distinct()
                related = self._landed(self.purchases).join(touched, "session_id", "left_semi")
                self.restate(self._dates(rows.select("activity_date").unionByName(related.select("activity_date"))))
            finally:
                rows.unpersist()

    def recomputed(self, dates: list[dt.date]) -> DataFrame:
        """Site performance of ``dates`` from the landed tables.

        Session rows only matter on their own date, so they are filtered before
        anything is computed: a filter on the result would reach only some of
        the steps that read the sessions, and those could not share one shuffle.
        Purchases are read whole, because a session's purchase flag is taken
        over all of its dates.
        """
        months = sorted({d.replace(day=1) for d in dates})
        sessions = sinks.fresh_table(self.spark, self.sessions).filter(
            F.col(LANDED_PARTITION).isin(months) & F.col("activity_date").isin(dates))
        return attribution.site_performance(
            sessions.drop(LANDED_PARTITION), self._landed(self.purchases),
            self.ranking, self.groups, self.lo, self.hi, self.match,
        )

    def restate(self, dates: list[dt.date]) -> None:
        """Recompute site performance for ``dates`` from the landed tables and replace them in the target.

        When the target already holds some of the dates, the recomputation is
        staged first, so the target is touched only once it exists; those
        dates' partitions are then dropped and the staged rows appended.  A
        stop in between is repaired by the replay of the same micro-batch,
        which restates the same dates again.
        """
        if not dates:
            return
        fresh = self.recomputed(dates)
        if not sinks.table_exists(self.spark, self.target):
            sinks.replace_table(fresh, self.target, partition_by=["activity_date"])
            return
        cols = sinks.fresh_table(self.spark, self.target).columns
        held = sorted(sinks.partition_dates(self.spark, self.target, "activity_date") & set(dates))
        if not held:
            # Nothing published for these dates yet: a failed write commits nothing, so no staging is needed.
            fresh.hint("rebalance", F.col("activity_date")).select(*cols).write.insertInto(self.target)
            return
        staged = workspace.materialise(fresh, f"{self.target}_staged")
        sinks.drop_partitions(self.spark, self.target, "activity_date", held)
        staged.hint("rebalance", F.col("activity_date")).select(*cols).write.insertInto(self.target)

    def _writer(self, name: str, stream: DataFrame, handler):
        return stream.writeStream.foreachBatch(handler).option(
            "checkpointLocation", workspace.stream_checkpoint(self.spark, self.db, f"site_performance_{name}")
        )

    def start(self, sessions_stream: DataFrame, purchases_stream: DataFrame) -> list[StreamingQuery]:
        """Start both streams to run until stopped; their progress is kept on shared storage so a restart resumes."""
        self.declare(sessions_stream.schema, purchases_stream.schema)
        return [
            self._writer("sessions", sessions_stream, self.on_sessions).start(),
            self._writer("purchases", purchases_stream, self.on_purchases).start(),
        ]

    def catch_up(self, sessions_stream: DataFrame, purchases_stream: DataFrame) -> None:
        """Process everything landed so far and stop, resuming from the stored progress.

        Purchases go first: a restatement of dates whose sessions have not
        landed yet computes nothing, so the sessions pass then builds each date
        once instead of every date being built by both feeds.
        """
        self.declare(sessions_stream.schema, purchases_stream.schema)
        for name, stream, handler in (
            ("purchases", purchases_stream, self.on_purchases),
            ("sessions", sessions_stream, self.on_sessions),
        ):
            self._writer(name, stream, handler).trigger(availableNow=True).start().awaitTermination()

    def published(self) -> DataFrame:
        if not sinks.table_exists(self.spark, self.target):
            return self.spark.createDataFrame([], attribution.site_performance(
                self._landed(self.sessions), self._landed(self.purchases),
                self.ranking, self.groups, self.lo, self.hi, self.match,
            ).schema)
        return sinks.fresh_table(self.spark, self.target).select(*attribution.PERFORMANCE_COLUMNS)
