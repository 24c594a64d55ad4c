"""Streaming ingest of the bill-line feed into the clean table.

Each micro-batch is deduplicated on the line key, split into kept rows and
rows set aside (no paid-through date), and appended to the clean and
quarantine tables -- minus the lines those tables already hold.  That last
step makes the sink idempotent: a batch replayed after a restart (the
checkpoint records a batch as done only after its sink call returns) adds
nothing twice, and a copy delivered in a much later batch is still recognised.
No watermark is involved, so a row loaded months after its business date is
kept like any other.

The clean table is partitioned by paid-through month and the duplicate check
joins on that month too; copies share every column, so the check only reads
the months a batch touches instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subfunnel.sources import sinks


def one_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of each key, NULL keys included; repeats are dropped before the rows are shuffled and again after.

    For wide rows this is cheaper than ``dropDuplicates``, which carries every column through an aggregation.
    """
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return rows.withColumn("_copy", copy).filter(F.col("_copy") == 1).drop("_copy")


def _new_rows(
    spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str], partition_col: str | None = None
) -> DataFrame:
    """``rows`` whose keys the table does not hold yet.

    With ``partition_col`` (one of the keys) the table is read only in the
    partitions the rows fall in: their distinct values are listed first (a
    handful per batch) and filter the scan, since partition pruning is not
    derived from an anti join.
    """
    if not sinks.table_exists(spark, table) or (partition_col and not sinks.has_partitions(spark, table)):
        return rows
    existing = sinks.fresh_table(spark, table)
    if partition_col:
        values = [r[0] for r in rows.select(partition_col).distinct().collect()]
        existing = existing.filter(F.col(partition_col).isin(values))
    return rows.join(existing.select(*keys), list(keys), "left_anti")


def _append(rows: DataFrame, table: str, partition_col: str | None) -> None:
    spark = rows.sparkSession
    if sinks.table_exists(spark, table):
        # One writer per partition, so a batch adds one file to each partition it touches.
        out = rows.hint("rebalance", F.col(partition_col)) if partition_col else rows
        out.select(*spark.table(table).columns).write.insertInto(table)
    elif partition_col:
        rows.write.partitionBy(partition_col).saveAsTable(table)
    else:
        rows.write.saveAsTable(table)


def ingest_batch(
    batch: DataFrame,
    clean_table: str,
    quarantine_table: str,
    keys: Sequence[str],
    reject: Column,
    partition_col: str,
    partition_expr: Column,
) -> None:
    """Append the new lines of one micro-batch to the clean table, and rejected lines to the quarantine table."""
    spark = batch.sparkSession
    unique = one_per_key(batch, keys).persist()
    try:
        rejected = F.coalesce(reject, F.lit(False))
        kept = unique.filter(~rejected).withColumn(partition_col, partition_expr)
        _append(_new_rows(spark, kept, clean_table, [partition_col, *keys], partition_col), clean_table, partition_col)
        _append(_new_rows(spark, unique.filter(rejected), quarantine_table, keys), quarantine_table, None)
    finally:
        unique.unpersist()


def start_ingest(
    stream: DataFrame,
    clean_table: str,
    quarantine_table: str,
    checkpoint: str,
    keys: Sequence[str],
    reject: Column,
    partition_col: str,
    partition_expr: Column,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest of ``stream``; progress is kept in ``checkpoint`` so a restart resumes.

    The file source takes landed files oldest first, so micro-batches follow
    the order in which the feed delivered them (its load time).  With
    ``available_now`` the query processes what has landed and stops;
    otherwise it runs on ``processing_time`` until stopped.  Both tables are
    declared up front, so they exist (empty) even before the first row lands.
    """
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)
    if not sinks.table_exists(spark, clean_table):
        empty.withColumn(partition_col, partition_expr).write.partitionBy(partition_col).saveAsTable(clean_table)
    if not sinks.table_exists(spark, quarantine_table):
        empty.write.saveAsTable(quarantine_table)
    writer = stream.writeStream.foreachBatch(
        lambda batch, _batch_id: ingest_batch(
            batch, clean_table, quarantine_table, keys, reject, partition_col, partition_expr
        )
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
