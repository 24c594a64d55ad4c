"""Loading the raw feeds into clean tables.

* :func:`clean_load` -- one copy of each delivered row, bad rows set aside.
* :func:`upsert_by_key` -- merge changed rows into a clean table, rewriting
  only the partitions that hold replaced rows, safe to rerun after a stop.
* :func:`load_incremental` -- append rows that arrived after a stored
  high-water mark, then advance the mark.
* :func:`archive_months` -- move whole months before a boundary to an archive.

Bill lines are partitioned by paid-through month, so a merge or an archive
rewrites whole months and leaves the rest of the table alone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel import workspace
from subfunnel.sources import sinks

LINE_KEY = ["prior_bill_id", "prior_line_number"]
MONTH_COLUMN = "paid_through_month"


def clean_load(
    raw: DataFrame,
    clean_table: str,
    quarantine_table: str,
    reject: Column,
    dedupe_keys: Sequence[str] | None = None,
    partition_col: str | None = None,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Write one copy of each delivered row to ``clean_table`` and rows meeting ``reject`` to ``quarantine_table``.

    Repeated deliveries are removed by ``dedupe_keys`` when the feed promises
    that rows sharing those keys are identical copies (hashing the key alone is
    cheaper than hashing whole rows); otherwise by whole-row distinct.  Every
    column is kept unchanged; ``partition_expr`` adds the partition column.
    """
    unique = raw.dropDuplicates(list(dedupe_keys)) if dedupe_keys else raw.distinct()
    staged = workspace.materialise(unique, f"{clean_table}_staged_{uuid.uuid4().hex[:8]}")
    rejected = F.coalesce(reject, F.lit(False))
    sinks.replace_table(staged.filter(rejected), quarantine_table)
    kept = staged.filter(~rejected)
    if partition_col and partition_expr is not None:
        kept = kept.withColumn(partition_col, partition_expr)
    return sinks.replace_table(kept, clean_table, partition_by=[partition_col] if partition_col else ())


def upsert_by_key(
    spark: SparkSession,
    target: str,
    changes: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    partition_expr: Column,
    state_table: str,
) -> DataFrame:
    """Replace the target rows that share a key with a change row and insert the other change rows.

    Only partitions holding a replaced row are rewritten; to all others the change rows are appended.  The change rows
    and the rows that stay in rewritten partitions are staged first, and the staging table is recorded in
    ``state_table`` before the target is touched.  A merge that was stopped after that is finished from its staged rows
    before the changes of this call are merged, so neither set is lost.
    """
    pending = _pending_merge(spark, state_table)
    if pending is not None:
        _publish_merge(spark, target, keys, partition_col, pending, state_table, resumed=True)
        _drop_staging(spark, pending)

    staging = f"{target}_merge_{uuid.uuid4().hex[:8]}"
    current = spark.table(target)
    one_per_key = changes.dropDuplicates(list(keys)).withColumn(partition_col, partition_expr)
    staged = workspace.materialise(one_per_key.select(*current.columns), staging)
    # The keys grow with the changes, and files understate their size in memory: they are dealt out, never broadcast.
    changed = staged.select(*keys).hint("merge")
    # A changed row may have left its partition, so the keys (and only they) are looked up in all of them.
    replaced = current.select(*keys, partition_col).join(changed, list(keys), "left_semi")
    # After a stop, a row without a full key can't be told from older ones, so its partition is rewritten too.
    unkeyed = staged.filter(reduce(or_, [F.col(k).isNull() for k in keys]))
    parts = workspace.materialise(
        replaced.select(partition_col).union(unkeyed.select(partition_col)).distinct(), f"{staging}_partitions")
    rewritten = [r[0] for r in parts.collect()]
    if rewritten:
        kept = current.filter(_in_partitions(partition_col, rewritten)).join(changed, list(keys), "left_anti")
        sinks.append_rows(kept, staging)
    _record(spark, state_table, staging, "staged")
    _publish_merge(spark, target, keys, partition_col, staging, state_table)
    _drop_staging(spark, staging)
    return spark.table(target)


def _drop_staging(spark: SparkSession, staging: str) -> None:
    for table in (staging, f"{staging}_partitions"):
        spark.sql(f"DROP TABLE {table}")


def _in_partitions(column: str, values: Sequence) -> Column:
    """True in the listed partitions; literal values let the scan skip all others."""
    listed = F.col(column).isin([v for v in values if v is not None])
    return listed | F.col(column).isNull() if None in values else listed


def _publish_merge(
    spark: SparkSession, target: str, keys: Sequence[str], partition_col: str, staging: str, state_table: str,
    resumed: bool = False,
) -> None:
    """Drop the partitions that a staged merge rewrites and append its rows; repeating it after a stop gives the same table."""
    values = [r[0] for r in spark.table(f"{staging}_partitions").collect()]
    sinks.drop_partitions(spark, target, partition_col, values)
    staged = spark.table(staging).select(*spark.table(target).columns)
    if resumed:
        # The stopped run may have appended some rows already.
        same = [*keys, partition_col]
        held = spark.table(target).select(*[F.col(c).alias(f"held_{c}") for c in same]).hint("merge")
        staged = staged.join(held, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in same], "left_anti")
    staged.hint("rebalance", F.col(partition_col)).write.insertInto(target)
    _record(spark, state_table, staging, "done")


def _record(spark: SparkSession, state_table: str, staging: str, status: str) -> None:
    row = spark.createDataFrame(
        [(staging, status, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "staging string, status string, at timestamp_ntz",
    )
    sinks.append_rows(row, state_table)


def _pending_merge(spark: SparkSession, state_table: str) -> str | None:
    if not sinks.table_exists(spark, state_table):
        return None
    open_merges = (
        spark.table(state_table)
        .groupBy("staging")
        .agg(F.max(F.when(F.col("status") == "done", 1).otherwise(0)).alias("done"))
        .filter(F.col("done") == 0)
        .limit(1)
        .collect()
    )
    return open_merges[0]["staging"] if open_merges else None


def stored_mark(spark: SparkSession, state_table: str) -> dt.datetime | None:
    """The high-water mark last stored in ``state_table`` (None before the first load)."""
    if not sinks.table_exists(spark, state_table):
        return None
    return spark.table(state_table).agg(F.max("mark")).first()[0]


def load_incremental(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    state_table: str,
    until: dt.datetime,
    keys: Sequence[str] = LINE_KEY,
    ts_col: str = "loaded_at",
    partition_col: str = MONTH_COLUMN,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Append distinct source rows with ``mark < loaded_at <= until``, then store the new mark.

    Late rows are picked up by their load time whatever their business dates.
    Rows already in the target (left there by a run stopped before it stored
    its mark) are not appended again, so a restart loads no row twice.
    Returns the rows this run loaded.
    """
    mark = stored_mark(spark, state_table)
    window = F.col(ts_col) <= F.lit(until)
    if mark is not None:
        window = window & (F.col(ts_col) > F.lit(mark))
    fresh = source.filter(window).distinct()
    if partition_expr is not None:
        fresh = fresh.withColumn(partition_col, partition_expr)
    if sinks.table_exists(spark, target):
        present = spark.table(target).filter(window).select(*keys, ts_col)
        fresh = fresh.join(present, [*keys, ts_col], "left_anti")
    run = uuid.uuid4().hex[:8]
    loaded = workspace.materialise(fresh, f"{target}_batch_{run}")
    if sinks.table_exists(spark, target):
        loaded.select(*spark.table(target).columns).write.insertInto(target)
    else:
        loaded.write.partitionBy(partition_col).saveAsTable(target)
    # The new mark covers rows left by a stopped run as well as the rows just appended.
    new_mark = spark.table(target).filter(window).agg(F.max(ts_col)).first()[0]
    if new_mark is not None and (mark is None or new_mark > mark):
        mark = new_mark
    if mark is not None:
        sinks.append_rows(
            spark.createDataFrame([(mark, until)], f"mark timestamp_ntz, until timestamp_ntz"), state_table
        )
    return loaded


def archive_boundary(as_of: dt.date, months: int = 36) -> dt.date:
    """The first of ``as_of``'s month, ``months`` months back; older rows are archived."""
    month = as_of.year * 12 + as_of.month - 1 - months
    return dt.date(month // 12, month % 12 + 1, 1)


def archive_months(
    spark: SparkSession, table: str, archive_table: str, as_of: dt.date, months: int = 36, partition_col: str = MONTH_COLUMN
) -> list[dt.date]:
    """Move the whole months before the boundary from the month-partitioned ``table`` to ``archive_table``.

    The boundary is the first of a month, so no month is split: later months are neither read nor rewritten.  Old months
    are overwritten in the archive before they leave the table, so a run that stopped in between is repeated without
    lost or doubled rows.  A month that gets late rows after it was archived is merged with what the archive holds.
    Returns the months moved.
    """
    boundary = archive_boundary(as_of, months)
    old = sorted(m for m in sinks.partition_dates(spark, table, partition_col) if m < boundary)
    if not old:
        return []
    rows = spark.table(table).filter(F.col(partition_col).isin(old))
    if not sinks.table_exists(spark, archive_table):
        spark.table(table).limit(0).write.partitionBy(partition_col).saveAsTable(archive_table)
    known = sinks.partition_dates(spark, archive_table, partition_col) & set(old)
    merged = f"{archive_table}_merged_{uuid.uuid4().hex[:8]}"
    if known:
        # A stopped run left the same rows in both tables; late rows are in the table alone.
        archived = spark.table(archive_table).filter(F.col(partition_col).isin(sorted(known)))
        rows = workspace.materialise(archived.unionByName(rows.exceptAll(archived)), merged)
    sinks.overwrite_partitions(rows.hint("rebalance", F.col(partition_col)), archive_table)
    sinks.drop_partitions(spark, table, partition_col, old)
    if known:
        spark.sql(f"DROP TABLE {merged}")
    return old
