"""Publishing results as catalog tables.

Targets are named catalog tables; Spark owns their files.  Replacing a date
range is done in steps that are each safe to repeat: the recomputation is
staged first, then the dates with staged rows are overwritten, then the other
dates of the range are dropped.  A rerun after a stop at any point converges to
the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def fresh_table(spark: SparkSession, table: str) -> DataFrame:
    """Scan ``table`` after dropping the session's cached file listing of it.

    Needed wherever another session may have written the table since this one
    last listed it -- the micro-batches of a stream run in a session of their
    own -- because a cached listing would miss files added to partitions it
    already knew.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Drop-and-recreate ``table`` from ``df``; returns a scan of the written table.

    ``cluster_by`` brings rows together before writing, in several tasks where
    one value has very many rows, and ``sort_by`` orders them inside each file, so readers filtering on those columns skip row groups.
    ``bucket_by`` is for rows that are dealt out by these columns already: the files keep it so, and readers that group
    by them need no shuffle.
    """
    spark = df.sparkSession
    out = df
    if cluster_by:
        out = out.hint("rebalance", *[F.col(c) for c in cluster_by])
    if bucket_by:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = out.write.mode("overwrite").bucketBy(buckets, *bucket_by)
        (writer.sortBy(*sort_by) if sort_by else writer).saveAsTable(table)
        return spark.table(table)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    if not partition_by:
        out.write.mode("overwrite").saveAsTable(table)
        return spark.table(table)
    # A partitioned table is declared empty first and then filled: the insert
    # registers exactly the partitions it writes, whereas creating the table
    # from the query would rescan every partition to recover them.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.limit(0).write.partitionBy(*partition_by).saveAsTable(table)
    if not cluster_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    out.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


def conform_schema(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` reduced to the declared ``(name, type)`` columns, in order, each cast to its type.

    A declared column that ``df`` lacks is an error rather than a silent NULL.
    """
    missing = [n for n, _ in schema if n not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in schema])


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table`` by column name, creating the table on first use."""
    spark = df.sparkSession
    if table_exists(spark, table):
        cols = spark.table(table).columns
        df.select(*cols).write.insertInto(table)
    else:
        df.write.saveAsTable(table)
    return spark.table(table)


def reload_table(dfs: Sequence[DataFrame], table: str, label_col: str | None = None, labels: Sequence[str] = ()) -> DataFrame:
    """Truncate ``table`` and load several results at once, each tagged with a constant label."""
    parts = []
    for i, d in enumerate(dfs):
        parts.append(d.withColumn(label_col, F.lit(labels[i])) if label_col else d)
    out = parts[0]
    for d in parts[1:]:
        out = out.unionByName(d)
    return replace_table(out, table)


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` with ``values`` set where ``cond`` holds; an unknown condition leaves the row."""
    return df.select(
        *[
            (F.when(cond, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c))
            for c in df.columns
        ]
    )


def _partition_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (dt.date, dt.datetime)):
        return f"DATE'{value.isoformat()[:10]}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def partition_dates(spark: SparkSession, table: str, column: str) -> set[dt.date]:
    """The dates of the table's ``column`` partitions, read from the catalog's partition list."""
    out = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for part in row[0].split("/"):
            name, _, value = part.partition("=")
            if name == column and value != "__HIVE_DEFAULT_PARTITION__":
                out.add(dt.date.fromisoformat(value))
    return out


def has_partitions(spark: SparkSession, table: str) -> bool:
    """Whether rows were ever written to the partitioned ``table``, as the catalog's partition list tells."""
    return not spark.sql(f"SHOW PARTITIONS {table}").isEmpty()


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence) -> None:
    """Drop the partitions of ``table`` whose ``column`` equals one of ``values``."""
    if not values:
        return
    specs = ", ".join(f"PARTITION (`{column}` = {_partition_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for, and no others.

    The new files of a partition are complete before they take the place of the old ones.
    """
    spark, mode = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)


def replace_date_range(
    staged: DataFrame, table: str, column: str, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Replace every date of ``[lo, hi]`` in the date-partitioned ``table`` with ``staged``.

    ``staged`` must already be materialised (a scan of a written table), so
    the target is touched only once the recomputation exists.  Dates with
    staged rows are overwritten in place, so readers always find them; dates of
    the range without any are dropped afterwards.
    """
    spark = staged.sparkSession
    in_range = staged.filter(F.col(column).between(F.lit(lo), F.lit(hi)))
    if not table_exists(spark, table):
        in_range.write.partitionBy(column).saveAsTable(table)
        return spark.table(table)
    filled = {r[0] for r in in_range.select(column).distinct().collect()}
    if filled:
        # Few files for each date; a date with very many rows is written by several tasks.
        overwrite_partitions(in_range.hint("rebalance", F.col(column)), table)
    emptied = {d for d in partition_dates(spark, table, column) if lo <= d <= hi} - filled
    drop_partitions(spark, table, column, sorted(emptied))
    return spark.table(table)


def table_stats(spark: SparkSession, table: str, column: str | None = None, values: Sequence = ()) -> None:
    """Refresh the optimizer statistics of the written table.

    With ``column`` and ``values``, only the named partitions are scanned and the
    table-level size is refreshed from file sizes, so a daily refresh does not
    rescan the whole history.
    """
    if column is None:
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
        return
    present = {r[0] for r in spark.table(table).select(column).distinct().filter(F.col(column).isin(list(values))).collect()}
    for v in values:
        if v in present:
            spark.sql(f"ANALYZE TABLE {table} PARTITION (`{column}` = {_partition_literal(v)}) COMPUTE STATISTICS")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")
