"""Declarative data-quality checks.

Every check returns rows of ``(check_name, subject, metric, value, status)``
with status PASS, WARN, FAIL or INFO, so checks over different tables stack
into one report with ``unionByName``.  Measurements that only need a scan are
computed in one ungrouped aggregate per check (one pass over the data, partial
aggregation before any shuffle); key checks group by the key; parent checks
are anti joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from subfunnel.functions.dates import days_since_epoch
from subfunnel.operators.joins import checked_broadcast

RESULT_SCHEMA = StructType([
    StructField("check_name", StringType()), StructField("subject", StringType()),
    StructField("metric", StringType()), StructField("value", DoubleType()), StructField("status", StringType()),
])

PASS, WARN, FAIL, INFO = "PASS", "WARN", "FAIL", "INFO"


def _status(value: Column, rule: Callable[[Column], Column] | str) -> Column:
    return F.lit(rule) if isinstance(rule, str) else rule(value)


def fail_if_positive(v: Column) -> Column:
    return F.when(v > 0, F.lit(FAIL)).otherwise(F.lit(PASS))


def warn_if_positive(v: Column) -> Column:
    return F.when(v > 0, F.lit(WARN)).otherwise(F.lit(PASS))


def warn_above(limit: float) -> Callable[[Column], Column]:
    return lambda v: F.when(v > F.lit(limit), F.lit(WARN)).otherwise(F.lit(PASS))


def _result_structs(check: str, rows: Sequence[tuple[str, str, Column, Callable | str]]) -> list[Column]:
    structs = []
    for subject, metric, value, rule in rows:
        v = value.cast("double")
        structs.append(
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(subject).alias("subject"),
                F.lit(metric).alias("metric"),
                v.alias("value"),
                _status(v, rule).alias("status"),
            )
        )
    return structs


def result_rows(stats: DataFrame, check: str, rows: Sequence[tuple[str, str, Column, Callable | str]]) -> DataFrame:
    """Turn one row of measurements into result rows.

    ``rows`` holds (subject, metric, value expression, status rule) per result.
    """
    return stats.select(F.inline(F.array(*_result_structs(check, rows))))


@dataclass
class ScanCheck:
    """A check whose measurements are plain aggregates of one table, and its result rows over them.

    Several of them share one scan (:func:`run_scan_checks`), or are measured while the table is written, because no
    aggregate is over distinct values.
    """

    name: str
    measures: dict[str, Column]
    rows: list[tuple[str, str, Column, Callable | str]]


def scan_measures(checks: Sequence[ScanCheck]) -> list[Column]:
    return [value.alias(name) for c in checks for name, value in c.measures.items()]


def scan_results(stats: DataFrame, checks: Sequence[ScanCheck]) -> DataFrame:
    """Result rows of all ``checks`` from the one row of their :func:`scan_measures`."""
    return stats.select(F.inline(F.array(*[s for c in checks for s in _result_structs(c.name, c.rows)])))


def run_scan_checks(df: DataFrame, checks: Sequence[ScanCheck]) -> DataFrame:
    return scan_results(df.agg(*scan_measures(checks)), checks)


def _tuple(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def check_row_count(df: DataFrame, table: str, keys: Sequence[str], date_col: str, min_rows: int = 1) -> DataFrame:
    """Rows (FAIL below ``min_rows``), distinct key tuples, and the date span as days since 1970-01-01."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(_tuple(keys)).alias("distinct_keys"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    )
    return result_rows(stats, "row_count", [
        (table, "rows", F.col("rows"), lambda v: F.when(v < min_rows, F.lit(FAIL)).otherwise(F.lit(PASS))),
        (table, "distinct_keys", F.col("distinct_keys"), INFO),
        (table, "min_date", days_since_epoch("min_date"), INFO),
        (table, "max_date", days_since_epoch("max_date"), INFO),
    ])


def not_null(cols: Sequence[str]) -> ScanCheck:
    return ScanCheck(
        "not_null", {f"null_{i}": F.count_if(F.col(c).isNull()) for i, c in enumerate(cols)},
        [(c, "null_rows", F.col(f"null_{i}"), fail_if_positive) for i, c in enumerate(cols)])


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL rows per column; any NULL fails."""
    return run_scan_checks(df, [not_null(cols)])


def check_placeholder_rate(
    df: DataFrame, col: str, placeholder: str = "Unknown", max_pct: float = 50.0, weight: str | None = None
) -> DataFrame:
    """Percentage of rows (or weight) on the placeholder or NULL; WARN above ``max_pct``."""
    hit = (F.col(col) == placeholder) | F.col(col).isNull()
    w = F.col(weight) if weight else F.lit(1)
    stats = df.agg(
        F.sum(F.when(hit, w).otherwise(F.lit(0))).alias("part"),
        F.sum(w).alias("whole"),
    )
    pct = F.try_divide(F.col("part").cast("double") * 100.0, F.col("whole").cast("double"))
    rule = lambda v: F.when(v.isNull(), F.lit(INFO)).when(v > max_pct, F.lit(WARN)).otherwise(F.lit(PASS))
    return result_rows(stats, "placeholder_rate", [(col, "pct", pct, rule)])


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples with several rows, and rows beyond one per key (NULLs compare equal)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.count_if(F.col("n") > 1).alias("groups"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).alias("surplus"),
    )
    subject = ",".join(keys)
    return result_rows(stats, "unique", [
        (subject, "duplicate_groups", F.col("groups"), fail_if_positive),
        (subject, "surplus_rows", F.col("surplus"), fail_if_positive),
    ])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The offending key tuples of :func:`check_unique`: their rows, and how many of these differ (1: plain copies)."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).filter(F.col("rows") > 1)


def check_flag_support(flags: DataFrame, unsupported: DataFrame, subject: str) -> DataFrame:
    """Flagged rows, and those of them that no event supports."""
    stats = flags.agg(F.count_if(F.col("rebuy_flag") == 1).alias("flagged")).crossJoin(
        unsupported.agg(F.count(F.lit(1)).alias("unsupported")))
    return result_rows(stats, "flag_support", [
        (subject, "flagged_rows", F.col("flagged"), INFO),
        (subject, "unsupported_rows", F.col("unsupported"), fail_if_positive),
    ])


def check_fanout(df: DataFrame, parent_keys: Sequence[str], child: str, limit: int = 10) -> DataFrame:
    """Parents with more than one distinct child, and the largest number of children."""
    parents = df.filter(F.lit(True) if not parent_keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in parent_keys)))
    per_parent = parents.groupBy(*parent_keys).agg(F.count_distinct(child).alias("children"))
    stats = per_parent.agg(
        F.count_if(F.col("children") > 1).alias("many"),
        F.coalesce(F.max("children"), F.lit(0)).alias("max_children"),
    )
    subject = ",".join(parent_keys)
    return result_rows(stats, "fanout", [
        (subject, "parents_with_many", F.col("many"), INFO),
        (subject, "max_children", F.col("max_children"), warn_above(limit)),
    ])


def check_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str], subject: str,
                  parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose key finds no parent row (a NULL key never matches)."""
    parent_keys = list(parent_keys or keys)
    p = parent.select(*[F.col(pk).alias(k) for pk, k in zip(parent_keys, keys)]).distinct()
    orphans = child.select(*keys).join(p, list(keys), "left_anti")
    stats = orphans.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(_tuple(keys)).alias("keys"))
    return result_rows(stats, "orphans", [
        (subject, "orphan_rows", F.col("rows"), fail_if_positive),
        (subject, "orphan_keys", F.col("keys"), INFO),
    ])


def check_join_coverage(
    df: DataFrame, col: str, lookup: DataFrame, lookup_col: str, subject: str,
    warn_pct: float = 99.0, warn_count: int = 50,
) -> DataFrame:
    """Distinct values of ``col`` without a lookup match: their share, number and rows."""
    per_value = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    known = checked_broadcast(lookup.select(F.col(lookup_col).alias("v")).distinct().withColumn("known", F.lit(True)))
    marked = per_value.join(known, "v", "left")
    stats = marked.agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("known").isNull()).alias("unmatched"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unmatched_rows"),
    )
    pct = F.try_divide(F.col("unmatched").cast("double") * 100.0, F.col("values").cast("double"))
    return result_rows(stats, "join_coverage", [
        (subject, "unmatched_pct", pct, warn_above(warn_pct)),
        (subject, "unmatched_codes", F.col("unmatched"), warn_above(warn_count)),
        (subject, "unmatched_rows", F.col("unmatched_rows"), INFO),
    ])


def date_range(col: str, lo: dt.date, hi: dt.date, today: dt.date) -> ScanCheck:
    c = F.col(col)
    return ScanCheck("date_range", {
        "date_below": F.count_if(c < F.lit(lo)),
        "date_above": F.count_if(c > F.lit(hi)),
        "date_edges": F.count_if((c == F.lit(lo)) | (c == F.lit(hi))),
        "date_future": F.count_if(c > F.lit(today)),
        "date_nulls": F.count_if(c.isNull()),
    }, [
        (col, "below_lo", F.col("date_below"), fail_if_positive),
        (col, "above_hi", F.col("date_above"), fail_if_positive),
        (col, "on_edges", F.col("date_edges"), INFO),
        (col, "future", F.col("date_future"), warn_if_positive),
        (col, "null_dates", F.col("date_nulls"), INFO),
    ])


def check_date_range(df: DataFrame, col: str, lo: dt.date, hi: dt.date, today: dt.date) -> DataFrame:
    """Rows before ``lo`` or after ``hi`` (FAIL), on the edges (INFO), after ``today`` (WARN), NULL (INFO)."""
    return run_scan_checks(df, [date_range(col, lo, hi, today)])


def value_range(cols: Sequence[str], lo: float = 0, hi: float | None = None) -> ScanCheck:
    measures, rows = {}, []
    for i, c in enumerate(cols):
        measures[f"value_below_{i}"] = F.count_if(F.col(c) < F.lit(lo))
        rows.append((c, "below_lo", F.col(f"value_below_{i}"), fail_if_positive))
        if hi is not None:
            measures[f"value_above_{i}"] = F.count_if(F.col(c) > F.lit(hi))
            rows.append((c, "above_hi", F.col(f"value_above_{i}"), fail_if_positive))
    return ScanCheck("value_range", measures, rows)


def check_value_range(df: DataFrame, cols: Sequence[str], lo: float = 0, hi: float | None = None) -> DataFrame:
    """Values below ``lo`` and, when given, above ``hi``; NULLs are not counted."""
    return run_scan_checks(df, [value_range(cols, lo, hi)])


def check_accepted_values(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Rows whose value is outside ``allowed`` (exact text; NULL allowed), and the count per offending value."""
    allowed = list(allowed)
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
    per_value = bad.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = result_rows(per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")), "accepted_values",
                        [(col, "violations", F.col("n"), fail_if_positive)])
    listed = per_value.select(
        F.lit("accepted_values").alias("check_name"), F.lit(col).alias("subject"),
        F.concat(F.lit("value="), F.col(col)).alias("metric"), F.col("n").cast("double").alias("value"),
        F.lit(INFO).alias("status"),
    )
    return total.unionByName(listed)


# Default row rules for bill lines: name and the condition a valid row meets.
SUBSCRIPTION_RULES = {
    "renewal_within_expiry": "renewal_qty <= expiry_qty",
    "ontime_is_renewed": "NOT (on_time = TRUE) OR renewal_date IS NOT NULL",
    "cancel_not_renewed": "cancel_date IS NULL OR renewal_bill_id IS NULL",
}


def check_row_rule(df: DataFrame, rules: Mapping[str, str | Column] = SUBSCRIPTION_RULES) -> DataFrame:
    """Rows where a rule's condition is false; an unknown (NULL) condition is not a break."""
    names = list(rules)
    conds = [F.expr(r) if isinstance(r, str) else r for r in rules.values()]
    stats = df.agg(*[F.count_if(~c).alias(f"r{i}") for i, c in enumerate(conds)])
    return result_rows(stats, "row_rule", [(n, "violations", F.col(f"r{i}"), fail_if_positive) for i, n in enumerate(names)])


def check_filter_leak(out: DataFrame, src: DataFrame, subject: str, out_keys: Sequence[str], src_keys: Sequence[str],
                      bad: Column, clean: Column) -> DataFrame:
    """Output rows that trace back only to source rows the job should have excluded."""
    support = src.groupBy(*[F.col(s).alias(o) for s, o in zip(src_keys, out_keys)]).agg(
        F.max(F.coalesce(bad, F.lit(False)).cast("int")).alias("has_bad"),
        F.max(F.coalesce(clean, F.lit(False)).cast("int")).alias("has_clean"),
    )
    joined = out.select(*out_keys).join(support, list(out_keys), "inner")
    stats = joined.agg(F.count_if((F.col("has_bad") == 1) & (F.col("has_clean") == 0)).alias("leaked"))
    return result_rows(stats, "filter_leak", [(subject, "leaked_rows", F.col("leaked"), fail_if_positive)])


def check_string_length(df: DataFrame, table: str, cols: Sequence[str], limit: int = 500, path_limit: int = 10_000) -> DataFrame:
    """Longest value per column in characters; WARN above the limit (a larger one for path lists)."""
    stats = df.agg(*[F.coalesce(F.max(F.length(c)), F.lit(0)).alias(f"l{i}") for i, c in enumerate(cols)])
    rows = [
        (f"{table}.{c}", "max_length", F.col(f"l{i}"), warn_above(path_limit if c.endswith("paths") else limit))
        for i, c in enumerate(cols)
    ]
    return result_rows(stats, "string_length", rows)


def check_schema(spark: SparkSession, df: DataFrame, table: str, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Missing, extra, retyped and misplaced columns against an expected (name, type) list."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    exp_names = {n.lower(): t for n, t in expected}
    act_names = {n.lower(): t for n, t in actual}
    missing = sum(1 for n in exp_names if n not in act_names)
    extra = sum(1 for n in act_names if n not in exp_names)
    retyped = sum(1 for n, t in exp_names.items() if n in act_names and act_names[n] != t)
    width = max(len(expected), len(actual))
    misplaced = sum(
        1 for i in range(width)
        if i >= len(expected) or i >= len(actual) or expected[i][0].lower() != actual[i][0].lower()
    )
    data = [
        ("schema", table, m, float(v), FAIL if v > 0 else PASS)
        for m, v in [("missing_columns", missing), ("extra_columns", extra),
                     ("type_mismatches", retyped), ("order_mismatches", misplaced)]
    ]
    return spark.createDataFrame(data, RESULT_SCHEMA)


def check_daily_volume(df: DataFrame, date_col: str, lo: dt.date, hi: dt.date, subject: str, max_ratio: float = 10.0) -> DataFrame:
    """Rows per day over every date of ``[lo, hi]`` (missing days count 0) against the mean day."""
    spark = df.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("d"))
    per_day = (
        df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))
        .groupBy(F.col(date_col).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = spine.join(per_day, "d", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    stats = days.agg(
        F.count_if(F.col("n") == 0).alias("missing"),
        F.max("n").alias("max_n"),
        F.avg("n").alias("mean_n"),
    )
    ratio = F.try_divide(F.col("max_n").cast("double"), F.col("mean_n"))
    return result_rows(stats, "daily_volume", [
        (subject, "missing_days", F.col("missing"), warn_if_positive),
        (subject, "max_day_rows", F.col("max_n"), INFO),
        (subject, "mean_day_rows", F.col("mean_n"), INFO),
        (subject, "max_to_mean", ratio, warn_above(max_ratio)),
    ])


def check_freshness(df: DataFrame, date_col: str, as_of: dt.date, subject: str, max_lag: int = 2) -> DataFrame:
    """FAIL when there are no rows or dates, WARN when the latest date lags ``as_of`` by over ``max_lag`` days."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.max(date_col).alias("latest"))
    lag = F.datediff(F.lit(as_of), F.col("latest"))
    rule = lambda v: (
        F.when((F.col("rows") == 0) | v.isNull(), F.lit(FAIL)).when(v > max_lag, F.lit(WARN)).otherwise(F.lit(PASS))
    )
    return result_rows(stats, "freshness", [(subject, "lag_days", lag, rule)])


def check_group_metric(base: DataFrame, group: str = "family", lo: float = 0.0, hi: float = 1.5) -> DataFrame:
    """Per group: expiries must be positive and the renewal rate within ``[lo, hi]``."""
    per_group = base.groupBy(group).agg(
        F.sum("expiry_qty").alias("expiries"), F.sum("renewal_qty").alias("renewals")
    )
    rate = F.try_divide(F.col("renewals").cast("double"), F.col("expiries").cast("double"))
    subject = F.coalesce(F.col(group).cast("string"), F.lit("NULL"))
    exp_status = F.when(F.col("expiries") <= 0, F.lit(FAIL)).otherwise(F.lit(PASS))
    rate_status = (
        F.when(F.col("rate").isNull(), F.lit(WARN))
        .when((F.col("rate") < lo) | (F.col("rate") > hi), F.lit(FAIL))
        .otherwise(F.lit(PASS))
    )
    rows = per_group.select(subject.alias("subject"), F.col("expiries"), rate.alias("rate"))
    return rows.select(
        F.inline(F.array(
            F.struct(F.lit("group_metric").alias("check_name"), F.col("subject"), F.lit("expiry_qty").alias("metric"),
                     F.col("expiries").cast("double").alias("value"), exp_status.alias("status")),
            F.struct(F.lit("group_metric").alias("check_name"), F.col("subject"), F.lit("renewal_rate").alias("metric"),
                     F.col("rate").alias("value"), rate_status.alias("status")),
        ))
    )


def latest_rows(df: DataFrame, ts: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows at the greatest ``ts`` of their group, ties kept."""
    latest = df.groupBy(*by).agg(F.max(ts).alias(ts))
    return df.join(latest, [*by, ts], "left_semi")


def check_run_log(spark: SparkSession, run_log: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Per data set, its latest runs: any not SUCCESS fails; the logged date's lag behind the expected date warns."""
    names = spark.createDataFrame([(d,) for d in datasets], "dataset string")
    wanted = run_log.join(F.broadcast(names), "dataset", "left_semi").distinct()
    latest = latest_rows(wanted, "run_ts", ["dataset"])
    per_set = latest.groupBy("dataset").agg(
        F.count_if(F.col("status") != "SUCCESS").alias("failed"),
        F.max(F.datediff("expected_date", "max_date")).alias("lag"),
        F.count_if(F.col("expected_date").isNull() | F.col("max_date").isNull()).alias("unknown"),
    )
    lag = F.when(F.col("unknown") > 0, F.lit(None)).otherwise(F.col("lag")).cast("double")
    found = names.join(per_set, "dataset", "inner").select(
        F.inline(F.array(
            F.struct(F.lit("run_log").alias("check_name"), F.col("dataset").alias("subject"),
                     F.lit("latest_failed").alias("metric"), F.col("failed").cast("double").alias("value"),
                     fail_if_positive(F.col("failed")).alias("status")),
            F.struct(F.lit("run_log").alias("check_name"), F.col("dataset").alias("subject"),
                     F.lit("lag_days").alias("metric"), lag.alias("value"),
                     F.when(lag.isNull(), F.lit(INFO)).when(lag > 0, F.lit(WARN)).otherwise(F.lit(PASS)).alias("status")),
        ))
    )
    absent = names.join(per_set, "dataset", "left_anti").select(
        F.lit("run_log").alias("check_name"), F.col("dataset").alias("subject"), F.lit("runs").alias("metric"),
        F.lit(0.0).alias("value"), F.lit(FAIL).alias("status"),
    )
    return found.unionByName(absent)


def check_date_alignment(a: DataFrame, b: DataFrame, date_col: str, lo: dt.date, hi: dt.date, subject: str) -> DataFrame:
    """Two tables over ``[lo, hi]``: gaps between their first and last dates, and dates present in only one."""
    da = a.filter(F.col(date_col).between(F.lit(lo), F.lit(hi))).select(F.col(date_col).alias("d")).distinct()
    db = b.filter(F.col(date_col).between(F.lit(lo), F.lit(hi))).select(F.col(date_col).alias("d")).distinct()
    both = da.withColumn("in_a", F.lit(1)).join(db.withColumn("in_b", F.lit(1)), "d", "full")
    stats = both.agg(
        F.min(F.when(F.col("in_a") == 1, F.col("d"))).alias("min_a"),
        F.max(F.when(F.col("in_a") == 1, F.col("d"))).alias("max_a"),
        F.min(F.when(F.col("in_b") == 1, F.col("d"))).alias("min_b"),
        F.max(F.when(F.col("in_b") == 1, F.col("d"))).alias("max_b"),
        F.count_if(F.col("in_a").isNull() | F.col("in_b").isNull()).alias("one_side"),
    )
    empty = F.col("min_a").isNull() | F.col("min_b").isNull()
    def gap(x, y):
        return F.when(empty, F.lit(None)).otherwise(F.abs(F.datediff(F.col(x), F.col(y))))
    fail_rule = lambda v: F.when(empty | (v > 0), F.lit(FAIL)).otherwise(F.lit(PASS))
    warn_rule = lambda v: F.when(empty, F.lit(FAIL)).when(v > 0, F.lit(WARN)).otherwise(F.lit(PASS))
    return result_rows(stats, "date_alignment", [
        (subject, "min_date_gap", gap("min_a", "min_b"), fail_rule),
        (subject, "max_date_gap", gap("max_a", "max_b"), fail_rule),
        (subject, "dates_only_in_one", F.when(empty, F.lit(None)).otherwise(F.col("one_side")), warn_rule),
    ])


def check_single_flag(df: DataFrame, group: str, flag: str, subject: str) -> DataFrame:
    """Among groups with several rows, those with no flagged row and those with more than one."""
    per_group = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(flag).alias("flags")).filter(F.col("n") > 1)
    stats = per_group.agg(
        F.count_if(F.col("flags") == 0).alias("without"),
        F.count_if(F.col("flags") > 1).alias("many"),
        F.count(F.lit(1)).alias("groups"),
    )
    return result_rows(stats, "single_flag", [
        (subject, "groups_without_flag", F.col("without"), fail_if_positive),
        (subject, "groups_with_many_flags", F.col("many"), fail_if_positive),
        (subject, "multi_row_groups", F.col("groups"), INFO),
    ])


def check_reconcile(
    source: Mapping[str, Column], target: Mapping[str, Column], source_df: Mapping[str, DataFrame],
    target_df: DataFrame, subject: str, tolerances: Mapping[str, float],
) -> DataFrame:
    """Absolute differences between source and target totals, each failing above its tolerance.

    ``source`` maps each metric to an aggregate over ``source_df[metric]``;
    ``target`` maps it to an aggregate over ``target_df``.  All totals of one
    DataFrame are one scalar subquery, so it is computed once and never joined.
    """
    def totals(df: DataFrame, aggregates: Mapping[str, Column]) -> Column:
        return df.select(F.struct(*[a.alias(m) for m, a in aggregates.items()])).scalar()

    shared = {id(df): totals(df, {m: source[m] for m in tolerances if source_df[m] is df}) for df in source_df.values()}
    expected = totals(target_df, {m: target[m] for m in tolerances})
    rows = []
    for metric, tol in tolerances.items():
        diff = F.abs(F.coalesce(shared[id(source_df[metric])][metric], F.lit(0)) - F.coalesce(expected[metric], F.lit(0)))
        rows.append((subject, f"{metric}_diff", diff, lambda v, tol=tol: F.when(v > tol, F.lit(FAIL)).otherwise(F.lit(PASS))))
    return result_rows(target_df.sparkSession.range(1), "reconcile", rows)
