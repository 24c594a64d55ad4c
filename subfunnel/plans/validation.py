"""A declared validation spec run over one table as a single report.

The spec names the table's keys, date column and range, measures and bounds,
parent tables and accepted values.  Checks that need no grouping share one scan of the
table, or none if they are measured while the table is written; the others run
as their own operators.  All results stack into one report, which is written
before a load is refused on failure.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from subfunnel.operators import quality as Q
from subfunnel.sources import sinks


class LoadRefused(RuntimeError):
    """Raised when a validated load has failing checks and the spec stops on failure."""


@dataclass
class Parent:
    column: str
    table: DataFrame
    key: str
    subject: str


@dataclass
class ValidationSpec:
    table: str
    keys: list[str]
    date_col: str
    date_lo: dt.date
    date_hi: dt.date
    today: dt.date
    not_null: list[str] = field(default_factory=list)
    measures: list[str] = field(default_factory=list)
    measure_lo: float = 0
    measure_hi: float | None = None
    parents: list[Parent] = field(default_factory=list)
    accepted: dict[str, list[str]] = field(default_factory=dict)
    min_rows: int = 1
    stop_on_fail: bool = False


def _scan_checks(spec: ValidationSpec) -> list[Q.ScanCheck]:
    checks = [Q.not_null(spec.not_null or spec.keys + [spec.date_col]),
              Q.date_range(spec.date_col, spec.date_lo, spec.date_hi, spec.today)]
    return checks + ([Q.value_range(spec.measures, spec.measure_lo, spec.measure_hi)] if spec.measures else [])


def validation_report(df: DataFrame, spec: ValidationSpec, measured: DataFrame | None = None) -> DataFrame:
    """All results of ``spec`` over ``df``; ``measured`` is the row of its scan checks if that is known already."""
    scans = _scan_checks(spec)
    parts = [
        Q.scan_results(df.agg(*Q.scan_measures(scans)) if measured is None else measured, scans),
        Q.check_row_count(df, spec.table, spec.keys, spec.date_col, spec.min_rows),
        Q.check_unique(df, spec.keys),
    ]
    for p in spec.parents:
        parts.append(Q.check_orphans(df, p.table, [p.column], p.subject, [p.key]))
    for column, values in spec.accepted.items():
        parts.append(Q.check_accepted_values(df, column, values))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_table(df: DataFrame, spec: ValidationSpec, report_table: str) -> DataFrame:
    """Write the report to ``report_table``; refuse the load when asked and any check failed."""
    report = sinks.replace_table(validation_report(df, spec), report_table)
    if spec.stop_on_fail and report.filter(F.col("status") == Q.FAIL).limit(1).count() > 0:
        raise LoadRefused(f"{spec.table}: validation failed; see {report_table}")
    return report


def publish_validated(df: DataFrame, spec: ValidationSpec, view: str, report_table: str) -> DataFrame:
    """Load ``df`` behind the view ``view`` if no check fails; readers never see a refused load.

    The rows go to a new table beside the view, and the scan checks are measured during that write.  The other checks read
    the written table.  If all hold, the view switches to it in one step; otherwise :class:`LoadRefused` is raised, the
    view still shows the former load, and the refused table stays for inspection.
    """
    spark, version = df.sparkSession, f"{view}_{uuid.uuid4().hex[:12]}"
    seen = Observation()
    df.observe(seen, *Q.scan_measures(_scan_checks(spec))).write.saveAsTable(version)
    measured = spark.createDataFrame([tuple(seen.get.values())], ", ".join(f"{name} long" for name in seen.get))
    report = sinks.replace_table(validation_report(spark.table(version), spec, measured), report_table)
    if not report.filter(F.col("status") == Q.FAIL).isEmpty():
        raise LoadRefused(f"{spec.table}: validation failed; see {report_table} and {version}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {version}")
    return spark.table(view)
