"""The whole renewal job as a sequence of restartable steps.

Steps, in order:

1. ``run_log``: copy the load log and set the expected date of the renewal
   data sets to yesterday (the job is about to publish them).
2. ``renewal_stacked``: cohort and cash bases on the full reporting key.
3. ``renewal_calendar``: the relative calendar as of the run date.
4. ``renewal_facts``: the stacked bases with their calendar columns, in the
   declared facts schema.
5. ``renewal_summary``: the labelled summary of the facts.
6. ``renewal_fixed_mix``: the fixed-mix report (truncate and reload).
7. ``log_rows``: one freshness row per published data set in the run log.

Each step writes its table to the job's database on shared storage and only
then records itself in the step ledger.  A rerun after a stop skips recorded
steps and reads their tables back, so the work done before the stop is kept and
a step interrupted half-way is simply run again; every step replaces what it
writes, so repeating one leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel import workspace
from subfunnel.plans import mix, renewal_facts, renewals, runlog
from subfunnel.sources import sinks

STEPS = [
    "run_log", "renewal_stacked", "renewal_calendar", "renewal_facts", "renewal_summary", "renewal_fixed_mix",
    "log_rows",
]
# Data sets the job publishes and logs, with the date column their freshness is read from.
PUBLISHED = [("renewal_facts", "bill_date"), ("renewal_summary", "bill_date"), ("renewal_fixed_mix", "period")]


@dataclass
class RenewalInputs:
    subscriptions: DataFrame
    products: DataFrame
    country_map: DataFrame
    customer_history: DataFrame
    customer_current: DataFrame
    migrations: DataFrame
    run_log: DataFrame


@dataclass
class RenewalParams:
    start: dt.date
    as_of: dt.date
    baseline_lo: dt.date
    baseline_hi: dt.date
    now: dt.datetime
    excluded_customer: int
    current_source: str


def _ledger(db: str) -> str:
    return f"{db}.renewal_run_steps"


def finished_steps(spark: SparkSession, db: str, now: dt.datetime) -> set[str]:
    """Steps that the run of time ``now`` has recorded as finished (a handful of rows)."""
    if not sinks.table_exists(spark, _ledger(db)):
        return set()
    return {r[0] for r in _of_run(spark.table(_ledger(db)), now).select("step").collect()}


def _of_run(ledger: DataFrame, now: dt.datetime) -> DataFrame:
    return ledger.filter(F.col("run_ts") == F.lit(now).cast("timestamp_ntz"))


def _record(spark: SparkSession, db: str, step: str, table: str, now: dt.datetime) -> None:
    rows = spark.table(table).count()
    entry = spark.range(1).select(
        F.lit(step).alias("step"), F.lit(table).alias("table_name"), F.lit(rows).cast("bigint").alias("rows"),
        F.lit(now).cast("timestamp_ntz").alias("run_ts"),
    )
    sinks.append_rows(entry, _ledger(db))


def run_renewal_analytics(
    spark: SparkSession, inputs: RenewalInputs, params: RenewalParams, db: str, until: str | None = None
) -> DataFrame:
    """Run (or resume) the renewal job in database ``db``; returns the steps of this run.

    A run is known by its time ``params.now``: a later run in the same database
    does every step anew and goes on with the run log that the earlier one left.

    ``until`` names the last step to run in this call; the remaining steps run
    on a later call with the same database.
    """
    p = params
    done = finished_steps(spark, db, p.now)
    t = {name: f"{db}.{name}" for name in STEPS}
    t["log_rows"] = t["run_log"]

    def step(name: str, build: Callable[[], DataFrame]) -> bool:
        """Run ``name`` unless recorded; False once ``until`` has been passed."""
        if name not in done:
            build()
            _record(spark, db, name, t[name], p.now)
        return name != until

    def reset_log() -> DataFrame:
        log = spark.table(t["run_log"]) if sinks.table_exists(spark, t["run_log"]) else inputs.run_log
        staged = workspace.materialise(log.select(*runlog.LOG_COLUMNS), f"{db}.run_log_input")
        reset = staged
        for dataset, _ in PUBLISHED:
            reset = runlog.reset_expected_date(reset, dataset, p.now.date())
        return sinks.replace_table(reset, t["run_log"])

    def stacked() -> DataFrame:
        lk = renewal_facts.lookups(
            inputs.products, inputs.country_map, inputs.customer_history, inputs.customer_current,
            inputs.migrations, p.excluded_customer, p.current_source,
        )
        return sinks.replace_table(renewal_facts.stacked_facts(inputs.subscriptions, lk, p.start, p.as_of),
                                   t["renewal_stacked"], bucket_by=renewal_facts.PLACE)

    def calendar() -> DataFrame:
        cal = mix.relative_calendar(spark, mix.earliest_bill_date(inputs.subscriptions), p.as_of)
        return sinks.replace_table(cal, t["renewal_calendar"])

    def facts() -> DataFrame:
        built = renewal_facts.renewal_facts(spark.table(t["renewal_stacked"]), spark.table(t["renewal_calendar"]))
        return sinks.replace_table(built, t["renewal_facts"], bucket_by=renewal_facts.PLACE, sort_by=["bill_date", "basis"])

    def summary() -> DataFrame:
        return sinks.replace_table(renewal_facts.renewal_summary(spark.table(t["renewal_facts"])), t["renewal_summary"])

    def fixed_mix() -> DataFrame:
        bases = workspace.materialise(renewals.stacked_bases(inputs.subscriptions, p.start, p.as_of), f"{db}.renewal_mix_bases")
        cal = spark.table(t["renewal_calendar"])
        actuals = workspace.materialise(mix.period_actuals(bases, cal), f"{db}.renewal_period_actuals")
        baseline = mix.baseline_mix(bases, p.baseline_lo, p.baseline_hi)
        report = mix.fixed_mix(actuals, baseline, p.baseline_lo, p.baseline_hi)
        return sinks.reload_table([report], t["renewal_fixed_mix"])

    def log_rows() -> DataFrame:
        # The log is rewritten without this run's rows and with them added, so a
        # repeat of the step does not log twice.
        rows = None
        for dataset, date_col in PUBLISHED:
            row = runlog.freshness_row(spark.table(t[dataset]), dataset, date_col, p.now).select(*runlog.LOG_COLUMNS)
            rows = row if rows is None else rows.unionByName(row)
        names = [d for d, _ in PUBLISHED]
        kept = spark.table(t["run_log"]).filter(
            ~(F.col("dataset").isin(*names) & (F.col("run_ts") == F.lit(p.now).cast("timestamp_ntz")))
            | F.col("run_ts").isNull()
        )
        staged = workspace.materialise(kept.unionByName(rows), f"{db}.run_log_staged")
        return sinks.replace_table(staged, t["run_log"])

    builders = {
        "run_log": reset_log, "renewal_stacked": stacked, "renewal_calendar": calendar, "renewal_facts": facts,
        "renewal_summary": summary, "renewal_fixed_mix": fixed_mix, "log_rows": log_rows,
    }
    for name in STEPS:
        if not step(name, builders[name]):
            break
    return _of_run(spark.table(_ledger(db)), p.now)
