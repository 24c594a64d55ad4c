"""Each job bound to a folder of input tables, with the default reporting parameters.

Every function here takes ``(spark, tables_dir)``, reads the whole input tables
of that folder, runs one job and returns its result as a DataFrame.  Jobs that
publish a table write it into a fresh database under the session's shared
checkpoint folder and return a scan of what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel import workspace
from subfunnel.functions import columns
from subfunnel.operators import drift, profile, quality
from subfunnel.plans import (
    attribution, code_paths, enrichment, history, mix, renewal_facts, renewal_run, renewals, retention, runlog, validation,
    web_reports, winback,
)
from subfunnel.sources import loads, schemas, sinks
from subfunnel.sources.tables import Tables, read_declared, stream_table
from subfunnel.streaming import ingest
from subfunnel.streaming.site_performance import SitePerformanceStream

# Default reporting parameters.  Bill lines run from 2023; the run date follows
# the latest purchase dates, while some lines fall due a few days later.
BILLING_START = dt.date(2023, 1, 1)
BILLING_AS_OF = dt.date(2026, 9, 1)
WEB_LO = dt.date(2025, 1, 1)
WEB_HI = dt.date(2026, 6, 30)
# Wall-clock time of a run, in UTC; the business date is the day before, in the reporting zone.
RUN_NOW = dt.datetime(2026, 9, 1, 12, 0, 0)
# The reseller account left out of migration status, and the current-state
# source type whose flags are reported.
EXCLUDED_CUSTOMER = 2999999917
CURRENT_SOURCE = "Organic"


def winback_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the win-back table for all cancellations since the start date."""
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    flags = winback.winback_flags(t.subscriptions, BILLING_START, BILLING_AS_OF)
    return sinks.replace_table(flags, f"{db}.winback", cluster_by=["customer_id"], sort_by=["cancel_date"])


def winback_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return winback.winback_rate(winback.winback_flags(t.subscriptions, BILLING_START, BILLING_AS_OF))


def winback_rate_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations, rebuys, rebuy rate and cancellations per customer over all families together."""
    t = Tables(spark, tables_dir)
    return winback.winback_rate(winback.winback_flags(t.subscriptions, BILLING_START, BILLING_AS_OF), by=())


def winback_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return winback.winback_monthly_trend(winback.winback_flags(t.subscriptions, BILLING_START, BILLING_AS_OF))


def winback_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return winback.winback_loyalty(winback.winback_flags(t.subscriptions, BILLING_START, BILLING_AS_OF))


def winback_product_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product lines that returning customers left and bought."""
    return winback.winback_product_flows(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)


# ---------------------------------------------------------------------------
# Web attribution


def _performance(t: Tables, lo: dt.date = WEB_LO, hi: dt.date = WEB_HI, match: str = "exact") -> DataFrame:
    return attribution.site_performance(t.sessions, t.purchases, t.code_ranking, t.code_groups, lo, hi, match)


def session_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.session_purchases(Tables(spark, tables_dir).purchases, WEB_LO, WEB_HI)


def touchpoint_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.touchpoint_explode(Tables(spark, tables_dir).sessions, WEB_LO, WEB_HI)


def sessions_with_ranked_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribution.sessions_with_ranked_codes(t.sessions, t.code_ranking, WEB_LO, WEB_HI)


def ranked_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribution.ranked_attribution(t.sessions, t.purchases, t.code_ranking, WEB_LO, WEB_HI)


def ranked_attribution_like_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return attribution.ranked_attribution(t.sessions, t.purchases, t.code_ranking, WEB_LO, WEB_HI, match="like")


def site_performance_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish site performance for the whole web period, clustered by date."""
    db = workspace.new_database(spark)
    perf = _performance(Tables(spark, tables_dir))
    return sinks.replace_table(perf, f"{db}.site_performance", cluster_by=["activity_date"], sort_by=["activity_date"])


def site_performance_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the published table with a full build, then refresh its last 17 dates.

    Returns the published table restricted to the refreshed window.
    """
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    target = f"{db}.site_performance"
    sinks.replace_table(_performance(t), target, partition_by=["activity_date"], cluster_by=["activity_date"])
    attribution.refresh_site_performance(
        t.sessions, t.purchases, t.code_ranking, t.code_groups, target, f"{db}.site_performance_staging", WEB_HI
    )
    lo = WEB_HI - dt.timedelta(days=16)
    return spark.table(target).filter(F.col("activity_date").between(F.lit(lo), F.lit(WEB_HI))).select(
        *attribution.PERFORMANCE_COLUMNS
    )


def attribution_code_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.code_ranking(Tables(spark, tables_dir).purchases, WEB_LO, WEB_HI)


def top_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_reports.top_codes(_performance(Tables(spark, tables_dir)))


def traffic_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_reports.traffic_breakdown(_performance(Tables(spark, tables_dir)))


def traffic_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, revenue, revenue share and distinct attributed codes by device."""
    return web_reports.traffic_breakdown(_performance(Tables(spark, tables_dir)), "device")


def codes_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct winning codes, sessions, purchase sessions and revenue by the stage the code was seen at."""
    return web_reports.codes_by_stage(_performance(Tables(spark, tables_dir)))


def conversion_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_reports.conversion_by_plan(_performance(Tables(spark, tables_dir)))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_reports.daily_trend(_performance(Tables(spark, tables_dir)))


def funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_reports.funnel_rates(_performance(Tables(spark, tables_dir)))


def attribution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_reports.attribution_rate(_performance(Tables(spark, tables_dir)))


def daily_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_reports.daily_anomalies(_performance(Tables(spark, tables_dir)))


def multi_touch_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-purchase revenue per code when all codes of a visit share it, beside the ranked attribution's credit."""
    t = Tables(spark, tables_dir)
    return code_paths.multi_touch_revenue(t.sessions, t.purchases, t.code_ranking, WEB_LO, WEB_HI)


def code_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracking code's way through the funnel stages."""
    t = Tables(spark, tables_dir)
    return code_paths.code_funnel(t.sessions, t.purchases, WEB_LO, WEB_HI)


# ---------------------------------------------------------------------------
# Renewals and fixed mix

# Fixed baseline period of the fixed-mix comparison.
BASELINE_LO = dt.date(2025, 1, 1)
BASELINE_HI = dt.date(2025, 3, 31)


def renewal_cohort_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewals.cohort_base(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)


def renewal_cash_expiry_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewals.cash_expiry_base(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)


def renewal_receipt_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewals.receipt_base(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)


def renewal_cash_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return renewals.cash_basis(
        renewals.cash_expiry_base(subs, BILLING_START, BILLING_AS_OF),
        renewals.receipt_base(subs, BILLING_START, BILLING_AS_OF),
    )


def renewal_cash_basis_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return renewals.cash_basis_union(
        renewals.cash_expiry_base(subs, BILLING_START, BILLING_AS_OF),
        renewals.receipt_base(subs, BILLING_START, BILLING_AS_OF),
    )


def renewal_cohort_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return renewals.cohort_basis(renewals.cohort_base(subs, BILLING_START, BILLING_AS_OF))


def renewal_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return renewals.renewal_rates(renewals.stacked_bases(subs, BILLING_START, BILLING_AS_OF))


def _calendar(spark: SparkSession, subs: DataFrame) -> DataFrame:
    earliest = subs.select(mix.earliest_bill_date(subs)).first()
    return mix.relative_calendar(spark, earliest[0] if earliest else BILLING_AS_OF, BILLING_AS_OF)


def relative_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _calendar(spark, Tables(spark, tables_dir).subscriptions)


def baseline_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return mix.baseline_mix(renewals.stacked_bases(subs, BILLING_START, BILLING_AS_OF), BASELINE_LO, BASELINE_HI)


def _stored_bases(subs: DataFrame, db: str) -> DataFrame:
    """Both renewal bases, aggregated and written once for the several reports over them."""
    return workspace.materialise(renewals.stacked_bases(subs, BILLING_START, BILLING_AS_OF), f"{db}.renewal_bases")


def period_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actuals at all three grains, stacked."""
    subs = Tables(spark, tables_dir).subscriptions
    return mix.period_actuals(_stored_bases(subs, workspace.new_database(spark)), _calendar(spark, subs))


def _fixed_mix(spark: SparkSession, subs: DataFrame, db: str) -> DataFrame:
    facts = _stored_bases(subs, db)
    actuals = workspace.materialise(mix.period_actuals(facts, _calendar(spark, subs)), f"{db}.period_actuals")
    baseline = mix.baseline_mix(facts, BASELINE_LO, BASELINE_HI)
    return mix.fixed_mix(actuals, baseline, BASELINE_LO, BASELINE_HI)


def fixed_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate and reload the fixed-mix table, then log its freshness."""
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    published = sinks.reload_table([_fixed_mix(spark, t.subscriptions, db)], f"{db}.renewal_fixed_mix")
    sinks.replace_table(t.run_log, f"{db}.run_log")
    entry = runlog.freshness_row(published, "renewal_fixed_mix", "period", RUN_NOW)
    sinks.append_rows(entry, f"{db}.run_log")
    return published


def fixed_mix_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix.fixed_mix_rate(_fixed_mix(spark, Tables(spark, tables_dir).subscriptions, workspace.new_database(spark)))


def mix_adjusted_renewal_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewal rate per period at the baseline period's mix of families and regions."""
    subs = Tables(spark, tables_dir).subscriptions
    facts = _stored_bases(subs, workspace.new_database(spark))
    return mix.mix_adjusted_rate(
        mix.period_actuals(facts, _calendar(spark, subs)), mix.baseline_mix(facts, BASELINE_LO, BASELINE_HI))


def renewal_retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival over successive renewals by month of purchase and family."""
    return retention.retention_curve(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)


# The forecast learns from the year before the run date and looks at the expiries after it.
FORECAST_PAST = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
FORECAST_AS_OF = dt.date(2026, 3, 31)
FORECAST_UNTIL = dt.date(2026, 8, 31)


def renewal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected renewals and receipts of coming expiries by month, family and term."""
    base = renewals.cohort_base(Tables(spark, tables_dir).subscriptions, FORECAST_PAST[0], FORECAST_UNTIL)
    return retention.renewal_forecast(base, *FORECAST_PAST, FORECAST_AS_OF, FORECAST_UNTIL)


def renewal_receipt_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From expected to received amounts of expiring lines by month and family."""
    return retention.receipt_bridge(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)


# Two quarters whose renewal rates are compared.
CHANGE_PRIOR = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
CHANGE_CURRENT = (dt.date(2026, 1, 1), dt.date(2026, 3, 31))


def renewal_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each family and region adds to the change in renewal rate from one year's first quarter to the next."""
    return retention.change_drivers(renewal_cohort_basis(spark, tables_dir), *CHANGE_PRIOR, *CHANGE_CURRENT)


def renewal_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the renewal facts month by month; returns the ledger of finished months."""
    db = workspace.new_database(spark)
    facts = renewals.stacked_bases(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)
    return history.backfill(spark, facts, f"{db}.renewal_history", f"{db}.renewal_history_ledger", BILLING_START, BILLING_AS_OF)


def renewal_facts_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the facts known at a mark, then bring them up to date; returns the dates whose figures changed."""
    db = workspace.new_database(spark)
    subs = read_declared(spark, tables_dir, "subscriptions")
    target, state = f"{db}.renewal_facts", f"{db}.renewal_facts_mark"
    history.refresh(spark, subs, target, state, BILLING_START, BILLING_AS_OF, MERGE_MARK)
    return history.refresh(spark, subs, target, state, BILLING_START, BILLING_AS_OF, LOAD_UNTIL)


def _renewal_lookups(t: Tables) -> renewal_facts.Lookups:
    return renewal_facts.lookups(
        t.products, t.country_map, t.customer_history, t.customer_current, t.migrations,
        EXCLUDED_CUSTOMER, CURRENT_SOURCE,
    )


def _renewal_facts(spark: SparkSession, t: Tables) -> DataFrame:
    stacked = renewal_facts.stacked_facts(t.subscriptions, _renewal_lookups(t), BILLING_START, BILLING_AS_OF)
    return renewal_facts.renewal_facts(stacked, _calendar(spark, t.subscriptions))


def renewal_facts_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the 59-column renewal facts table, sorted by bill date in each file."""
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    return sinks.replace_table(
        _renewal_facts(spark, t), f"{db}.renewal_facts", sort_by=["bill_date", "basis"]
    )


def renewal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled renewal summary over the renewal facts."""
    t = Tables(spark, tables_dir)
    return renewal_facts.renewal_summary(_renewal_facts(spark, t))


def renewal_rates_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewal rates by basis, year and the customer's paid-product band, from the renewal summary."""
    t = Tables(spark, tables_dir)
    return renewals.renewal_rates(renewal_facts.renewal_summary(_renewal_facts(spark, t)), "category_band")


def renewal_inputs(t: Tables) -> renewal_run.RenewalInputs:
    return renewal_run.RenewalInputs(
        t.subscriptions, t.products, t.country_map, t.customer_history, t.customer_current, t.migrations, t.run_log
    )


RENEWAL_PARAMS = renewal_run.RenewalParams(
    BILLING_START, BILLING_AS_OF, BASELINE_LO, BASELINE_HI, RUN_NOW, EXCLUDED_CUSTOMER, CURRENT_SOURCE
)


def renewal_analytics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole renewal job in a fresh database; returns its step ledger."""
    db = workspace.new_database(spark)
    return renewal_run.run_renewal_analytics(spark, renewal_inputs(Tables(spark, tables_dir)), RENEWAL_PARAMS, db)


# ---------------------------------------------------------------------------
# Data-quality checks, with the parameters each check is run with by default

TODAY = RUN_NOW.date()


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return quality.check_row_count(subs, "subscriptions", ["prior_bill_id", "prior_line_number"], "paid_through_date")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["session_id", "activity_date", "channel", "device", "region"]
    return quality.check_not_null(Tables(spark, tables_dir).sessions, cols)


def check_placeholder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_placeholder_rate(Tables(spark, tables_dir).sessions, "customer_state", "Unknown", 50.0)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(Tables(spark, tables_dir).subscriptions, ["prior_bill_id", "prior_line_number"])


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer snapshots delivered more than once for one customer and end date."""
    return quality.duplicate_keys(Tables(spark, tables_dir).customer_history, ["customer_id", "snap_end"])


def check_flag_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published win-back flags against the purchases that must support them."""
    subs, flags = Tables(spark, tables_dir).subscriptions, winback_flags(spark, tables_dir)
    return quality.check_flag_support(flags, winback.unsupported_flags(flags, subs, BILLING_START, BILLING_AS_OF), "winback_flags")


def unmapped_sublines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sublines without a plan name and append them, with the run's time, to a data-quality log."""
    db = workspace.new_database(spark)
    found = workspace.materialise(
        attribution.unmapped_sublines(Tables(spark, tables_dir).purchases, WEB_LO, WEB_HI), f"{db}.unmapped_sublines")
    entries = found.select(F.col("subline").alias("value"), "purchase_lines", F.lit(RUN_NOW).cast("timestamp_ntz").alias("run_ts"))
    sinks.append_rows(entries, f"{db}.data_quality_log")
    return found


def effective_code_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each session's code with its group on that day, and a report of codes without one."""
    db = workspace.new_database(spark)
    history = Tables(spark, tables_dir).code_group_history
    grouped = workspace.materialise(
        attribution.effective_code_groups(ranked_attribution(spark, tables_dir), history), f"{db}.effective_code_groups")
    sinks.replace_table(attribution.codes_without_group(grouped), f"{db}.codes_without_group")
    return grouped


def check_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_fanout(Tables(spark, tables_dir).purchases, ["session_id", "activity_date"], "bill_id", 10)


def check_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_orphans(t.purchases, t.sessions, ["session_id", "activity_date"], "purchases->sessions")


def check_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_join_coverage(t.purchases, "code", t.code_ranking, "code", "purchases.code")


def check_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return quality.check_date_range(subs, "paid_through_date", BILLING_START, BILLING_AS_OF, TODAY)


def check_value_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_value_range(Tables(spark, tables_dir).purchases, ["units", "revenue"], 0)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(Tables(spark, tables_dir).sessions, "device", ["desktop", "mobile", "tablet"])


def check_row_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_row_rule(Tables(spark, tables_dir).subscriptions)


def check_filter_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    flags = winback.winback_flags(subs, BILLING_START, BILLING_AS_OF)
    bad = (
        F.col("prior_exclude_reason").isNotNull()
        | ~F.coalesce(F.col("prior_primary"), F.lit(False))
        | (F.lower(F.col("prior_group")) == winback.EXCLUDED_GROUP)
    )
    clean = (
        F.col("prior_exclude_reason").isNull()
        & (F.col("prior_primary") == F.lit(True))
        & (F.lower(F.col("prior_group")) != winback.EXCLUDED_GROUP)
    )
    return quality.check_filter_leak(
        flags, subs, "winback_flags", winback.KEY, ["resource_id", "family", "prior_customer_id", "cancel_date"], bad, clean
    )


def check_string_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_string_length(t.sessions, "sessions", ["page_paths", "impression_codes"]).unionByName(
        quality.check_string_length(t.subscriptions, "subscriptions", ["prior_version"])
    )


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_schema(spark, Tables(spark, tables_dir).purchases, "purchases", schemas.PURCHASES)


def check_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sessions = attribution.eligible_sessions(t.sessions, WEB_LO, WEB_HI)
    bought = attribution.session_purchases(t.purchases, WEB_LO, WEB_HI)
    perf = _performance(t).drop("code_group").distinct()
    return quality.check_reconcile(
        source={"session_cnt": F.sum("session_cnt"), "revenue": F.sum("revenue"), "purchase_sessions": F.sum("purchase_session")},
        target={"session_cnt": F.sum("session_cnt"), "revenue": F.sum("revenue"), "purchase_sessions": F.sum("purchase_sessions")},
        source_df={"session_cnt": sessions, "revenue": bought, "purchase_sessions": bought},
        target_df=perf,
        subject="site_performance",
        tolerances={"session_cnt": 100, "revenue": 1000, "purchase_sessions": 0},
    )


def check_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_daily_volume(Tables(spark, tables_dir).sessions, "activity_date", WEB_LO, WEB_HI, "sessions")


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = Tables(spark, tables_dir).subscriptions
    return quality.check_freshness(subs, "paid_through_date", BILLING_AS_OF, "subscriptions")


def check_group_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = renewals.cohort_base(Tables(spark, tables_dir).subscriptions, BILLING_START, BILLING_AS_OF)
    return quality.check_group_metric(base)


# Data sets whose loads are logged in the run log.
LOGGED_DATASETS = ["winback", "site_performance", "renewal_facts", "renewal_summary", "renewal_fixed_mix"]


def check_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_run_log(spark, Tables(spark, tables_dir).run_log, LOGGED_DATASETS)


def date_alignment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.check_date_alignment(t.sessions, t.purchases, "activity_date", WEB_LO, WEB_HI, "sessions~purchases")


def single_flag_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    bought = attribution.session_purchases(Tables(spark, tables_dir).purchases, WEB_LO, WEB_HI)
    return quality.check_single_flag(bought, "session_id", "purchase_session", "session_purchases")


def subscription_spec(t: Tables, stop_on_fail: bool = False) -> validation.ValidationSpec:
    """The validation spec of the bill-line feed."""
    return validation.ValidationSpec(
        table="subscriptions",
        keys=["prior_bill_id", "prior_line_number"],
        date_col="paid_through_date",
        date_lo=BILLING_START,
        date_hi=BILLING_AS_OF,
        today=TODAY,
        not_null=["prior_bill_id", "prior_line_number", "paid_through_date", "prior_customer_id", "prior_product_id"],
        measures=["expiry_qty", "renewal_qty"],
        parents=[
            validation.Parent("prior_customer_id", t.customer_current, "customer_id", "subscriptions->customer_current"),
            validation.Parent("prior_product_id", t.products, "product_id", "subscriptions->products"),
        ],
        accepted={"bill_type": ["Renewal", "Trial Conversion", "Upgrade", "Downgrade"]},
        stop_on_fail=stop_on_fail,
    )


def table_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    return validation.validate_table(t.subscriptions, subscription_spec(t), f"{db}.subscriptions_validation")


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.data_dictionary(Tables(spark, tables_dir).subscriptions)


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_summary(
        Tables(spark, tables_dir).purchases, "activity_date", ["units", "revenue"], ["code", "session_id", "channel"],
        ["total_units", "total_revenue"], ["distinct_codes", "distinct_sessions", "distinct_channels"],
    )


# ---------------------------------------------------------------------------
# Enrichment, labels and keys



def product_geo_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.product_geo_enrichment(t.subscriptions, t.products, t.country_map)


def subline_derivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.subline_derivation(Tables(spark, tables_dir).products)


def customer_snapshot_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.customer_snapshot_flags(
        t.subscriptions, t.customer_history, t.customer_current, t.migrations, EXCLUDED_CUSTOMER, CURRENT_SOURCE,
        BILLING_START, BILLING_AS_OF,
    )


def customer_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the as-of customer state of each line, and a one-row report of lines without a snapshot."""
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    state = sinks.replace_table(enrichment.customer_state_as_of(t.subscriptions, t.customer_history), f"{db}.customer_state")
    sinks.replace_table(enrichment.lines_without_snapshot(state), f"{db}.customer_state_report")
    return state


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrichment.segment_revenue(t.subscriptions, t.migrations, BILLING_START, BILLING_AS_OF, EXCLUDED_CUSTOMER)


def dimension_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["family", "prior_region", "prior_customer_type", "prior_term_unit"]
    tuples = Tables(spark, tables_dir).subscriptions.select(*cols).distinct()
    return tuples.withColumn("dim_key", columns.dimension_key(cols))


def ticket_tag_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = Tables(spark, tables_dir).run_log
    return log.select("dataset", "run_ts", columns.ticket_tag("error").alias("tag"))


def dataset_freshness_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the freshness row of the bill-line feed to a copy of the run log; return the row."""
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    sinks.replace_table(t.run_log, f"{db}.run_log")
    row = runlog.freshness_row(t.subscriptions, "subscriptions", "paid_through_date", RUN_NOW)
    sinks.append_rows(row, f"{db}.run_log")
    return spark.table(f"{db}.run_log").filter(
        (F.col("dataset") == "subscriptions") & (F.col("run_ts") == F.lit(RUN_NOW).cast("timestamp_ntz"))).select(*runlog.LOG_COLUMNS)


def run_log_expected_date_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a copy of the run log with the renewal facts' expected date set to yesterday."""
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    table = f"{db}.run_log"
    sinks.replace_table(t.run_log, table)
    staged = workspace.materialise(runlog.reset_expected_date(spark.table(table), "renewal_facts", TODAY), f"{db}.run_log_staged")
    return sinks.replace_table(staged, table)


# ---------------------------------------------------------------------------
# Loads

# Load-time boundaries used by the merge and incremental loads.
MERGE_MARK = dt.datetime(2026, 6, 1)
FIRST_LOAD_UNTIL = dt.datetime(2026, 1, 1)
LOAD_UNTIL = dt.datetime(2027, 12, 31)


def _clean_subscriptions(spark: SparkSession, tables_dir: str, db: str) -> DataFrame:
    raw = read_declared(spark, tables_dir, "subscriptions")
    return loads.clean_load(
        raw, f"{db}.subscriptions_clean", f"{db}.subscriptions_quarantine",
        reject=F.col("paid_through_date").isNull(), dedupe_keys=loads.LINE_KEY,
        partition_col=loads.MONTH_COLUMN, partition_expr=F.trunc("paid_through_date", "month"),
    )


def subscriptions_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = workspace.new_database(spark)
    return _clean_subscriptions(spark, tables_dir, db).select(*schemas.SUBSCRIPTION_REPORT_COLUMNS)


def sessions_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = workspace.new_database(spark)
    raw = read_declared(spark, tables_dir, "sessions")
    clean = loads.clean_load(
        raw, f"{db}.sessions_clean", f"{db}.sessions_quarantine",
        reject=F.col("session_id").isNull(), partition_col="activity_date", partition_expr=F.col("activity_date"),
    )
    return clean.select(*[n for n, _ in schemas.SESSIONS])


def subscriptions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load rows up to the mark as the clean table, then merge the later rows into it by key."""
    db = workspace.new_database(spark)
    raw = read_declared(spark, tables_dir, "subscriptions")
    target = f"{db}.subscriptions_clean"
    month = F.trunc("paid_through_date", "month")
    base = raw.filter(F.col("loaded_at") <= F.lit(MERGE_MARK)).distinct().withColumn(loads.MONTH_COLUMN, month)
    sinks.replace_table(base, target, partition_by=[loads.MONTH_COLUMN])
    changes = raw.filter(F.col("loaded_at") > F.lit(MERGE_MARK))
    merged = loads.upsert_by_key(spark, target, changes, loads.LINE_KEY, loads.MONTH_COLUMN, month, f"{db}.merge_log")
    return merged.select(*schemas.SUBSCRIPTION_REPORT_COLUMNS)


def subscriptions_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two increments from an empty target: up to the first boundary, then resuming from the stored mark."""
    db = workspace.new_database(spark)
    raw = read_declared(spark, tables_dir, "subscriptions")
    target, state = f"{db}.subscriptions_loaded", f"{db}.subscriptions_mark"
    month = F.trunc("paid_through_date", "month")
    for until in (FIRST_LOAD_UNTIL, LOAD_UNTIL):
        loads.load_incremental(spark, raw, target, state, until, partition_expr=month)
    return spark.table(target).select(*schemas.SUBSCRIPTION_REPORT_COLUMNS)


def archive_old_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move old months of a bill-line table to an archive; returns every line with the side it is on."""
    db = workspace.new_database(spark)
    kept, archive = f"{db}.subscriptions_kept", f"{db}.subscriptions_archive"
    lines = Tables(spark, tables_dir).subscriptions.withColumn(loads.MONTH_COLUMN, F.trunc("paid_through_date", "month"))
    sinks.replace_table(lines, kept, partition_by=[loads.MONTH_COLUMN])
    moved = loads.archive_months(spark, kept, archive, BILLING_AS_OF)
    columns = ["prior_bill_id", "prior_line_number", "paid_through_date"]
    sides = [(kept, False)] + ([(archive, True)] if moved else [])
    parts = [spark.table(table).select(*columns, F.lit(archived).alias("archived")) for table, archived in sides]
    return parts[0].unionByName(parts[1]) if moved else parts[0]


def step_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the renewal job's steps with the change from the step before."""
    subs = Tables(spark, tables_dir).subscriptions
    clean = subs.dropDuplicates(loads.LINE_KEY).filter(F.col("paid_through_date").isNotNull())
    base = renewals.cohort_base(clean, BILLING_START, BILLING_AS_OF)
    steps = [("raw", subs), ("clean", clean), ("cohort_base", base), ("cohort_basis", renewals.cohort_basis(base))]
    return drift.step_count_drift(steps)


# ---------------------------------------------------------------------------
# Streams


# Files of one micro-batch, so that a first run takes a backlog in steps.
STREAM_FILES = 1000


def subscriptions_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the bill-line feed as a stream into a fresh clean table; returns the clean rows."""
    db = workspace.new_database(spark)
    clean = f"{db}.subscriptions_clean"
    query = ingest.start_ingest(
        stream_table(spark, tables_dir, "subscriptions", STREAM_FILES), clean, f"{db}.subscriptions_quarantine",
        workspace.stream_checkpoint(spark, db, "subscriptions_ingest"), loads.LINE_KEY,
        F.col("paid_through_date").isNull(), loads.MONTH_COLUMN, F.trunc("paid_through_date", "month"),
    )
    query.awaitTermination()
    return sinks.fresh_table(spark, clean).select(*schemas.SUBSCRIPTION_REPORT_COLUMNS)


def site_performance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain site performance from the session and purchase feeds read as streams."""
    t = Tables(spark, tables_dir)
    db = workspace.new_database(spark)
    job = SitePerformanceStream(spark, db, t.code_ranking, t.code_groups, WEB_LO, WEB_HI)
    job.catch_up(stream_table(spark, tables_dir, "sessions", STREAM_FILES), stream_table(spark, tables_dir, "purchases", STREAM_FILES))
    return job.published()
