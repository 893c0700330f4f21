"""Freshness, volume and rejection monitors, computed from the raw tables and run logs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import MASTER_ENTITIES
from tillhouse.jobs.watch import raise_alerts, refresh_dashboard
from tillhouse.operators.check_times import CheckTimes
from tillhouse.plans import estimates, freshness, monitors
from tillhouse.plans.transactions import (
    get_current_transactions,
    ingestion_day,
    validate_transactions,
    get_latest_rejections,
    filter_updated_since,
    get_versions_rejected_on_arrival,
)
from tillhouse.queries.defaults import (
    BUILD_TIME,
    CHECK_SCHEDULE,
    DASHBOARD_TIME,
    FIRST_DAY,
    TODAY,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("raw_transactions")


def _get_dated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_transactions(_raw(spark, data_dir), through="transaction_date")


def _simulate_daily_builds(raw: DataFrame) -> DataFrame:
    """Validate and timestamp each current transaction as if a build had run on its ingestion day."""
    ingestion_ts = col("ingestion_ts")
    return validate_transactions(raw, ingestion_day()).select(
        "transaction_ts",
        "updated_at",
        "dq_reason",
        col("dq_reason").isNotNull().alias("is_quarantined"),
        ingestion_ts.alias("loaded_at"),
        ingestion_ts.alias("rejected_at"),
    )


def freshness_alert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checks: CheckTimes = CHECK_SCHEDULE,
    hours: freshness.Thresholds = freshness.ALERT_HOURS,
) -> DataFrame:
    """Return an alert per scheduled check, with severity, cause and team, and write each as a JSON report."""
    alerts = raise_alerts(
        Warehouse(spark, output_dir),
        lambda: freshness.updates_in_raw(_raw(spark, data_dir)),
        Inputs(spark, data_dir).read("build_results"),
        checks,
        hours,
    )
    return alerts.drop("warning_hours", "critical_hours", "error")


def refresh_monitoring_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DASHBOARD_TIME,
) -> DataFrame:
    """Write the dashboard panels and return a summary of the freshness and quarantine rate SLOs."""
    raw = _raw(spark, data_dir)
    fact = materialize(_simulate_daily_builds(raw))
    return refresh_dashboard(
        Warehouse(spark, output_dir),
        raw,
        fact,
        fact,
        fact.filter("is_quarantined"),
        now,
    )


def check_mart_freshness(
    spark: SparkSession, data_dir: str, now: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Check the fact table's freshness against the 24-hour SLO."""
    return freshness.mart_freshness(_get_dated_transactions(spark, data_dir), now)


def check_source_freshness(
    spark: SparkSession, data_dir: str, checks: CheckTimes = CHECK_SCHEDULE
) -> DataFrame:
    """Return the time since each raw table's last load, as of each scheduled check."""
    return freshness.source_freshness(Inputs(spark, data_dir).read_raw(), checks)


def diagnose_stale_mart(
    spark: SparkSession, data_dir: str, checks: CheckTimes = CHECK_SCHEDULE
) -> DataFrame:
    """Attribute any staleness to the source or the build at each scheduled check."""
    updates = freshness.updates_in_raw(_raw(spark, data_dir))
    return freshness.staleness_diagnosis(
        updates, Inputs(spark, data_dir).read("job_runs"), checks
    )


def classify_build_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each past build as success, failed or unknown from its JSON report."""
    return freshness.classify_builds(Inputs(spark, data_dir).read("build_results"))


def report_slo_attainment(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = TODAY
) -> DataFrame:
    """Report how often the freshness, run success and latency SLOs were met."""
    updates = freshness.updates_in_raw(_raw(spark, data_dir))
    return freshness.slo_attainment(
        updates, Inputs(spark, data_dir).read("job_runs"), first, last
    )


def check_volume_baseline(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = date(2026, 6, 15),
) -> DataFrame:
    """Compare each day's transaction count with the trailing 7-day average."""
    return monitors.volume_baseline(
        _get_dated_transactions(spark, data_dir), first, last, day="transaction_date"
    )


def show_daily_arrivals(
    spark: SparkSession, data_dir: str, now: datetime = BUILD_TIME, days: int = 14
) -> DataFrame:
    """Count fact rows per update day over the last ``days`` days to reveal a source that has stopped sending data."""
    since = now - timedelta(days=days)
    return monitors.daily_arrivals(
        get_current_transactions(filter_updated_since(_raw(spark, data_dir), since)),
        since,
    )


def count_future_rows_by_day(
    spark: SparkSession, data_dir: str, now: datetime = BUILD_TIME
) -> DataFrame:
    """Count future-dated fact rows per day. These indicate upstream clock skew."""
    return monitors.future_rows_by_day(_get_dated_transactions(spark, data_dir), now)


def summarize_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count, date range and share of all failures for each data quality rule."""
    return monitors.reject_reasons(_simulate_daily_builds(_raw(spark, data_dir)))


def quarantine_rate_by_build_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of rejected to loaded rows per build day and check it against the alert threshold."""
    raw = _raw(spark, data_dir)
    fact = get_current_transactions(raw).withColumnRenamed("ingestion_ts", "loaded_at")
    return monitors.quarantine_rate(
        fact, get_latest_rejections(get_versions_rejected_on_arrival(raw))
    )


def approx_distinct_keys_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction and customer counts, per load day and cumulatively."""
    return estimates.distinct_keys_by_load(_raw(spark, data_dir))


def approx_delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate update-to-load delay percentiles per channel to help size the lookback window."""
    return estimates.delivery_delay_percentiles(_raw(spark, data_dir))


def approx_hot_reference_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find high-frequency customer and branch IDs in raw to detect new sentinel values and skewed join keys."""
    return estimates.find_heavy_hitters(
        _raw(spark, data_dir), [entity.key for entity in MASTER_ENTITIES], share
    )
