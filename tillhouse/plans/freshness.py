"""Data freshness checks, alert routing and SLO attainment.

Several reports take ``updates_df``: one row per mart update, with its ``updated_at`` and the time ``known_at`` when it
became visible to checks. This lets the same report evaluate the current mart or replay past checks from raw data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get_json_object,
    inline,
    json_array_length,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.entities import ENTITIES, RawTables
from tillhouse.functions.times import (
    hours_between,
    parse_timestamp,
    whole_hours_between,
)
from tillhouse.operators.check_times import CheckTimes


@dataclass(frozen=True)
class Thresholds:
    """Data age limits in hours. Exceeding one triggers the warning or critical status."""

    warning: float
    critical: float


# The dashboard warns before the 24-hour SLO is breached, paging starts at the breach, and raw allows for late loads.
DASHBOARD_HOURS = Thresholds(18, 24)
ALERT_HOURS = Thresholds(24, 48)
SOURCE_HOURS = Thresholds(26, 48)


@dataclass(frozen=True)
class ServiceLevelObjectives:
    """SLOs for the daily build. ``target`` is the fraction of days on which each must be met."""

    job_name: str = "warehouse-daily"
    due_at: time = time(6)
    run_within: timedelta = timedelta(minutes=60)
    freshness_judged_at: time = time(12)
    max_lag_hours: int = 24
    target: float = 0.99


DAILY_BUILD_SLOS = ServiceLevelObjectives()


def updates_in_raw(raw_transactions_df: DataFrame) -> DataFrame:
    """Return every raw update, with ``known_at`` set to its ingestion time."""
    updated_at = parse_timestamp(col("updated_at"))
    return raw_transactions_df.select(
        col("ingestion_ts").alias("known_at"), updated_at.alias("updated_at")
    )


def updates_in_fact(fact_df: DataFrame, now: datetime) -> DataFrame:
    """Return every update in the fact table, with ``known_at`` set to ``now``."""
    return fact_df.select(lit(now).alias("known_at"), "updated_at")


def mart_freshness(
    fact_df: DataFrame,
    now: datetime,
    thresholds: Thresholds = DASHBOARD_HOURS,
    table_name: str = "fact_transactions",
) -> DataFrame:
    """Return one row with the latest update and transaction times, their ages in whole hours, and OK, WARN or BREACH."""
    latest_df = fact_df.agg(
        F.max("updated_at").alias("last_updated_at"),
        F.max("transaction_ts").alias("last_transaction_ts"),
    )
    age = whole_hours_between(col("last_updated_at"), lit(now))
    return latest_df.select(
        lit(table_name).alias("table_name"),
        "*",
        age.alias("hours_since_updated"),
        whole_hours_between(col("last_transaction_ts"), lit(now)).alias(
            "hours_since_transaction"
        ),
        when(age > thresholds.critical, "BREACH")
        .when(age > thresholds.warning, "WARN")
        .otherwise("OK")
        .alias("status"),
        lit(thresholds.critical).cast("long").alias("slo_hours"),
        lit(now).alias("checked_at"),
    )


def source_freshness(
    raw_tables: RawTables, schedule: CheckTimes, thresholds: Thresholds = SOURCE_HOURS
) -> DataFrame:
    """Return each raw table's latest load time, its age and a pass, warn or error status as of each check."""
    loaded_at = col("ingestion_ts")
    load_dfs = (
        raw_tables.of(entity).select(
            loaded_at.alias("known_at"), loaded_at.alias(entity.raw_table)
        )
        for entity in ENTITIES
    )
    latest_loads_df = schedule.running_max(*load_dfs).unpivot(
        "checked_at", None, "table_name", "last_loaded_at"
    )
    age = hours_between(col("last_loaded_at"), col("checked_at"))
    status = (
        when(age <= thresholds.warning, "pass")
        .when(age <= thresholds.critical, "warn")
        .otherwise("error")
    )
    return latest_loads_df.withColumns({"age_hours": age, "status": status})


def classify_builds(reports_df: DataFrame) -> DataFrame:
    """Count each JSON report's total and failed nodes and label it success, failed, or unknown if empty or malformed."""
    # JSON parsers stop after the first value, so wrap the body in an envelope whose end is reached only if it is all valid.
    # Trailing content may still parse inside an object or inside an array, but never both.
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    envelope = from_json(
        concat(
            lit('{"report":'),
            when(is_single_value, col("body")),
            lit(',"is_whole":true}'),
        ),
        "report struct<results: array<string>>, is_whole boolean, unparsed string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unparsed"},
    )
    node_results = when(
        col("is_whole") & col("unparsed").isNull(), col("report.results")
    )
    failed_results = F.filter(
        node_results,
        lambda result: get_json_object(result, "$.status").isin("error", "fail"),
    )
    node_counts_df = reports_df.select(
        "run_id", "written_at", inline(array(envelope))
    ).select(
        "run_id",
        "written_at",
        coalesce(array_size(node_results), lit(0)).cast("long").alias("nodes"),
        coalesce(array_size(failed_results), lit(0)).cast("long").alias("failed_nodes"),
    )
    status = (
        when(col("nodes") == 0, "unknown")
        .when(col("failed_nodes") > 0, "failed")
        .otherwise("success")
    )
    return node_counts_df.withColumn("run_status", status)


def _alert_struct(status: str, signal: str, team: str) -> Column:
    exit_code = ("OK", "WARNING", "CRITICAL").index(status)
    fields = {
        "status": status,
        "signal": signal,
        "alert_team": team,
        "exit_code": exit_code,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def freshness_alerts(
    updates_df: DataFrame,
    build_reports_df: DataFrame,
    schedule: CheckTimes,
    thresholds: Thresholds = ALERT_HOURS,
) -> DataFrame:
    """Return the mart lag and latest build status at each check, with the resulting severity, cause and team to alert.

    A failed build takes precedence because it makes the lag unreliable. A stale mart after a successful build indicates
    a source delay, which is routed to operations.
    """
    builds_df = classify_builds(build_reports_df).select(
        col("written_at").alias("known_at"),
        struct("written_at", "run_id", "run_status").alias("build"),
    )
    # Pre-aggregate the updates: aggregating them together with the build struct would force a sort-based aggregation.
    latest_updates_df = updates_df.groupBy("known_at").agg(
        F.max("updated_at").alias("updated_at")
    )
    checks_df = schedule.running_max(latest_updates_df, builds_df).select(
        "checked_at",
        col("updated_at").alias("last_updated_at"),
        hours_between(col("updated_at"), col("checked_at")).alias("lag_hours"),
        coalesce("build.run_status", lit("unknown")).alias("run_status"),
    )
    lag = col("lag_hours")
    alert = (
        when(
            col("run_status") == "failed",
            _alert_struct("CRITICAL", "pipeline_failure", "data_engineering"),
        )
        .when(lag.isNull(), _alert_struct("CRITICAL", "no_data", "data_engineering"))
        .when(
            lag > thresholds.critical,
            _alert_struct("CRITICAL", "source_delay", "operations"),
        )
        .when(
            lag > thresholds.warning,
            _alert_struct("WARNING", "source_delay", "operations"),
        )
        .otherwise(_alert_struct("OK", "healthy", "none"))
    )
    return checks_df.select("*", inline(array(alert)))


def check_error_alerts(checks_df: DataFrame) -> DataFrame:
    """Return alerts for checks that could not read the mart, with the same schema as :func:`freshness_alerts`."""
    return checks_df.select(
        "checked_at",
        lit(None).cast("timestamp").alias("last_updated_at"),
        lit(None).cast("double").alias("lag_hours"),
        lit("unknown").alias("run_status"),
        inline(array(_alert_struct("CRITICAL", "check_error", "data_engineering"))),
    )


def staleness_diagnosis(
    updates_df: DataFrame,
    job_runs_df: DataFrame,
    schedule: CheckTimes,
    slos: ServiceLevelObjectives = DAILY_BUILD_SLOS,
) -> DataFrame:
    """Diagnose staleness at each check from the mart lag and the time since the last successful run.

    If either is null, they cannot be compared and the diagnosis defaults to ``healthy``.
    """
    finished_at = col("finished_at")
    successful_runs_df = job_runs_df.filter(
        (col("job_name") == slos.job_name) & (col("status") == "SUCCESS")
    )
    checks_df = schedule.running_max(
        updates_df,
        successful_runs_df.select(
            finished_at.alias("known_at"), finished_at.alias("last_success_at")
        ),
    )
    lags_df = checks_df.select(
        "checked_at",
        col("updated_at").alias("max_updated_at"),
        whole_hours_between(col("updated_at"), col("checked_at")).alias(
            "mart_lag_hours"
        ),
        "last_success_at",
        whole_hours_between(col("last_success_at"), col("checked_at")).alias(
            "run_lag_hours"
        ),
    )
    is_stale, is_overdue = (
        col(lag_column) > slos.max_lag_hours
        for lag_column in ("mart_lag_hours", "run_lag_hours")
    )
    diagnosis = (
        when(is_stale & is_overdue, "pipeline_failure")
        .when(is_stale & ~is_overdue, "source_delay")
        .when(~is_stale & is_overdue, "orchestrator_broken_but_data_current")
        .otherwise("healthy")
    )
    return lags_df.withColumn("diagnosis", diagnosis)


def slo_attainment(
    updates_df: DataFrame,
    job_runs_df: DataFrame,
    start_date: date,
    end_date: date,
    slos: ServiceLevelObjectives = DAILY_BUILD_SLOS,
) -> DataFrame:
    """Compute the attainment of each SLO from ``start_date`` through ``end_date``.

    The SLOs separately count the days on which data was fresh, every run succeeded, and a run succeeded on time.
    """
    schedule = CheckTimes(
        *(
            datetime.combine(day, slos.freshness_judged_at, timezone.utc)
            for day in (start_date, end_date)
        )
    )
    lag = hours_between(col("updated_at"), col("checked_at"))
    daily_freshness_df = schedule.running_max(updates_df).select(
        (lag <= slos.max_lag_hours).alias("freshness")
    )

    run_date = to_date("started_at")
    deadline_offset = (
        datetime.combine(date.min, slos.due_at) - datetime.min + slos.run_within
    )
    is_success = col("status").eqNullSafe("SUCCESS")
    is_on_time = col("finished_at") <= run_date.cast("timestamp") + deadline_offset
    daily_runs_df = (
        job_runs_df.filter(
            (col("job_name") == slos.job_name) & run_date.between(start_date, end_date)
        )
        .groupBy(run_date.alias("day"))
        .agg(
            bool_and(is_success).alias("run_success"),
            bool_or(is_success & is_on_time).alias("latency"),
        )
    )

    slo_names = ["freshness", "run_success", "latency"]
    daily_results_df = daily_freshness_df.unionByName(
        daily_runs_df, allowMissingColumns=True
    )
    good_days_df = daily_results_df.agg(
        *(count_if(name).alias(name) for name in slo_names)
    ).unpivot([], slo_names, "slo", "good_days")
    total_days = lit((end_date - start_date).days + 1).cast("long")
    attainment = col("good_days") / total_days
    return good_days_df.withColumns(
        {
            "total_days": total_days,
            "attainment": attainment,
            "is_met": attainment >= slos.target,
        }
    )
