"""Warehouse diagnostics for four incident types: missing rows, join fan-out, schema drift and stale data."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.entities import TRANSACTIONS
from tillhouse.jobs.reports import REPORTS, Reports
from tillhouse.operators.check_times import CheckTimes
from tillhouse.plans import freshness, integrity
from tillhouse.plans.transactions import get_current_transactions_prefiltered
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse

# Reports persisted as supporting evidence alongside the diagnosis.
_EVIDENCE_REPORTS = (
    "late_arrivals",
    "repeated_transactions",
    "rows_beyond_lookback",
    "completeness",
    "join_fanout",
    "ambiguous_attributes",
    "unknown_branch_rows",
    "unknown_members",
    "duplicate_keys",
    "schema_drift",
    "freshness",
    "daily_arrivals",
)


def investigate(
    warehouse: Warehouse, job_runs_df: DataFrame, now: datetime
) -> DataFrame:
    """Write the evidence as reports named ``incident_NAME``, and return one row per ``incident`` and ``finding``.

    Warehouse tables are not modified. The two lag findings include the ``diagnosis`` derived from both.
    """
    raw = warehouse.read_raw()
    fact_df = warehouse.read("fact_transactions")
    with create_scratch_folder(warehouse.spark) as scratch_folder:
        reports = Reports(
            warehouse,
            now,
            get_current_transactions_prefiltered(
                raw.transactions, "transaction_date", scratch_folder
            ),
        )
        evidence = {name: REPORTS[name](reports) for name in _EVIDENCE_REPORTS}
        updates_df = freshness.updates_in_fact(fact_df, now)
        evidence["diagnosis"] = freshness.staleness_diagnosis(
            updates_df, job_runs_df, CheckTimes.once(now)
        )
        write_tasks = (
            partial(warehouse.write_report, f"incident_{name}", df)
            for name, df in evidence.items()
        )
        stored_reports = dict(
            zip(evidence, run_in_parallel(warehouse.spark, *write_tasks), strict=True)
        )

    def count_columns(status: str) -> Column:
        return count_if(col("status") == status).alias(f"{status}_columns")

    metrics_by_incident = {
        "incremental_load": [
            stored_reports["late_arrivals"].select("late_arriving_rows"),
            _count_rows(_find_duplicate_ids(raw.transactions), "duplicate_ids"),
            stored_reports["completeness"].select("missing_rows"),
            _count_rows(stored_reports["rows_beyond_lookback"], "rows_beyond_lookback"),
        ],
        "join_duplication": [
            stored_reports["join_fanout"].select("net_delta"),
            integrity.ambiguous_pair_count(raw),
            _count_rows(stored_reports["unknown_branch_rows"], "unknown_branch_rows"),
            stored_reports["unknown_members"].select(
                "resolved_to_unknown_customer", "resolved_to_unknown_branch"
            ),
            _count_rows(_find_duplicate_ids(fact_df), "duplicate_fact_keys"),
        ],
        "schema_evolution": [
            stored_reports["schema_drift"].agg(
                count_columns("unexpected"), count_columns("missing")
            )
        ],
        "data_freshness": [
            stored_reports["diagnosis"].select(
                "mart_lag_hours", "run_lag_hours", "diagnosis"
            ),
            stored_reports["completeness"].select("raw_recent_tx", "mart_recent_tx"),
        ],
    }
    finding_dfs = (
        _to_findings(incident, df)
        for incident, dfs in metrics_by_incident.items()
        for df in dfs
    )
    return warehouse.write_report(
        "incident_findings", reduce(DataFrame.union, finding_dfs)
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return df.groupBy(TRANSACTIONS.key).count().filter("count > 1")


def _count_rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(count("*").alias(alias))


def _to_findings(incident: str, metrics_df: DataFrame) -> DataFrame:
    if "diagnosis" not in metrics_df.columns:
        metrics_df = metrics_df.withColumn("diagnosis", lit(None).cast("string"))
    findings_df = metrics_df.unpivot("diagnosis", None, "finding", "value")
    return findings_df.select(
        lit(incident).alias("incident"), "finding", "value", "diagnosis"
    )
