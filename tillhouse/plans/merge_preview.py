"""Simulate the state of the marts after a full load and one incremental merge, without writing either."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.operators.dedup import aggregate_by_key
from tillhouse.operators.merge import get_lookback_start
from tillhouse.operators.profiling import summarize_each
from tillhouse.plans.lateness import parse_arrivals
from tillhouse.plans.reconciliation import explain_gaps
from tillhouse.plans.transactions import (
    KEY,
    LAST_VALIDATED_COLUMN,
    is_rejected,
    transaction_versions,
    with_typed_columns,
)
from tillhouse.sources.scratch import materialize


def simulate_two_runs(
    raw_df: DataFrame, full_load_at: datetime, through: str | None = None
) -> DataFrame:
    """Simulate a full load at ``full_load_at`` and an incremental merge of all later rows, in a single shuffle.

    Returns each transaction's ``raw_rows`` count and three version structs, each null if absent from the mart: ``first``
    after the full load, ``merged`` after the merge, and ``rebuilt`` after a full refresh.
    """
    lookback_start = get_lookback_start(
        parse_arrivals(raw_df).filter(col("ingestion_ts") < full_load_at)
    )
    versions_df = aggregate_by_key(
        transaction_versions(raw_df, through),
        [KEY],
        F.count("*").alias("raw_rows"),
        F.max(when(col("version.ingestion_ts") < full_load_at, col("version"))).alias(
            "first"
        ),
        F.max("version").alias("rebuilt"),
    )
    is_in_lookback = _is_within_lookback(col("rebuilt.updated_ts"), lookback_start)
    return versions_df.withColumn(
        "merged", when(is_in_lookback, col("rebuilt")).otherwise(col("first"))
    )


def completeness_after_each_run(
    raw_df: DataFrame, full_load_at: datetime, recent_since: datetime
) -> DataFrame:
    """Compare total and recent transaction counts between the mart and raw, after the full load and after the merge."""

    def count_recent(version: str) -> Column:
        return count_if(col(f"{version}.updated_ts") >= recent_since)

    metrics_by_run = {
        run_number: {
            "raw_unique_tx": F.count("*"),
            "mart_tx": F.count(version),
            "missing_rows": F.count("*") - F.count(version),
            "raw_recent_tx": count_recent("rebuilt"),
            "mart_recent_tx": count_recent(version),
        }
        for run_number, version in enumerate(("first", "merged"), start=1)
    }
    return summarize_each(
        simulate_two_runs(raw_df, full_load_at), "after_run", metrics_by_run
    )


def find_missed_updates(raw_df: DataFrame, full_load_at: datetime) -> DataFrame:
    """Return the transactions that are missing or stale after both runs, with the cause."""
    # Only rows ingested after the full load can be missed, so drop the payload of earlier rows before the shuffle.
    is_in_full_load = col("ingestion_ts") < full_load_at
    timestamps_df = raw_df.filter(is_in_full_load).select(
        KEY, "updated_at", "ingestion_ts"
    )
    pruned_df = raw_df.filter(~is_in_full_load).unionByName(
        timestamps_df, allowMissingColumns=True
    )
    simulated_df = simulate_two_runs(pruned_df, full_load_at, through="source_file")
    mismatched_df = simulated_df.filter(
        ~col("merged.ingestion_ts").eqNullSafe(col("rebuilt.ingestion_ts"))
    )
    return explain_gaps(mismatched_df, stored=col("merged"), current=col("rebuilt"))


def layer_counts_after_merge(
    raw_df: DataFrame, full_load_at: datetime, today: date
) -> DataFrame:
    """Count the rows in each layer after both runs. The fact and quarantine tables have separate watermarks."""
    simulated_df = simulate_two_runs(
        raw_df, full_load_at, through=LAST_VALIDATED_COLUMN
    )
    for version in ("first", "merged", "rebuilt"):
        is_invalid = col(version).isNotNull() & is_rejected(today)
        simulated_df = with_typed_columns(simulated_df, version).select(
            *simulated_df.columns, is_invalid.alias(f"{version}_fails")
        )
    # Keep update times only for rejected rows, for the quarantine watermark. All other rows aggregate into a few groups.
    status_counts_df = materialize(
        simulated_df.groupBy(
            "first_fails",
            "merged_fails",
            "rebuilt_fails",
            col("merged").isNotNull().alias("in_fact"),
            when(col("first_fails"), col("first.updated_ts")).alias("first_updated_at"),
            when(col("rebuilt_fails"), col("rebuilt.updated_ts")).alias(
                "rebuilt_updated_at"
            ),
        ).agg(F.count("*").alias("transactions"), F.sum("raw_rows").alias("raw_rows"))
    )
    is_in_lookback = _is_within_lookback(
        col("rebuilt_updated_at"),
        get_lookback_start(status_counts_df, column="first_updated_at"),
    )
    transaction_count = col("transactions")
    counts_by_layer = {
        "raw": col("raw_rows"),
        "staging": transaction_count,
        "fact": when(col("in_fact"), transaction_count),
        "fact_quarantined": when(col("merged_fails"), transaction_count),
        "quarantine": when(
            col("first_fails") | (col("rebuilt_fails") & is_in_lookback),
            transaction_count,
        ),
    }
    return summarize_each(
        status_counts_df,
        "layer",
        {
            layer: {"row_count": F.sum(count)}
            for layer, count in counts_by_layer.items()
        },
    ).fillna(0)


def _is_within_lookback(updated_at: Column, lookback_start: datetime | None) -> Column:
    return lit(True) if lookback_start is None else updated_at >= lookback_start
