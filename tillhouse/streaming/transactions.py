"""Streaming queries over raw transactions, which may be late, duplicated or out of order.

Projections and filters are applied to the stream itself because Spark cannot push them down from ``foreachBatch``
into the file scan.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import parse_timestamp
from tillhouse.operators.asof import measure_bytes
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.merge import insert_if_absent, refresh_rollup, upsert
from tillhouse.plans.monitors import hourly_reject_rate
from tillhouse.plans.revenue import daily_currency_totals
from tillhouse.plans.transactions import (
    KEY,
    convert_to_idr,
    is_rejected,
    prepare_for_storage,
    get_latest_rejections,
    get_latest_versions,
    transaction_versions,
    with_typed_columns,
    get_versions_rejected_on_arrival,
)
from tillhouse.session import clone_session
from tillhouse.sources.table import Table
from tillhouse.streaming.sink import start_foreach_batch

# A few partitions suffice: the state holds one row per hour, and each task pre-aggregates its rows before the shuffle.
_HOURLY_STATE_PARTITIONS = 4


def merge_versions(table: Table, versions_df: DataFrame, scratch_dir: str) -> None:
    """Upsert typed rows that still include their version. A lower version never overwrites a higher one.

    Every batch rewrites day partitions, so files superseded by this stream are reclaimed once readers have finished.
    """
    prepared_df, version_rank = prepare_for_storage(versions_df)
    upsert(
        table, prepared_df, KEY, only_if_greater=version_rank, work_folder=scratch_dir
    )
    table.reclaim()


def start_fact_upserts(
    raw_stream: DataFrame,
    rates: DataFrame,
    today: date | Column,
    fact_table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each transaction's latest version into ``fact_table``, converted to IDR and with a quarantine flag."""
    rate_bytes = measure_bytes(rates)

    def upsert_batch(versions_df: DataFrame, scratch_dir: str) -> None:
        flagged_df = with_typed_columns(get_latest_versions(versions_df)).withColumn(
            "is_quarantined", is_rejected(today)
        )
        merge_versions(
            fact_table,
            convert_to_idr(flagged_df, rates, rate_bytes=rate_bytes),
            scratch_dir,
        )

    return start_foreach_batch(
        transaction_versions(raw_stream, through="currency"),
        upsert_batch,
        checkpoint_dir,
        trigger_interval,
    )


def start_quarantine_upserts(
    raw_stream: DataFrame,
    quarantine_table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each transaction's latest rejected version into ``quarantine_table``, validating as of ingestion date."""

    def upsert_batch(rejected_df: DataFrame, scratch_dir: str) -> None:
        merge_versions(
            quarantine_table, get_latest_rejections(rejected_df), scratch_dir
        )

    return start_foreach_batch(
        get_versions_rejected_on_arrival(raw_stream),
        upsert_batch,
        checkpoint_dir,
        trigger_interval,
    )


def start_version_deduplication(
    raw_stream: DataFrame,
    versions_table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append rows to ``versions_table``, deduplicating across batches by transaction key and update time."""
    dedup_keys = [KEY, "updated_at"]

    def insert_new_versions(batch_df: DataFrame, scratch_dir: str) -> None:
        insert_if_absent(
            versions_table,
            keep_latest(batch_df, dedup_keys, ["source_file"]),
            dedup_keys,
            scratch_dir,
        )

    updated_at = parse_timestamp(col("updated_at")).alias("updated_at")
    return start_foreach_batch(
        raw_stream.select(KEY, updated_at, "amount", "source_file"),
        insert_new_versions,
        checkpoint_dir,
        trigger_interval,
    )


def start_daily_totals(
    raw_stream: DataFrame,
    current_table: Table,
    totals_table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``totals_table`` by day and currency as later versions change a transaction's amount, status or date.

    ``current_table`` holds each transaction's latest version, partitioned by transaction date. Totals are recomputed
    for the partitions a batch rewrites, which removes superseded amounts without tracking retractions.
    """

    def upsert_and_refresh_totals(versions_df: DataFrame, scratch_dir: str) -> None:
        merge_versions(
            current_table,
            with_typed_columns(get_latest_versions(versions_df)),
            scratch_dir,
        )
        refresh_rollup(current_table, totals_table, daily_currency_totals)
        totals_table.reclaim()

    return start_foreach_batch(
        transaction_versions(raw_stream, through="currency"),
        upsert_and_refresh_totals,
        checkpoint_dir,
        trigger_interval,
    )


def start_hourly_reject_rate(
    read_raw_stream: Callable[[SparkSession], DataFrame],
    hourly_table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain row counts and reject rates in ``hourly_table``, grouped by hour of update time.

    No watermark is used: one future-dated row would advance it and cause subsequent valid rows to be dropped as late.
    The number of state partitions comes from the session config, so ``read_raw_stream`` receives a dedicated session.
    """

    def upsert_batch(updated_hours_df: DataFrame, scratch_dir: str) -> None:
        upsert(hourly_table, updated_hours_df, "hour_start", work_folder=scratch_dir)
        hourly_table.reclaim()

    raw_stream = read_raw_stream(
        clone_session(
            hourly_table.spark,
            {"spark.sql.shuffle.partitions": _HOURLY_STATE_PARTITIONS},
        )
    )
    return start_foreach_batch(
        hourly_reject_rate(raw_stream),
        upsert_batch,
        checkpoint_dir,
        trigger_interval,
        output_mode="update",
    )
