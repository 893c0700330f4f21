"""Streaming jobs that process all available files and then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, TRANSACTIONS
from tillhouse.plans.customers import TRACKED_COLUMNS
from tillhouse.plans.transactions import KEY
from tillhouse.queries.defaults import TODAY
from tillhouse.queries.workspace import unpack_landing_files
from tillhouse.sources.inputs import STREAM_BATCH_BYTES, Inputs
from tillhouse.sources.warehouse import (
    BY_CLOSING_MONTH,
    BY_REJECTION_DAY,
    BY_TRANSACTION_DAY,
    BY_UPDATE_DAY,
    Warehouse,
)
from tillhouse.streaming import transactions
from tillhouse.streaming.customers import start_customer_history
from tillhouse.streaming.landing import start_landing_to_fact


def stream_landing_to_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each transaction landing file once into raw and fact tables, and return the fact with quarantine flags."""
    warehouse = Warehouse(spark, output_dir)
    fact = warehouse.mart("landed_transactions", BY_TRANSACTION_DAY)
    landing_folder = unpack_landing_files(
        Inputs(spark, data_dir), warehouse, [TRANSACTIONS]
    )
    start_landing_to_fact(warehouse, landing_folder, fact).awaitTermination()
    columns = (
        "customer_id",
        "branch_id",
        "transaction_ts",
        "updated_at",
        "amount",
        "channel",
    )
    return fact.read().select(KEY, *columns, "is_quarantined", "source_file")


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Upsert transactions into a fact table with IDR amounts and quarantine flags, handling late, out-of-order data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fact = warehouse.mart("live_transactions", BY_TRANSACTION_DAY)
    raw_df = inputs.stream("raw_transactions", batch_bytes)
    rates_df = inputs.read("exchange_rates")
    transactions.start_fact_upserts(
        raw_df, rates_df, today, fact, warehouse.progress_folder(fact.name)
    ).awaitTermination()
    columns = (
        "transaction_ts",
        "updated_at",
        "amount",
        "currency",
        "amount_idr",
        "transaction_status",
    )
    return fact.read().select(KEY, *columns, "is_quarantined", "ingestion_ts")


def stream_quarantine_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming raw transactions and upsert the latest rejected version of each into quarantine."""
    warehouse = Warehouse(spark, output_dir)
    quarantine = warehouse.table_in("quarantine", "live_rejections", BY_REJECTION_DAY)
    raw_df = Inputs(spark, data_dir).stream("raw_transactions")
    transactions.start_quarantine_upserts(
        raw_df, quarantine, warehouse.progress_folder(quarantine.name)
    ).awaitTermination()
    return quarantine.read().select(
        KEY,
        "customer_id",
        "branch_id",
        "amount",
        "updated_at",
        "dq_reason",
        "rejected_at",
    )


def stream_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 customer history from incoming loads and return its tracked columns."""
    warehouse = Warehouse(spark, output_dir)
    records = warehouse.table_in("staging", "customer_records")
    history = warehouse.table_in("snapshots", "live_customers", BY_CLOSING_MONTH)
    raw_df = Inputs(spark, data_dir).stream("raw_customers")
    start_customer_history(
        raw_df, records, history, warehouse.progress_folder(history.name)
    ).awaitTermination()
    return history.read().select(
        CUSTOMERS.key, "valid_from", "valid_to", *TRACKED_COLUMNS
    )


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate transaction versions, regardless of how often or how late the source resends them."""
    warehouse = Warehouse(spark, output_dir)
    versions = warehouse.table_in("staging", "transaction_versions", BY_UPDATE_DAY)
    raw_df = Inputs(spark, data_dir).stream("raw_transactions")
    transactions.start_version_deduplication(
        raw_df, versions, warehouse.progress_folder(versions.name)
    ).awaitTermination()
    return versions.read().select(KEY, "updated_at", "amount", "source_file")


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals per currency, accounting for updates to a sale's amount, status or date."""
    warehouse = Warehouse(spark, output_dir)
    current_sales = warehouse.table_in("staging", "live_sales", BY_TRANSACTION_DAY)
    totals = warehouse.mart("daily_revenue")
    raw_df = Inputs(spark, data_dir).stream("raw_transactions")
    transactions.start_daily_totals(
        raw_df, current_sales, totals, warehouse.progress_folder(totals.name)
    ).awaitTermination()
    return totals.read()


def stream_hourly_reject_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain row counts and reject rates per hour of update time, flagging hours above the alert threshold."""
    warehouse = Warehouse(spark, output_dir)
    report = warehouse.report("hourly_reject_rate")

    def read_raw_stream(session: SparkSession) -> DataFrame:
        return Inputs(session, data_dir).stream("raw_transactions")

    transactions.start_hourly_reject_rate(
        read_raw_stream, report, warehouse.progress_folder(report.name)
    ).awaitTermination()
    return report.read()
