"""Staging models, customer history and point-in-time lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.customers import update_customer_history
from tillhouse.operators.history import (
    apply_snapshots,
    build_history,
    count_column_changes,
)
from tillhouse.plans.branches import staged_branches
from tillhouse.plans.customers import (
    TRACKED_COLUMNS,
    build_load_snapshots,
    build_extract_snapshots,
    staged_customers,
)
from tillhouse.plans.identity import resolve_customer_identities
from tillhouse.plans.lookups import (
    join_customer_record_asof,
    join_customer_version_asof,
)
from tillhouse.plans.transactions import staged_transactions
from tillhouse.queries.defaults import TODAY
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse


def stage_transactions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the latest version of each transaction with typed columns, IDR amounts and data quality flags."""
    inputs = Inputs(spark, data_dir)
    return staged_transactions(
        inputs.read("raw_transactions"), inputs.read("exchange_rates"), today
    )


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one typed record per customer, resolving conflicts deterministically."""
    return staged_customers(Inputs(spark, data_dir).read("raw_customers"))


def stage_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all branch records with typed columns, flagging those whose name does not contain their city."""
    return staged_branches(Inputs(spark, data_dir).read("raw_branches"))


def snapshot_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored SCD Type 2 customer history with one snapshot per load, and return it."""
    warehouse = Warehouse(spark, output_dir)
    update_customer_history(
        warehouse.table("snap_customers"), Inputs(spark, data_dir).read("raw_customers")
    )
    return warehouse.read("snap_customers")


def snapshot_with_hard_deletes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply full customer extracts to the history, closing versions on hard delete and opening new ones on reinsert."""
    history = Warehouse(spark, output_dir).table_in(
        "snapshots", "snap_customer_extracts"
    )
    apply_snapshots(
        history,
        build_extract_snapshots(Inputs(spark, data_dir).read("customer_extracts")),
    )
    return history.read()


def summarize_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer versions triggered by each tracked column, to help decide which are worth tracking."""
    history = build_history(
        build_load_snapshots(Inputs(spark, data_dir).read("raw_customers"))
    )
    return count_column_changes(history, "customer_id", TRACKED_COLUMNS)


def asof_customer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the most recently loaded customer record as of the transaction time."""
    return join_customer_record_asof(
        Inputs(spark, data_dir).read_raw(),
        ["customer_segment", "income_band", "kyc_status"],
    )


def lookup_history_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its point-in-time customer version, labeling unmatched rows as deleted or unknown."""
    inputs = Inputs(spark, data_dir)
    history = build_history(build_extract_snapshots(inputs.read("customer_extracts")))
    return join_customer_version_asof(
        inputs.read("raw_transactions"), history, ["kyc_status"]
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components linked by shared email addresses or phone numbers."""
    return resolve_customer_identities(Inputs(spark, data_dir).read("raw_customers"))
