"""Incident diagnostics: late-arriving data, duplicates, and joins that fan out or drop rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merge import LOOKBACK
from tillhouse.plans import integrity, lateness
from tillhouse.plans.transactions import get_current_transactions
from tillhouse.sources.inputs import Inputs


def _read_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_transactions(
        Inputs(spark, data_dir).read("raw_transactions"), through="transaction_date"
    )


def measure_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions updated more than a day after they occurred, and summarize their lag."""
    return lateness.late_arrivals(_read_transaction_dates(spark, data_dir))


def list_rows_beyond_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the transactions whose update lag exceeds the lookback window."""
    return lateness.rows_beyond_lookback(
        _read_transaction_dates(spark, data_dir), lookback
    )


def top_duplicate_transactions(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the most duplicated transaction IDs in the raw table, with the number of distinct update times for each."""
    return integrity.most_repeated_transactions(
        Inputs(spark, data_dir).read("raw_transactions"), limit
    )


def measure_inner_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a naive inner join of the raw tables would add and drop."""
    return integrity.inner_join_fanout(Inputs(spark, data_dir).read_raw())


def top_ambiguous_customer_attributes(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return transactions that join to multiple customer records with conflicting attributes."""
    return integrity.ambiguous_attributes(Inputs(spark, data_dir).read_raw(), limit)


def list_rows_with_unknown_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions whose branch is missing from the master data. An inner join would silently drop them."""
    raw = Inputs(spark, data_dir).read_raw()
    rows = raw.transactions.select(
        "transaction_id", "customer_id", "branch_id", "amount", "transaction_date"
    )
    return integrity.rows_not_in(rows, raw.branches, "branch_id")


def verify_unknown_member_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that deduplicated master data and unknown members keep one row per transaction, and count unmatched rows."""
    raw = Inputs(spark, data_dir).read_raw()
    return integrity.unknown_member_check(
        get_current_transactions(raw.transactions, through="branch_id"), raw
    )
