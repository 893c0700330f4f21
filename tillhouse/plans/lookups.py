"""Point-in-time lookups of customer attributes for each transaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.entities import CUSTOMERS, TRANSACTIONS, RawTables
from tillhouse.operators.asof import asof_join
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.dimensions import (
    BEGINNING_OF_TIME,
    backdate_first_version,
    mark_first_version,
)
from tillhouse.plans.transactions import get_current_transactions
from tillhouse.sources.scratch import materialize


def join_customer_record_asof(
    raw_tables: RawTables, columns: Sequence[str]
) -> DataFrame:
    """Join each current transaction to ``columns`` of the latest customer record loaded as of the transaction time."""
    deduplicated_df = keep_latest(
        raw_tables.customers, [CUSTOMERS.key, "ingestion_ts"], order_by=[]
    )
    customers_df = materialize(
        deduplicated_df.select(
            CUSTOMERS.key, col("ingestion_ts").alias("record_loaded_at"), *columns
        )
    )
    sales_df = _get_current_sales(raw_tables.transactions)
    return asof_join(
        sales_df,
        customers_df,
        CUSTOMERS.key,
        "transaction_ts",
        "record_loaded_at",
        key_sample=raw_tables.transactions,
    )


def join_customer_version_asof(
    raw_transactions_df: DataFrame, history_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each current transaction to ``valid_from`` and ``columns`` of the customer version valid at that time.

    ``outcome`` is matched if a version was valid, deleted if the customer has history but no valid version, else unknown.
    """
    backdated_df = backdate_first_version(mark_first_version(history_df, CUSTOMERS.key))
    versions_df = materialize(
        backdated_df.select(CUSTOMERS.key, "valid_from", "valid_to", *columns)
    )
    # Clamp the lookup time to the start of the backdated version, so even older transactions identify a known customer.
    transaction_ts = col("transaction_ts")
    lookup_ts = when(transaction_ts < BEGINNING_OF_TIME, BEGINNING_OF_TIME).otherwise(
        transaction_ts
    )
    sales_df = _get_current_sales(raw_transactions_df).withColumn("at", lookup_ts)
    joined_df = asof_join(
        sales_df,
        versions_df,
        CUSTOMERS.key,
        "at",
        "valid_from",
        key_sample=raw_transactions_df,
    )

    is_effective = (transaction_ts >= col("valid_from")) & (
        col("valid_to").isNull() | (transaction_ts < col("valid_to"))
    )
    outcome = (
        when(is_effective, "matched")
        .when(col("valid_from").isNotNull(), "deleted")
        .otherwise("unknown")
    )
    matched_columns = (
        when(is_effective, col(name)).alias(name) for name in ("valid_from", *columns)
    )
    return joined_df.select(
        TRANSACTIONS.key, CUSTOMERS.key, outcome.alias("outcome"), *matched_columns
    )


def _get_current_sales(raw_transactions_df: DataFrame) -> DataFrame:
    current_df = get_current_transactions(
        raw_transactions_df, through="transaction_date"
    )
    return current_df.select(TRANSACTIONS.key, CUSTOMERS.key, "transaction_ts")
