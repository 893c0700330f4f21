"""Key integrity checks: duplicate keys, orphaned foreign keys and their effect on joins.

These reports measure joins without producing the full join output. Transactions are aggregated per customer before
joining the customer master, so even a heavily skewed customer key contributes only one row to the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    greatest,
    lit,
    when,
)

from tillhouse.entities import (
    BRANCHES,
    CUSTOMERS,
    MASTER_ENTITIES,
    TRANSACTIONS,
    Entity,
    RawTables,
)
from tillhouse.functions.keys import UNKNOWN_ID
from tillhouse.operators.dedup import aggregate_by_key
from tillhouse.operators.profiling import (
    top_duplicate_keys,
    summarize,
    summarize_each,
    total,
)
from tillhouse.operators.sieve import split_by_keys
from tillhouse.sources.scratch import materialize


def key_usage(transactions_df: DataFrame, raw_tables: RawTables) -> DataFrame:
    """Return the transaction count and master membership of each key value on either side of a foreign key, including null."""
    foreign_keys_df = transactions_df.unpivot(
        "ingestion_ts",
        [entity.key for entity in MASTER_ENTITIES],
        "column_name",
        "key_value",
    )
    master_keys_df = reduce(
        DataFrame.union,
        (
            raw_tables.of(e).select(lit(e.key), e.key, lit(True))
            for e in MASTER_ENTITIES
        ),
    )
    sentinel = create_map(
        *(lit(value) for e in MASTER_ENTITIES for value in (e.key, e.broken_marker))
    )[col("column_name")]
    return (
        foreign_keys_df.withColumn("is_member", lit(False))
        .unionByName(
            master_keys_df.toDF("column_name", "key_value", "is_member"),
            allowMissingColumns=True,
        )
        .groupBy("column_name", "key_value")
        .agg(
            count_if(~col("is_member")).alias("transactions"),
            col("key_value").eqNullSafe(sentinel).alias("is_marker"),
            F.min("ingestion_ts").alias("first_ingested_at"),
            (bool_or("is_member") & col("key_value").isNotNull()).alias("in_master"),
        )
    )


def orphan_keys(transactions_df: DataFrame, raw_tables: RawTables) -> DataFrame:
    """Return the customer and branch ids missing from their master tables, with the transaction count for each."""
    return (
        key_usage(transactions_df, raw_tables)
        .filter("key_value IS NOT NULL AND NOT in_master")
        .drop("in_master")
    )


def count_invalid_foreign_keys(raw_tables: RawTables) -> DataFrame:
    """Count the raw transactions with a sentinel, null or unmatched value in each foreign key column."""

    def build_metrics(column_filter: Column) -> dict[str, Column]:
        row_count = when(column_filter, col("transactions"))
        return {
            "marker_rows": total(when(col("is_marker"), row_count)),
            "marker_in_master": count_if(
                column_filter & col("is_marker") & col("in_master")
            )
            > 0,
            "null_rows": total(when(col("key_value").isNull(), row_count)),
            "unmatched_rows": total(when(~col("in_master"), row_count)),
        }

    metrics_by_column = {
        entity.key: build_metrics(col("column_name") == entity.key)
        for entity in MASTER_ENTITIES
    }
    return summarize_each(
        key_usage(raw_tables.transactions, raw_tables), "column_name", metrics_by_column
    )


def rows_not_in(df: DataFrame, master_df: DataFrame, key: str) -> DataFrame:
    """Filter with SQL ``key NOT IN (master)`` semantics, using a plain anti-join that does not require a broadcast.

    Returns all rows if the master is empty and none if it has a null key. Otherwise, rows with a null key are excluded.
    """
    master_row_count, non_null_key_count = master_df.agg(count("*"), count(key)).first()
    if not master_row_count:
        return df
    is_comparable = col(key).isNotNull() & lit(non_null_key_count == master_row_count)
    return (
        df.filter(is_comparable)
        .join(master_df.select(key), key, "left_anti")
        .select(*df.columns)
    )


def inner_join_fanout(raw_tables: RawTables) -> DataFrame:
    """Return one row counting the rows that an inner join of the three raw tables would produce, drop and add."""

    def count_by_key(entity: Entity) -> DataFrame:
        return (
            raw_tables.of(entity).groupBy(entity.key).agg(count("*").alias(entity.name))
        )

    customer_counts_df = (
        raw_tables.transactions.join(count_by_key(BRANCHES), BRANCHES.key, "left")
        .groupBy(CUSTOMERS.key)
        .agg(
            count("*").alias("rows"),
            count("branches").alias("with_branch"),
            F.sum("branches").alias("pairs"),
        )
        .join(count_by_key(CUSTOMERS), CUSTOMERS.key, "left")
    )
    totals = {
        "raw_transactions": F.sum("rows"),
        "after_inner_join": F.sum(col("pairs") * col("customers")),
        "matched": F.sum(when(col("customers").isNotNull(), col("with_branch"))),
    }
    input_count, joined_count, matched_count = map(col, totals)
    return (
        summarize(customer_counts_df, totals)
        .fillna(0)
        .select(
            input_count,
            joined_count,
            (joined_count - input_count).alias("net_delta"),
            (input_count - matched_count).alias("rows_dropped"),
            (joined_count - matched_count).alias("rows_added"),
        )
    )


def unknown_member_check(
    transactions_df: DataFrame, raw_tables: RawTables
) -> DataFrame:
    """Join transactions to both deduplicated masters and return one row of total, unknown and distinct raw id counts."""

    def join_master(df: DataFrame, entity: Entity) -> DataFrame:
        master_keys_df = (
            raw_tables.of(entity).select(col(entity.key).alias("member")).distinct()
        )
        joined_df = df.join(master_keys_df, col(entity.key) == col("member"), "left")
        return joined_df.withColumn(
            "is_unknown", coalesce("member", lit(UNKNOWN_ID)) == UNKNOWN_ID
        )

    customer_counts_df = (
        join_master(transactions_df, BRANCHES)
        .groupBy(CUSTOMERS.key)
        .agg(count("*").alias("rows"), count_if("is_unknown").alias("unknown_branch"))
    )
    source_id_count_df = raw_tables.transactions.agg(
        count_distinct(TRANSACTIONS.key).alias("ids")
    )
    totals = {
        "source_unique_tx": F.sum("ids"),
        "fixed_row_count": F.sum("rows"),
        "resolved_to_unknown_customer": F.sum(when(col("is_unknown"), col("rows"))),
        "resolved_to_unknown_branch": F.sum("unknown_branch"),
    }
    counts_df = join_master(customer_counts_df, CUSTOMERS).unionByName(
        source_id_count_df, allowMissingColumns=True
    )
    return summarize(counts_df, totals).fillna(0)


def most_repeated_transactions(raw_transactions_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most duplicated ids, each with its count of distinct ``updated_at`` strings."""
    top_duplicates_df = broadcast(
        top_duplicate_keys(raw_transactions_df, TRANSACTIONS.key, limit)
    )
    return (
        raw_transactions_df.join(top_duplicates_df, TRANSACTIONS.key)
        .groupBy(TRANSACTIONS.key, "row_count")
        .agg(count_distinct("updated_at").alias("distinct_updated_at"))
        .orderBy(desc("row_count"), TRANSACTIONS.key)
        .limit(limit)
    )


def ambiguous_attributes(raw_tables: RawTables, limit: int) -> DataFrame:
    """Return the top ``limit`` transactions whose customer has conflicting records, most distinct KYC statuses first.

    These can only belong to the ``limit`` customers whose minimum transaction id ranks highest, so those customers are
    selected first and only their transactions are ranked.
    """
    sort_order = [desc("distinct_kyc_statuses"), TRANSACTIONS.key, CUSTOMERS.key]
    conflicts_df = _find_conflicting_customers(raw_tables.customers)
    key_pairs_df = raw_tables.transactions.select(TRANSACTIONS.key, CUSTOMERS.key)
    min_ids_df = aggregate_by_key(
        key_pairs_df, [CUSTOMERS.key], F.min(TRANSACTIONS.key).alias(TRANSACTIONS.key)
    )
    top_customers_df = (
        conflicts_df.join(min_ids_df, CUSTOMERS.key)
        .orderBy(*sort_order)
        .limit(limit)
        .drop(TRANSACTIONS.key)
    )
    candidates_df = key_pairs_df.join(
        broadcast(top_customers_df), CUSTOMERS.key
    ).select(TRANSACTIONS.key, *conflicts_df.columns)
    return candidates_df.distinct().orderBy(*sort_order).limit(limit)


def ambiguous_pair_count(raw_tables: RawTables) -> DataFrame:
    """Return one row counting the distinct transaction-customer pairs whose customer has conflicting records."""
    conflicts_df = materialize(
        _find_conflicting_customers(raw_tables.customers).select(CUSTOMERS.key)
    )
    candidates_df, _ = split_by_keys(
        raw_tables.transactions, conflicts_df, CUSTOMERS.key
    )
    customer_counts_df = candidates_df.groupBy(CUSTOMERS.key).agg(
        count_distinct(TRANSACTIONS.key).alias("pairs")
    )
    ambiguous_df = customer_counts_df.join(conflicts_df, CUSTOMERS.key)
    return ambiguous_df.agg(total("pairs").alias("ambiguous_pairs"))


def _find_conflicting_customers(customers_df: DataFrame) -> DataFrame:
    columns_by_alias = {
        "distinct_emails": "email",
        "distinct_income_bands": "income_band",
        "distinct_kyc_statuses": "kyc_status",
    }
    distinct_counts = (
        count_distinct(column).alias(name) for name, column in columns_by_alias.items()
    )
    return (
        customers_df.groupBy(CUSTOMERS.key)
        .agg(*distinct_counts)
        .filter(greatest(*columns_by_alias) > 1)
    )
