"""Reconcile raw data with downstream tables, and audit the changes that jobs make to stored tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.functions.times import format_date_label
from tillhouse.operators.dedup import aggregate_by_key
from tillhouse.operators.sieve import split_by_keys
from tillhouse.plans.star import with_version_keys
from tillhouse.plans.transactions import (
    KEY,
    LAST_VALIDATED_COLUMN,
    get_current_transactions,
    ingestion_day,
    is_rejected,
    get_latest_versions,
    transaction_versions,
    with_typed_columns,
)


def mart_completeness(
    raw: DataFrame,
    mart: DataFrame,
    recent_since: datetime,
    current: DataFrame | None = None,
) -> DataFrame:
    """Return one row comparing total and recently updated transaction counts between raw and a stored mart.

    Recent rows missing from the mart point to a problem between raw and the mart. If raw has no recent rows either,
    the problem is at the source. Pass ``current`` to reuse raw's current transactions if already computed.
    """
    is_recent = (col("updated_at") >= recent_since).alias("is_recent")
    raw_flags = (current or get_current_transactions(raw)).select(
        lit(True).alias("is_raw"), is_recent
    )
    is_raw = col("is_raw")
    return raw_flags.union(mart.select(lit(False), is_recent)).agg(
        count_if(is_raw).alias("raw_unique_tx"),
        count_if(~is_raw).alias("mart_tx"),
        (count_if(is_raw) - count_if(~is_raw)).alias("missing_rows"),
        count_if(is_raw & col("is_recent")).alias("raw_recent_tx"),
        count_if(~is_raw & col("is_recent")).alias("mart_recent_tx"),
    )


def find_mart_gaps(raw: DataFrame, mart: DataFrame) -> DataFrame:
    """Return raw transactions that are missing from a stored mart or differ in update time, with the cause."""
    mart_versions = mart.select(
        KEY, struct(col("updated_at").alias("updated_ts")).alias("stored")
    )
    joined = get_latest_versions(transaction_versions(raw, through="source_file")).join(
        mart_versions, KEY, "left"
    )
    stored = col("stored")
    current = col("version")
    is_missing_or_stale = stored.isNull() | ~stored["updated_ts"].eqNullSafe(
        current["updated_ts"]
    )
    return explain_gaps(joined.filter(is_missing_or_stale), stored, current)


def explain_gaps(transactions: DataFrame, stored: Column, current: Column) -> DataFrame:
    """Classify why each transaction's ``stored`` version (null if missing) differs from its ``current`` version."""
    return transactions.select(
        KEY,
        when(stored.isNull(), "missing").otherwise("stale").alias("problem"),
        when(current["updated_ts"].isNull(), "no_update_time")
        .otherwise("before_lookback")
        .alias("cause"),
        stored["updated_ts"].alias("stored_updated_at"),
        current["updated_ts"].alias("rebuilt_updated_at"),
        current["source_file"].alias("source_file"),
    )


def find_quarantine_mismatches(fact: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return transactions whose reject reasons differ between the fact and quarantine tables.

    The tables have independent watermarks. ``not_mirrored`` marks a flagged fact row missing from the quarantine, so
    triage will miss it. ``not_flagged`` marks a quarantine entry whose fact row is missing or has since been corrected.
    """
    flagged = fact.filter("is_quarantined").select(
        KEY, col("dq_reason").alias("fact_reason")
    )
    quarantined = quarantine.select(KEY, col("dq_reason").alias("quarantine_reason"))
    fact_reason = col("fact_reason")
    quarantine_reason = col("quarantine_reason")
    problem = when(quarantine_reason.isNull(), "not_mirrored").when(
        fact_reason.isNull(), "not_flagged"
    )
    mismatches = flagged.join(quarantined, KEY, "full").filter(
        ~fact_reason.eqNullSafe(quarantine_reason)
    )
    return mismatches.select(
        KEY,
        problem.otherwise("other_reason").alias("problem"),
        fact_reason,
        quarantine_reason,
    )


def summarize_loaded_files(raw: DataFrame) -> DataFrame:
    """Count raw rows, distinct ids and null amounts per source file to help detect duplicate or partial loads."""
    return raw.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_distinct(KEY).alias("distinct_ids"),
        count_if(col("amount").isNull()).alias("null_amounts"),
    )


def source_file_ledger(raw: DataFrame, today: date) -> DataFrame:
    """Break down each source file's raw row count into current clean, current quarantined and superseded rows."""
    current = get_current_transactions(raw, through="source_file")
    combined = current.select(
        "source_file", is_rejected(today).alias("rejected")
    ).unionByName(raw.select("source_file"), allowMissingColumns=True)
    counts = combined.groupBy("source_file").agg(
        count_if(col("rejected").isNull()).alias("raw_rows"),
        count_if(~col("rejected")).alias("clean_rows"),
        count_if("rejected").alias("quarantined_rows"),
    )
    return counts.withColumn(
        "superseded_rows", col("raw_rows") - col("clean_rows") - col("quarantined_rows")
    )


def stale_quarantine_entries(raw: DataFrame, today: date) -> DataFrame:
    """Return transactions that were rejected at ingestion but whose current version is valid as of ``today``.

    The cause is ``date_passed`` if the current version itself was rejected, since only elapsed time can have made it
    valid. Otherwise it is ``corrected``.
    """
    versions = with_typed_columns(
        transaction_versions(raw, through=LAST_VALIDATED_COLUMN)
    )
    rejection = when(is_rejected(ingestion_day()), struct("updated_at", "ingestion_ts"))
    quarantined = aggregate_by_key(
        versions.select(KEY, "version", rejection.alias("entry")),
        [KEY],
        F.max("version").alias("version"),
        F.max("entry").alias("entry"),
    ).filter(col("entry").isNotNull())
    return (
        with_typed_columns(quarantined)
        .filter(~is_rejected(today))
        .select(
            KEY,
            to_date("entry.ingestion_ts").alias("rejected_day"),
            when(is_rejected(ingestion_day()), "date_passed")
            .otherwise("corrected")
            .alias("cause"),
            col("updated_at").alias("current_updated_at"),
            col("amount").alias("current_amount"),
        )
    )


def partition_totals(transactions: DataFrame, day: Column) -> DataFrame:
    """Return the row count, distinct customer and branch counts, and total IDR amount per ``day`` partition."""
    totals = transactions.groupBy(day.alias("day_key")).agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("branch_id").alias("branches"),
        F.sum("amount_idr").alias("total_idr"),
    )
    return totals.withColumn("day_key", format_date_label(col("day_key")))


def merge_effect_by_day(
    before: DataFrame, merge_log: DataFrame, after: DataFrame, day: Column
) -> DataFrame:
    """Return row counts per ``day`` partition before and after a merge, with change counts from the merge log."""
    is_update = col("action") == "updated"
    same_partition = col("old_day").eqNullSafe(col("new_day"))
    change_type = (
        when(is_update & same_partition, "replaced")
        .when(is_update, "moved_in")
        .otherwise(col("action"))
    )
    events = (
        before.select(day.alias("day_key"), lit("rows_before").alias("event"))
        .union(merge_log.select("new_day", change_type))
        .union(
            merge_log.filter(is_update & ~same_partition).select(
                "old_day", lit("moved_out")
            )
        )
        .union(after.select(day, lit("rows_after")))
    )
    change_types = ["inserted", "replaced", "moved_in", "moved_out"]
    counts = events.groupBy("day_key").agg(
        *(
            count_if(col("event") == name).alias(name)
            for name in ["rows_before", *change_types, "rows_after"]
        ),
        bool_or(col("event").isin(change_types)).alias("is_touched"),
    )
    return counts.withColumn("day_key", format_date_label(col("day_key")))


def retention_effect_by_day(
    before: DataFrame, expired: Collection[date], after: DataFrame, day: Column
) -> DataFrame:
    """Return row counts per ``day`` partition before and after a retention run, flagging expired partitions."""
    combined = before.select(day, lit(False).alias("is_after")).union(
        after.select(day, lit(True))
    )
    return combined.groupBy(day).agg(
        count_if(~col("is_after")).alias("rows_before"),
        day.isin(sorted(expired)).alias("is_expired"),
        count_if("is_after").alias("rows_after"),
    )


def find_rekeyed_sales(
    fact_before: DataFrame,
    history_before: DataFrame,
    fact_after: DataFrame,
    history_after: DataFrame,
    changed_ids: DataFrame | None = None,
) -> DataFrame:
    """Return transactions whose customer surrogate key changed, with each version's start time and KYC status.

    If available, pass the ids of all changed rows as ``changed_ids`` to avoid shuffling unchanged rows.
    """
    if changed_ids is not None:
        fact_before, fact_after = (
            split_by_keys(fact, changed_ids, KEY)[0]
            for fact in (fact_before, fact_after)
        )

    def select_versions(history: DataFrame, prefix: str) -> DataFrame:
        names = (
            f"{prefix}_{name}"
            for name in ("sk", "customer", "version_from", "kyc_status")
        )
        return (
            with_version_keys(history)
            .select("customer_sk", "customer_id", "valid_from", "kyc_status")
            .toDF(*names)
        )

    return (
        fact_after.select(KEY, "transaction_ts", col("customer_sk").alias("new_sk"))
        .join(fact_before.select(KEY, col("customer_sk").alias("old_sk")), KEY)
        .filter("old_sk != new_sk")
        .join(select_versions(history_before, "old"), "old_sk", "left")
        .join(select_versions(history_after, "new"), "new_sk", "left")
        .select(
            KEY,
            coalesce("new_customer", "old_customer").alias("customer_id"),
            "transaction_ts",
            *(
                f"{prefix}_{name}"
                for name in ("version_from", "kyc_status")
                for prefix in ("old", "new")
            ),
            col("new_sk").alias("customer_sk"),
        )
    )
