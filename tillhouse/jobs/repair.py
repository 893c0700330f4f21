"""Maintenance jobs for data outside the daily lookback window: backfill, repair, restatement and retention."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, when

from tillhouse.entities import TRANSACTIONS
from tillhouse.functions.times import date_literal
from tillhouse.jobs.build import Build
from tillhouse.jobs.load import FileOutcome, came_from, load_landing
from tillhouse.operators.dedup import prefilter_by_key
from tillhouse.operators.merge import get_changed_rows, collect_distinct_days, upsert
from tillhouse.operators.sieve import split_by_keys
from tillhouse.plans.star import (
    build_fact_rows,
    find_stale_fact_ids,
    quarantine_rows,
    rate_dimension,
    apply_exchange_rates,
)
from tillhouse.plans.transactions import KEY, staged_transactions
from tillhouse.session import run_in_parallel
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.table import READER_GRACE_PERIOD, Table
from tillhouse.sources.warehouse import Warehouse

QUARANTINE_RETENTION = timedelta(days=365)


def backfill_table(
    warehouse: Warehouse,
    target: Table,
    transform: Callable[[DataFrame], DataFrame],
    landing_folder: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Upsert the transaction drops in the inclusive date range into ``target``, regardless of their update times.

    ``transform`` maps raw rows to the target schema, with one row per ID and its source_file. Returns the stored row
    for each ID in the newly loaded files, with its ``action``: inserted, updated (replaced by a row from those files),
    or unchanged.
    """
    outcomes = load_landing(
        warehouse, landing_folder, start_date, end_date, entities=[TRANSACTIONS]
    )
    raw_df = warehouse.raw(TRANSACTIONS).read()
    ids_df = materialize(_get_ids_in_files(raw_df, outcomes))
    merge_log_df = upsert(target, _get_current_rows(ids_df, raw_df, transform), KEY)
    action = (
        when(col("action") == "inserted", "inserted")
        .when(came_from(outcomes, "loaded"), "updated")
        .otherwise("unchanged")
    )
    newly_loaded_df = merge_log_df.select(KEY, "action").join(
        ids_df.filter("is_newly_loaded"), KEY, "left_semi"
    )
    return (
        target.read()
        .join(materialize(newly_loaded_df), KEY)
        .withColumn("action", action)
    )


def backfill_marts(
    warehouse: Warehouse,
    now: datetime,
    landing_folder: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Load the drops in the inclusive date range and merge them into the marts. Returns the fact table's merge log."""
    outcomes = load_landing(warehouse, landing_folder, start_date, end_date)
    build = Build.of(warehouse, now)
    ids_df = materialize(_get_ids_in_files(build.raw.transactions, outcomes))
    stage_fn = partial(staged_transactions, rates=build.rates, today=build.today)
    return _merge_differences(
        build,
        partial(
            materialize, _get_current_rows(ids_df, build.raw.transactions, stage_fn)
        ),
    )


def repair_marts(build: Build) -> DataFrame:
    """Upsert only the fact rows that differ from a full rebuild, and return the merge log.

    This adds late-arriving rows missed by the lookback window and re-keys rows whose customer or branch arrived late.
    Unlike a full refresh, it preserves the load times of unchanged rows and keeps earlier quarantine entries.
    """
    raw_df = build.raw.transactions
    scratch_folder = create_scratch_folder(build.spark).path
    return _merge_differences(
        build,
        partial(staged_transactions, raw_df, build.rates, build.today, scratch_folder),
        raw_df,
    )


def restate_customers(build: Build) -> DataFrame:
    """Apply late-arriving customer loads at their original dates, and re-key fact rows to the versions now valid.

    A regular build does the same for fact rows with a known customer. This also re-resolves unknown customers.
    Returns the IDs of the updated fact rows.
    """
    build.customer_dimension()
    return build.follow_dimensions(unknown_customers_too=True)


def restate_amounts(
    fact_table: Table, rates: DataFrame, since: date = date.min
) -> DataFrame:
    """Recompute the fact table's IDR amounts using corrected ``rates``, and return the amounts that changed.

    Partitions before ``since`` are not read, and only partitions with changed rows are rewritten.
    """
    fact_df = fact_table.read().filter(fact_table.day >= date_literal(since))
    with_old_values_df = fact_df.selectExpr(
        "*", "amount_idr AS old_amount_idr", "rate_sk AS old_rate_sk"
    )
    restated_df = apply_exchange_rates(
        with_old_values_df, rates, fact_table.partitioning.column
    )
    amount_changed = ~col("amount_idr").eqNullSafe(col("old_amount_idr"))
    changed_df = restated_df.filter(
        amount_changed | (col("rate_sk") != col("old_rate_sk"))
    )
    report_cols = [KEY, "transaction_ts", "rate_date", "old_amount_idr"]
    change_log_df = materialize(
        changed_df.select(*report_cols, "amount_idr", fact_table.day)
    )
    if days := collect_distinct_days(change_log_df.select(fact_table.day)):
        fact_table.replace_days(
            restated_df.filter(fact_table.on_days(days)).select(*fact_df.columns), days
        )
    return change_log_df.filter(amount_changed).select(
        *report_cols, col("amount_idr").alias("new_amount_idr")
    )


def correct_rates(
    warehouse: Warehouse, rates: DataFrame, since: date = date.min
) -> DataFrame:
    """Overwrite the stored exchange rates and restate the fact table. Returns the amounts that changed."""
    warehouse.table("exchange_rates").replace(rates)
    warehouse.table("dim_exchange_rate").replace(rate_dimension(rates))
    return restate_amounts(warehouse.table("fact_transactions"), rates, since)


def drop_expired_partitions(
    table: Table, today: date, retention: timedelta = QUARANTINE_RETENTION
) -> set[date]:
    """Drop the day partitions that are more than ``retention`` older than ``today``, and return their dates."""
    expired_days = {day for day in table.days() if day and today - day > retention}
    if expired_days:
        table.drop_days(expired_days)
    return expired_days


def reclaim_storage(
    warehouse: Warehouse, today: date, grace_period: timedelta = READER_GRACE_PERIOD
) -> DataFrame:
    """Apply quarantine retention, and vacuum fact and quarantine files from this run that readers no longer need.

    Returns the expired, live and physically stored row counts and the bytes freed for each table. Files from earlier
    runs are retained and count towards the stored rows.
    """
    report_rows = []
    for table in map(warehouse.table, ("fact_transactions", "transactions_rejected")):
        initial_count = table.read().count()
        if table.name == "transactions_rejected":
            drop_expired_partitions(table, today)
        freed_bytes = table.reclaim(grace_period)
        live_count = table.read().count()
        report_rows.append(
            (
                table.name,
                initial_count - live_count,
                live_count,
                table.stored_rows(),
                freed_bytes,
            )
        )
    schema = "table_name string, expired_rows bigint, live_rows bigint, stored_rows bigint, freed_bytes bigint"
    return create_literal_df(warehouse.spark, report_rows, schema)


def _get_ids_in_files(raw_df: DataFrame, outcomes: Sequence[FileOutcome]) -> DataFrame:
    """Return the IDs in both new and previously loaded files, so a rerun completes a backfill that failed after loading."""
    in_range_df = raw_df.filter(came_from(outcomes, "loaded", "skipped"))
    return in_range_df.groupBy(KEY).agg(
        bool_or(came_from(outcomes, "loaded")).alias("is_newly_loaded")
    )


def _get_current_rows(
    ids_df: DataFrame, raw_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the current row for each ID. The exact join follows deduplication to avoid skew from IDs with many rows."""
    return transform(prefilter_by_key(raw_df, ids_df, KEY)).join(
        ids_df, KEY, "left_semi"
    )


def _merge_differences(
    build: Build,
    stage_fn: Callable[[], DataFrame],
    key_sample_df: DataFrame | None = None,
) -> DataFrame:
    """Reconcile the quarantine and fact tables with the transactions from ``stage_fn`` and the latest dimensions.

    Full fact rows are built only for the IDs that differ.
    """
    staged_df, _ = run_in_parallel(build.spark, stage_fn, build.dimensions)
    quarantine_table, fact_table = map(
        build.warehouse.table, ("transactions_rejected", "fact_transactions")
    )
    rejected_df = quarantine_rows(staged_df, build.now)
    upsert(
        quarantine_table,
        get_changed_rows(
            rejected_df, quarantine_table.read(), KEY, ignoring=["rejected_at"]
        ),
        KEY,
    )
    dimensions = build.stored_dimensions()
    stale_ids_df = materialize(
        find_stale_fact_ids(fact_table.read(), staged_df, dimensions, key_sample_df)
    )
    candidates_df, _ = split_by_keys(staged_df, stale_ids_df, KEY)
    updates_df = materialize(candidates_df.join(stale_ids_df, KEY, "left_semi"))
    return upsert(
        fact_table,
        build_fact_rows(updates_df, dimensions, build.now, gather=fact_table.gather),
        KEY,
        gathered=True,
    )
