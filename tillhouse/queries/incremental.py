"""Incremental load jobs, and reports on the updates they miss.

Most of these simulate two runs: a full build at ``first_run`` over the rows ingested before then, and a merge that
reads all rows but applies only those updated within the lookback window of the stored watermark.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.jobs.build import INCREMENTAL, MergePolicy
from tillhouse.jobs.repair import (
    QUARANTINE_RETENTION,
    drop_expired_partitions,
    repair_marts,
)
from tillhouse.operators.merge import LOOKBACK, get_lookback_start, upsert
from tillhouse.plans import lateness, merge_preview, reconciliation
from tillhouse.plans.replay import replay_merges
from tillhouse.plans.star import quarantine_rows
from tillhouse.plans.transactions import (
    KEY,
    get_current_transactions,
    ingestion_day,
    get_rejected_transactions,
    filter_updated_since,
)
from tillhouse.queries.defaults import BUILD_TIME, FIRST_RUN, TODAY
from tillhouse.queries.workspace import run_two_mart_builds, create_two_builds
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import BY_TRANSACTION_DAY, BY_UPDATE_DAY, Warehouse


def _filter_loaded_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    return raw.filter(col("ingestion_ts") < cutoff)


def merge_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
    now: datetime = BUILD_TIME,
    policy: MergePolicy = INCREMENTAL,
) -> DataFrame:
    """Return the fact table after a full build and an incremental one. Rows outside the lookback window are unchanged."""
    warehouse = Warehouse(spark, output_dir)
    for build in create_two_builds(
        Inputs(spark, data_dir), warehouse, first_run, now, policy
    ):
        build.star_schema()
    return warehouse.read("fact_transactions").drop("transaction_day")


def merge_quarantine_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
    now: datetime = BUILD_TIME,
    policy: MergePolicy = INCREMENTAL,
) -> DataFrame:
    """Return the quarantine table after a full and an incremental build. Earlier rejections remain even if corrected."""
    warehouse = Warehouse(spark, output_dir)
    for build in create_two_builds(
        Inputs(spark, data_dir), warehouse, first_run, now, policy
    ):
        build.quarantine()
    columns = (
        "customer_id",
        "branch_id",
        "transaction_date",
        "amount",
        "updated_at",
        "source_file",
    )
    return warehouse.read("transactions_rejected").select(
        KEY, *columns, "dq_reason", "rejected_at"
    )


def check_quarantine_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
    now: datetime = BUILD_TIME,
    policy: MergePolicy = INCREMENTAL,
) -> DataFrame:
    """Return the transactions whose fact table flags do not match the quarantine table after both builds."""
    warehouse = Warehouse(spark, output_dir)
    run_two_mart_builds(Inputs(spark, data_dir), warehouse, first_run, now, policy)
    fact = warehouse.read("fact_transactions")
    quarantine = warehouse.read("transactions_rejected")
    return reconciliation.find_quarantine_mismatches(fact, quarantine)


def repair_incremental_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
    now: datetime = BUILD_TIME,
) -> DataFrame:
    """Run both builds, repair the fact table to match a full rebuild, and return the inserted or corrected transactions."""
    warehouse = Warehouse(spark, output_dir)
    return repair_marts(
        run_two_mart_builds(
            Inputs(spark, data_dir), warehouse, first_run, now, INCREMENTAL
        )
    )


def recover_merge_newer_wins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
) -> DataFrame:
    """Recover a table with a manual upsert: insert missing rows, and update only from a strictly newer version."""
    raw = Inputs(spark, data_dir).read("raw_transactions")
    target = Warehouse(spark, output_dir).mart(
        "recovered_transactions", BY_TRANSACTION_DAY
    )
    columns = ["updated_at", "amount", "transaction_status", "ingestion_ts"]

    def build_target_rows(raw_batch: DataFrame) -> DataFrame:
        return get_current_transactions(raw_batch, through="transaction_status").select(
            KEY, "transaction_ts", *columns
        )

    target.replace(build_target_rows(_filter_loaded_before(raw, first_run)))
    increment = build_target_rows(
        filter_updated_since(raw, get_lookback_start(target.read()))
    )
    merge_log = upsert(target, increment, KEY, only_if_greater=col("updated_at"))
    return (
        target.read()
        .join(merge_log, KEY, "left")
        .select(KEY, "action", *columns)
        .fillna("kept", "action")
    )


def merge_with_promoted_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
    promoted: str = "installment_months",
) -> DataFrame:
    """Evolve a mart's schema by adding a new raw column during a regular merge. It is null for untouched rows."""
    raw = Inputs(spark, data_dir).read_as_stored("raw_transactions")
    target = Warehouse(spark, output_dir).mart("promotions", BY_UPDATE_DAY)
    columns = [KEY, "updated_at", "amount", "promo_code"]
    target.replace(
        get_current_transactions(
            _filter_loaded_before(raw, first_run), through="promo_code"
        ).select(*columns)
    )
    increment = get_current_transactions(
        filter_updated_since(raw, get_lookback_start(target.read())), through=promoted
    )
    upsert(
        target, increment.select(*columns, promoted, lit(2).alias("written_by")), KEY
    )
    return (
        target.read().select(*columns, promoted, "written_by").fillna(1, "written_by")
    )


def merge_rewrites_changed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = FIRST_RUN,
) -> DataFrame:
    """Merge an increment into a day-partitioned table, and report the rows inserted, replaced and moved per partition."""
    raw = Inputs(spark, data_dir).read("raw_transactions")
    target = Warehouse(spark, output_dir).mart("dated_transactions", BY_TRANSACTION_DAY)
    target.replace(
        get_current_transactions(
            _filter_loaded_before(raw, first_run), through="transaction_date"
        )
    )
    before = target.read()
    increment = get_current_transactions(
        filter_updated_since(raw, get_lookback_start(before)),
        through="transaction_date",
    )
    merge_log = upsert(target, increment, KEY)
    return reconciliation.merge_effect_by_day(
        before, merge_log, target.read(), target.day
    )


def expire_quarantine_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = date(2027, 4, 15),
    retention: timedelta = QUARANTINE_RETENTION,
) -> DataFrame:
    """Write the quarantine table partitioned by ingestion date, purge expired partitions, and report the effect per day."""
    raw = Inputs(spark, data_dir).read("raw_transactions")
    quarantine = Warehouse(spark, output_dir).table("transactions_rejected")
    quarantine.replace(
        quarantine_rows(
            get_rejected_transactions(raw, ingestion_day()),
            rejected_at=col("ingestion_ts"),
        )
    )
    before = quarantine.read()
    expired = drop_expired_partitions(quarantine, today, retention)
    report = materialize(
        reconciliation.retention_effect_by_day(
            before, expired, quarantine.read(), quarantine.day
        )
    )
    quarantine.reclaim(grace=timedelta(0))
    return report


def replay_daily_merges(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Replay each load's merge from the previous watermark, reporting the rows merged and the transactions missed."""
    return replay_merges(Inputs(spark, data_dir).read("raw_transactions"), lookback)


def replay_capped_merges(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Replay the daily merges with the watermark capped at each run's time, to show the data loss that capping prevents."""
    return replay_merges(
        Inputs(spark, data_dir).read("raw_transactions"), lookback, cap_watermark=True
    )


def size_lookback_window(
    spark: SparkSession, data_dir: str, max_days: int = 14
) -> DataFrame:
    """Count the incoming rows that each lookback up to ``max_days`` would capture, with and without a capped watermark."""
    return lateness.lookback_coverage(
        Inputs(spark, data_dir).read("raw_transactions"), max_days
    )


def diff_incremental_against_rebuild(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the transactions that are missing or stale after both runs compared with a full rebuild, with the cause."""
    return merge_preview.find_missed_updates(
        Inputs(spark, data_dir).read("raw_transactions"), first_run
    )


def check_mart_completeness(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN,
    now: datetime = BUILD_TIME,
) -> DataFrame:
    """Reconcile the mart against the raw table after each run, overall and for the last 48 hours."""
    raw = Inputs(spark, data_dir).read("raw_transactions")
    return merge_preview.completeness_after_each_run(
        raw, first_run, recent_since=now - timedelta(hours=48)
    )


def audit_layer_row_counts(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN,
    today: date = TODAY,
) -> DataFrame:
    """Return the row counts of the raw, staging, fact and quarantine tables after both runs."""
    return merge_preview.layer_counts_after_merge(
        Inputs(spark, data_dir).read("raw_transactions"), first_run, today
    )
