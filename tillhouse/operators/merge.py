"""Keyed upserts into a stored table, and the watermark that selects the input of an incremental run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from tillhouse.functions.keys import content_hash
from tillhouse.functions.times import from_micros
from tillhouse.operators.sieve import split_by_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Day, Table

LOOKBACK = timedelta(days=3)


def get_lookback_start(
    target_df: DataFrame,
    lookback: timedelta = LOOKBACK,
    cap: datetime | None = None,
    column: str = "updated_at",
) -> datetime | None:
    """Return the earliest update time for the next incremental run, or None if a full load is needed.

    This is the watermark (the latest stored update time) minus the lookback. A single future-dated row advances the
    watermark and makes later runs skip valid rows; pass the time of the run as ``cap`` to prevent that.
    """
    watermark = from_micros(target_df.agg(unix_micros(F.max(column))).first()[0])
    if watermark is None:
        return None
    return (min(watermark, cap) if cap else watermark) - lookback


def upsert(
    table: Table,
    source_df: DataFrame,
    key: str,
    only_if_greater: Column | None = None,
    work_folder: str | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Upsert ``source_df``, which must have one row per non-null key, into ``table``. Rows are never deleted.

    Each source row fully replaces the target row with the same key, or is inserted. With ``only_if_greater``, a row is
    replaced only if that value is strictly greater in the source. New columns are added to the table schema and read
    as null in older rows.

    In a partitioned table, only the day partitions that gain or lose a row are rewritten. In the others, only the key
    column is scanned for matches. Unchanged rows are copied without a shuffle, as are source rows if ``gathered``
    indicates they are already clustered by day. The merge is atomic and idempotent.

    Returns the merge log, readable while ``work_folder`` exists. For each source key it has the ``action`` (inserted,
    updated or kept), the ``old_day`` of the target row and the ``new_day`` of the source row.
    """
    source_df = table.with_day(source_df)
    if not table.days():
        table.append(source_df, gathered=gathered)
        return _build_merge_log(
            source_df.limit(0), source_df, key, table.day, only_if_greater
        )

    source_df = materialize(source_df, work_folder)
    days = _get_affected_days(table, source_df, key)
    log_df = _build_merge_log(
        table.read().filter(table.on_days(days)),
        source_df,
        key,
        table.day,
        only_if_greater,
    )
    upsert_keys_df = source_df.select(key)
    if only_if_greater is not None:
        log_df = materialize(log_df, work_folder)
        applied_df = log_df.filter(col("action") != "kept")
        old_days_df = applied_df.filter(col("action") == "updated").select("old_day")
        days = collect_distinct_days(applied_df.select("new_day").union(old_days_df))
        upsert_keys_df = applied_df.select(key)
        source_df = source_df.join(upsert_keys_df, key, "left_semi")

    if days:
        candidates_df, unchanged_df = split_by_keys(
            table.read_to_copy().filter(table.on_days(days)), upsert_keys_df, key
        )
        false_positives_df = _exclude_keys(candidates_df, upsert_keys_df, key)
        if gathered:
            table.amend_days(
                unchanged_df.unionByName(source_df, allowMissingColumns=True),
                false_positives_df,
                days,
            )
        else:
            table.amend_days(
                unchanged_df,
                false_positives_df.unionByName(source_df, allowMissingColumns=True),
                days,
            )
    else:
        table.ensure_columns(source_df.schema)
    return log_df


def overwrite_by_key(
    table: Table,
    rows: DataFrame,
    key: str,
    work_folder: str | None = None,
    **notes: object,
) -> None:
    """Write ``rows`` to a partitioned ``table``, replacing all existing rows with the same keys.

    A key may have multiple rows. Only day partitions where a row is actually added, changed or removed are rewritten.
    """
    rows = materialize(table.with_day(rows), work_folder)
    candidates_df, unchanged_df = split_by_keys(table.read_to_copy(), rows, key)
    matched_df = candidates_df.join(rows.select(key), key, "left_semi").select(
        *rows.columns
    )
    diff_df = matched_df.union(rows).groupBy(*rows.columns).count().filter("count = 1")
    days = collect_distinct_days(diff_df.select(table.day))
    merged_df = candidates_df.join(rows.select(key), key, "left_anti").unionByName(rows)
    table.amend_days(
        unchanged_df.filter(table.on_days(days)),
        merged_df.filter(table.on_days(days)),
        days,
        **notes,
    )


def get_changed_rows(
    rows: DataFrame, target_df: DataFrame, key: str, ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return the ``rows`` that are new or differ from ``target_df``. Target rows are shuffled only as key and hash."""
    row_hash = content_hash(
        name for name in rows.columns if name not in ignoring
    ).alias("_content")
    changed_df = rows.select("*", row_hash).join(
        target_df.select(key, row_hash), [key, "_content"], "left_anti"
    )
    return changed_df.select(*rows.columns)


def insert_if_absent(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    work_folder: str | None = None,
) -> None:
    """Append the rows of ``source_df`` whose ``keys`` are not yet in the table, using null-safe equality.

    The table must be partitioned by the day of one of the keys; only the days present in ``source_df`` are scanned.
    """
    if table.days():
        source_df = materialize(table.with_day(source_df), work_folder)
        target_df = table.read().filter(
            table.on_days(collect_distinct_days(source_df.select(table.day)))
        )
        source_df = source_df.join(
            target_df,
            [source_df[key].eqNullSafe(target_df[key]) for key in keys],
            "left_anti",
        )
    table.append(source_df)


def refresh_rollup(
    source: Table, rollup: Table, aggregate_by_day: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh ``rollup``, a daily aggregate of the partitioned table ``source``.

    The rollup records the source version it was built from, and only days changed since that version are recomputed.
    If a refresh is missed, the next one catches up.
    """
    version = source.version().number
    if not rollup.exists():
        rollup.replace(aggregate_by_day(source.read()), source_version=version)
    elif days := source.days_changed_since(rollup.version().notes["source_version"]):
        is_changed_day = source.on_days(days)
        refreshed_df = (
            rollup.read()
            .filter(~is_changed_day)
            .unionByName(aggregate_by_day(source.read().filter(is_changed_day)))
        )
        rollup.replace(refreshed_df, source_version=version)


def collect_distinct_days(days_df: DataFrame) -> set[Day]:
    """Collect the distinct dates of a single-column DataFrame. The result is small: at most one value per day."""
    return {day for (day,) in days_df.distinct().collect()}


def _get_affected_days(table: Table, source_df: DataFrame, key: str) -> set[Day]:
    """Return the day partitions that will receive source rows or that currently contain their keys."""
    if not table.partitioning:
        return {None}
    # With sequential keys, the range filter lets Parquet skip all older days using min/max statistics.
    min_key, max_key = source_df.agg(F.min(key), F.max(key)).first()
    candidates_df, _ = split_by_keys(
        table.read().filter(col(key).between(min_key, max_key)), source_df, key
    )
    matched_df = candidates_df.join(source_df.select(key), key, "left_semi")
    return collect_distinct_days(
        matched_df.select(table.day).union(source_df.select(table.day))
    )


def _exclude_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` with ``keys_df``, optimized for when few rows remain.

    Matching rows are prefiltered by key to avoid shuffling all their columns.
    """
    candidates_df, _ = split_by_keys(
        rows, rows.select(key).join(keys_df, key, "left_anti"), key
    )
    return candidates_df.join(keys_df, key, "left_anti")


def _build_merge_log(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    day: Column,
    rank: Column | None,
) -> DataFrame:
    old_rank, new_rank = (lit(0), lit(1)) if rank is None else (rank, rank)
    new_df = source_df.select(key, day.alias("new_day"), new_rank.alias("new_rank"))
    # The Bloom filter keeps unrelated target keys out of the shuffle, even when the source is too large to broadcast.
    candidates_df, _ = split_by_keys(target_df, source_df, key)
    old_df = candidates_df.join(source_df.select(key), key, "left_semi").select(
        key,
        lit(True).alias("is_stored"),
        day.alias("old_day"),
        old_rank.alias("old_rank"),
    )
    action = (
        when(col("is_stored").isNull(), "inserted")
        .when(col("new_rank") > col("old_rank"), "updated")
        .otherwise("kept")
    )
    return new_df.join(old_df, key, "left").select(
        key, action.alias("action"), "old_day", "new_day"
    )
