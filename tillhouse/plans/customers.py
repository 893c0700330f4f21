"""Stage customers and convert their loads or extracts into snapshots for the SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    to_date,
    upper,
    when,
)

from tillhouse.entities import CUSTOMERS, LOAD_METADATA_COLUMNS
from tillhouse.functions.times import parse_date, parse_timestamp
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.dimensions import mark_first_version
from tillhouse.operators.history import SnapshotSeries, build_history
from tillhouse.operators.sieve import split_possible_duplicates

KEY = CUSTOMERS.key

# A change to any of these columns creates a new customer version.
TRACKED_COLUMNS = (
    "email",
    "phone_number",
    "birth_date",
    "occupation",
    "income_band",
    "kyc_status",
)


def staged_customers(raw_df: DataFrame) -> DataFrame:
    """Build the typed staging model, keeping each customer's latest record by registration day, then load time."""
    customers_df = _with_registration_day(
        raw_df.select(*CUSTOMERS.columns, *LOAD_METADATA_COLUMNS)
    )
    return _cast_columns(
        keep_latest(customers_df, [KEY], ["registration_day", "ingestion_ts"])
    )


def stage_customers_prefiltered(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as :func:`staged_customers` for a materialized ``raw_df``, shuffling only duplicate ids."""
    duplicates_df, unique_df = split_possible_duplicates(
        raw_df.select(*CUSTOMERS.columns, *LOAD_METADATA_COLUMNS), [KEY]
    )
    return _cast_columns(_with_registration_day(unique_df)).unionByName(
        staged_customers(duplicates_df)
    )


def deduplicate_per_load(
    raw_df: DataFrame, load_column: str = "ingestion_ts"
) -> DataFrame:
    """Keep one uncast record per customer and load, with its ``registration_day``. The rest can never reach staging."""
    return keep_latest(
        _with_registration_day(raw_df.select(*CUSTOMERS.columns, load_column)),
        [KEY, load_column],
        ["registration_day"],
    )


def build_load_snapshots(
    raw_df: DataFrame, arrival_times: Mapping[str, datetime] | None = None
) -> SnapshotSeries:
    """Build a staging snapshot after each load, limited to customers whose staged record that load replaced.

    The snapshot time is ``ingestion_ts``, unless ``arrival_times`` overrides it for the source file. Either way, records
    are ranked as in staging, so a load's top record becomes current only if it outranks all earlier arrivals.
    """
    timestamped_df = raw_df.select(
        *CUSTOMERS.columns,
        "ingestion_ts",
        _snapshot_time(arrival_times).alias("seen_at"),
    )
    order_columns = ["registration_day", "ingestion_ts"]
    duplicates_df, unique_df = split_possible_duplicates(
        _with_registration_day(timestamped_df), [KEY, "seen_at"]
    )
    # Repartition first: the window's own shuffle would carry each record twice, as columns and as the rank struct.
    deduplicated_df = unique_df.unionByName(
        keep_latest(duplicates_df, [KEY, "seen_at"], order_columns)
    ).repartition(KEY)

    rank = struct(*order_columns, *CUSTOMERS.columns[1:])
    cumulative_window = (
        Window.partitionBy(KEY)
        .orderBy("seen_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    snapshots_df = deduplicated_df.withColumn(
        "leads", rank == F.max(rank).over(cumulative_window)
    ).filter("leads")
    return SnapshotSeries(
        _cast_columns(snapshots_df.drop("leads", "ingestion_ts")), KEY, TRACKED_COLUMNS
    )


def build_customer_history(
    raw_df: DataFrame, arrival_times: Mapping[str, datetime] | None = None
) -> DataFrame:
    """Build the SCD Type 2 history from per-load snapshots and flag each customer's first version."""
    return mark_first_version(
        build_history(build_load_snapshots(raw_df, arrival_times)), KEY
    )


def build_customer_history_prefiltered(
    raw_df: DataFrame, arrival_times: Mapping[str, datetime] | None, scratch_dir: str
) -> DataFrame:
    """Return the same rows as :func:`build_customer_history` for a materialized ``raw_df``, shuffling only duplicate ids.

    A customer with a single record gets one open-ended version. The result is valid only while ``scratch_dir`` exists.
    """
    duplicates_df, unique_df = split_possible_duplicates(raw_df, [KEY], scratch_dir)
    first_versions_df = _cast_columns(
        _with_registration_day(
            unique_df.select(
                *CUSTOMERS.columns, _snapshot_time(arrival_times).alias("valid_from")
            )
        )
    )
    scd_columns = {
        "valid_to": lit(None).cast("timestamp"),
        "is_first": when(isnotnull("valid_from"), True),
    }
    return build_customer_history(duplicates_df, arrival_times).unionByName(
        first_versions_df.withColumns(scd_columns)
    )


def build_extract_snapshots(extracts_df: DataFrame) -> SnapshotSeries:
    """Convert each full extract to a snapshot at midnight of its ``extract_date``. Missing customers count as deleted."""
    timestamped_df = extracts_df.withColumn(
        "seen_at", col("extract_date").cast("timestamp")
    )
    return SnapshotSeries(
        _cast_columns(deduplicate_per_load(timestamped_df, "seen_at")),
        KEY,
        TRACKED_COLUMNS,
        extract_times=timestamped_df,
    )


def _snapshot_time(arrival_times: Mapping[str, datetime] | None) -> Column:
    overrides = (
        when(col("source_file") == file, lit(arrived_at))
        for file, arrived_at in (arrival_times or {}).items()
    )
    return coalesce(*overrides, "ingestion_ts")


def _with_registration_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "registration_day", to_date(parse_timestamp(col("registration_date")))
    )


def _cast_columns(df: DataFrame) -> DataFrame:
    conversions = {
        "registration_date": col("registration_day"),
        "birth_date": parse_date(col("birth_date")),
        **{
            name: upper(name)
            for name in ("customer_status", "customer_segment", "kyc_status")
        },
    }
    return df.withColumns(conversions).drop("registration_day")
