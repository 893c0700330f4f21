"""Data profiling queries over all raw rows, including duplicates and superseded versions."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tillhouse.entities import CUSTOMERS, ENTITIES, LOAD_METADATA_COLUMNS
from tillhouse.functions.times import utc
from tillhouse.operators.profiling import profile_tables
from tillhouse.plans import integrity, source_metrics, source_profile
from tillhouse.plans.customers import TRACKED_COLUMNS
from tillhouse.queries.defaults import TODAY
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BASELINE_CUTOFF = utc(TODAY.year, TODAY.month, TODAY.day)


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("raw_transactions")


def profile_against_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_before: datetime = BASELINE_CUTOFF,
) -> DataFrame:
    """Compare the 31 source metrics with their baseline from before the latest load, and write the report."""
    comparison = source_metrics.compare_metrics_to_earlier_loads(
        Inputs(spark, data_dir).read_raw(), baseline_before
    )
    warehouse = Warehouse(spark, output_dir)
    report = warehouse.write_report("source_profile", comparison)
    score = report.agg(
        count_if("is_match").alias("matching"), count("*").alias("metrics")
    )
    log.info(
        "%d of %d metrics match the baseline",
        *warehouse.write_report("source_profile_score", score).first(),
    )
    return report


def profile_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts per raw table, with null and distinct counts per source column."""
    inputs = Inputs(spark, data_dir)
    return profile_tables(
        {
            e.raw_table: inputs.read_as_stored(e.raw_table).drop(*LOAD_METADATA_COLUMNS)
            for e in ENTITIES
        }
    )


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in each raw table."""
    return source_profile.duplicate_key_profile(Inputs(spark, data_dir).read_raw())


def profile_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with conflicting values per attribute, to show which attributes need history tracking."""
    columns = [
        *TRACKED_COLUMNS,
        "customer_name",
        "city",
        "customer_status",
        "customer_segment",
    ]
    return source_profile.attribute_conflicts(
        Inputs(spark, data_dir).read("raw_customers"), CUSTOMERS.key, columns
    )


def profile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, negative and zero amounts, status/amount conflicts, and missing promo codes."""
    return source_profile.amount_profile(_read_raw_transactions(spark, data_dir))


def profile_broken_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer and branch foreign keys that are sentinel values, null or missing from the master table."""
    return integrity.count_invalid_foreign_keys(Inputs(spark, data_dir).read_raw())


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each value in the categorical transaction columns."""
    return source_profile.category_counts(_read_raw_transactions(spark, data_dir))


def profile_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, mean and max lag from transaction to update, for sizing the lookback window."""
    return source_profile.lag_profile(_read_raw_transactions(spark, data_dir))


def profile_lag_histogram(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Return an equal-width histogram of the lag from transaction to update."""
    return source_profile.lag_histogram(_read_raw_transactions(spark, data_dir), bins)


def profile_future_dates(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count transaction and update timestamps dated after ``today``, and report the maximum of each."""
    return source_profile.future_date_profile(
        _read_raw_transactions(spark, data_dir), today
    )


def profile_inactive_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inactive customers and branches, and the transactions that reference them."""
    return source_profile.inactive_profile(Inputs(spark, data_dir).read_raw())


def profile_branch_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw branch records whose name does not contain their city."""
    branches = Inputs(spark, data_dir).read("raw_branches")
    return branches.filter(source_profile.name_lacks_city()).select(
        "branch_id", "branch_name", "city"
    )
