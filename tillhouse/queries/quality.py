"""Data quality queries: dataset tests, schema contract checks and quarantine reconciliation."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.entities import ENTITIES, TRANSACTIONS
from tillhouse.operators.expectations import run_expectations
from tillhouse.plans import blind_spots, drift, integrity, reconciliation, suites
from tillhouse.plans.transactions import convert_to_idr, get_current_transactions
from tillhouse.queries import staging
from tillhouse.queries.defaults import BUILD_TIME, TODAY
from tillhouse.queries.workspace import create_build
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse


def run_staging_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 25 staging tests and write the results."""
    models = {
        "stage_transactions": staging.stage_transactions(spark, data_dir),
        "stage_customers": staging.stage_customers(spark, data_dir),
        "stage_branches": staging.stage_branches(spark, data_dir),
    }
    tests = suites.staging_expectations()
    results = run_expectations(
        models,
        {f"stage_{entity.name}": tests[f"stg_{entity.name}"] for entity in ENTITIES},
    )
    return Warehouse(spark, output_dir).write_report("staging_tests", results)


def run_dimension_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the four dimensions, run their 19 tests and write the results."""
    build = create_build(Inputs(spark, data_dir), output_dir)
    build.dimensions()
    results = run_expectations(
        build.stored_dimensions(), suites.dimension_expectations()
    )
    return build.warehouse.write_report("dimension_tests", results)


def run_fact_and_quarantine_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BUILD_TIME,
) -> DataFrame:
    """Build the star schema and quarantine table, run the 23 fact and quarantine tests and write the results."""
    build = create_build(Inputs(spark, data_dir), output_dir, now)
    with create_scratch_folder(spark) as scratch_dir:
        build.marts(scratch_dir)
    tests = suites.mart_expectations(build.stored_dimensions())
    results = run_expectations(
        {name: build.warehouse.read(name) for name in tests}, tests
    )
    return build.warehouse.write_report("mart_tests", results)


def list_test_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BUILD_TIME,
) -> DataFrame:
    """Build the warehouse and write every failing row or value from the three test suites."""
    build = create_build(Inputs(spark, data_dir), output_dir, now)
    with create_scratch_folder(spark) as scratch_dir:
        failures = build.failures(build.marts(scratch_dir))
        relabeled_failures = failures.replace(
            {f"stg_{e.name}": f"stage_{e.name}" for e in ENTITIES}, subset="model"
        )
        return build.warehouse.write_report("test_failures", relabeled_failures)


def preview_stricter_rules(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the additional rows each stricter quality rule would quarantine, e.g. for unparseable timestamps."""
    return blind_spots.rule_impact(
        staging.stage_transactions(spark, data_dir, today), blind_spots.stricter_rules()
    )


def check_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per currency and month, that every transaction has a recent rate in the manually maintained table."""
    inputs = Inputs(spark, data_dir)
    transactions = get_current_transactions(
        inputs.read("raw_transactions"), through="currency"
    )
    return blind_spots.rate_coverage(
        convert_to_idr(transactions, inputs.read("exchange_rates"))
    )


def find_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan customer and branch ids in current transactions. The quality rules only catch sentinel values."""
    raw = Inputs(spark, data_dir).read_raw()
    return integrity.orphan_keys(
        get_current_transactions(raw.transactions, through="branch_id"), raw
    )


def check_raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw transaction columns with the expected schema, and report when each was first populated."""
    return drift.detect_schema_drift(
        Inputs(spark, data_dir).read_as_stored("raw_transactions"), TRANSACTIONS
    )


def check_landing_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction files whose header is missing a required column, with their record counts."""
    inputs = Inputs(spark, data_dir)
    files = inputs.read("landing_files").filter(col("entity") == TRANSACTIONS.name)
    counts = (
        inputs.read("landing_records")
        .groupBy("file_id")
        .agg(count("*").alias("records"))
    )
    violations = (
        drift.find_header_violations(files, TRANSACTIONS)
        .join(counts, "file_id", "left")
        .fillna(0, "records")
    )
    return violations.select(
        "path",
        "contract_violations",
        "missing_columns",
        "unexpected_columns",
        "records",
    )


def sample_new_column(
    spark: SparkSession, data_dir: str, column: str = "terminal_note", limit: int = 100
) -> DataFrame:
    """Return the most recently loaded values of a new source column, to help decide whether to promote it."""
    return drift.get_latest_values(
        Inputs(spark, data_dir).read_as_stored("raw_transactions"),
        TRANSACTIONS,
        column,
        limit,
    )


def list_stale_quarantine_entries(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """List quarantined transactions that would pass today because they were corrected or are no longer future-dated."""
    return reconciliation.stale_quarantine_entries(
        Inputs(spark, data_dir).read("raw_transactions"), today
    )


def reconcile_source_files(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Reconcile each loaded file's raw row count with its clean, quarantined and superseded row counts."""
    return reconciliation.source_file_ledger(
        Inputs(spark, data_dir).read("raw_transactions"), today
    )
