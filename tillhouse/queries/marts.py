"""Full and per-table builds of the star schema, and the revenue reports based on it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES
from tillhouse.jobs.build import (
    FULL_REFRESH,
    INCREMENTAL,
    MergePolicy,
    run_daily_pipeline,
    table_inventory,
)
from tillhouse.operators.asof import point_in_time_join
from tillhouse.operators.dimensions import exclude_unknown_member
from tillhouse.plans import revenue, star
from tillhouse.plans.customers import build_customer_history
from tillhouse.plans.reconciliation import partition_totals
from tillhouse.plans.transactions import (
    STAGED_COLUMNS,
    convert_to_idr,
    get_current_transactions,
    is_rejected,
    staged_transactions,
)
from tillhouse.queries.defaults import BUILD_TIME, LANDING_BUILD_TIME, TODAY
from tillhouse.queries.workspace import (
    create_build,
    unpack_landing_files,
    open_warehouse,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.seeds import RATE_SCHEMA, export_seed, read_seed
from tillhouse.sources.table import DayPartitioning
from tillhouse.sources.warehouse import Warehouse


def run_daily_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BUILD_TIME,
    policy: MergePolicy = INCREMENTAL,
) -> DataFrame:
    """Build the warehouse from raw, with data tests and a freshness report, and return row and key counts per table."""
    build = create_build(Inputs(spark, data_dir), output_dir, now, policy)
    build.run()
    return table_inventory(build.warehouse)


def run_landing_to_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = LANDING_BUILD_TIME,
) -> DataFrame:
    """Load new landing files into raw, rebuild and test the star schema, and summarize the fact table by day."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(inputs, output_dir, ENTITIES)
    landing = unpack_landing_files(inputs, warehouse, ENTITIES)
    run_daily_pipeline(
        warehouse, landing, inputs.read("exchange_rates"), now, policy=FULL_REFRESH
    )
    return revenue.daily_fact_summary(warehouse.read("fact_transactions"))


def build_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 customer history and build the customer dimension from it."""
    build = create_build(Inputs(spark, data_dir), output_dir)
    build.customer_dimension()
    return build.warehouse.read("dim_customer")


def build_dim_branch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the branch dimension with each branch's latest record."""
    build = create_build(Inputs(spark, data_dir), output_dir)
    build.branch_dimension()
    return build.warehouse.read("dim_branch")


def build_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension and return it with the transaction count for each date key."""
    build = create_build(Inputs(spark, data_dir), output_dir)
    build.calendar()
    current = get_current_transactions(
        build.raw.transactions, through="transaction_date"
    )
    return star.calendar_usage(build.warehouse.read("dim_date"), current)


def build_dim_exchange_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed_path: str | None = None,
) -> DataFrame:
    """Overwrite the exchange rate dimension from a CSV seed, exported from the input rates if ``seed_path`` is None."""
    dimension = Warehouse(spark, output_dir).table("dim_exchange_rate")
    if seed_path is None:
        seed_path = f"{create_scratch_folder(spark).path}/exchange_rates.csv"
        export_seed(Inputs(spark, data_dir).read("exchange_rates"), seed_path)
    dimension.replace(star.rate_dimension(read_seed(spark, seed_path, RATE_SCHEMA)))
    return dimension.read()


def build_fact_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BUILD_TIME,
) -> DataFrame:
    """Build the dimensions and then the fact table, partitioned by day and clustered by customer and branch."""
    build = create_build(Inputs(spark, data_dir), output_dir, now)
    build.star_schema()
    return build.warehouse.read("fact_transactions").drop("transaction_day")


def build_quarantine_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = BUILD_TIME,
) -> DataFrame:
    """Copy transactions that fail a hard data quality rule to the quarantine table, with their rejection reasons."""
    build = create_build(Inputs(spark, data_dir), output_dir, now)
    build.quarantine()
    return build.warehouse.read("transactions_rejected").drop("rejected_day")


def write_partitioned_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write staged transactions, partitioned by day and clustered by customer and branch; return partition totals."""
    partitioning = DayPartitioning(
        "transaction_day",
        day_of="transaction_ts",
        cluster_by=("customer_id", "branch_id"),
    )
    table = Warehouse(spark, output_dir).mart("transactions_by_day", partitioning)
    inputs = Inputs(spark, data_dir)
    staged = staged_transactions(
        inputs.read("raw_transactions"), inputs.read("exchange_rates"), TODAY
    )
    table.replace(staged.select(*STAGED_COLUMNS))
    return partition_totals(table.read(), table.day)


def _get_converted_sales(inputs: Inputs, today: date) -> DataFrame:
    """Return revenue transactions converted to IDR, with natural keys and only the columns the reports need."""
    current = get_current_transactions(
        inputs.read("raw_transactions"), through="currency"
    )
    sales = revenue.filter_valid_sales(
        current.withColumn("is_quarantined", is_rejected(today))
    )
    keys = ("transaction_id", "customer_id", "branch_id")
    converted = convert_to_idr(sales, inputs.read("exchange_rates"))
    return converted.select(
        *keys, "transaction_ts", "amount_idr", "transaction_status", "is_quarantined"
    )


def revenue_by_region_month(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate IDR revenue from successful, non-quarantined sales by month, region and weekend flag."""
    inputs = Inputs(spark, data_dir)
    branches = star.branch_dimension(inputs.read("raw_branches"))
    return revenue.regional_revenue(
        _get_converted_sales(inputs, today), branches, branch_key="branch_id"
    )


def revenue_by_kyc_then_and_now(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate revenue from successful, non-quarantined sales by the customer's KYC status at sale time and today."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.read_raw()
    version_columns = ["customer_id", "customer_sk", "valid_from", "valid_to"]
    dimension = star.customer_dimension(build_customer_history(raw.customers))
    customers = materialize(
        exclude_unknown_member(dimension, "customer_sk").select(
            *version_columns, "is_current", "kyc_status"
        )
    )
    sales = point_in_time_join(
        _get_converted_sales(inputs, today),
        customers.select(*version_columns),
        "customer_id",
        "transaction_ts",
        raw.transactions,
    )
    return revenue.revenue_by_verification(sales, customers)
