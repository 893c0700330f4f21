"""Set up a job's warehouse, landing area and builds from a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Window
from pyspark.sql.functions import col, row_number, unix_micros

from tillhouse.entities import CUSTOMERS, Entity
from tillhouse.functions.times import date_literal, from_micros
from tillhouse.jobs.build import FULL_REFRESH, Build, MergePolicy
from tillhouse.jobs.load import load_landing
from tillhouse.queries.defaults import BUILD_TIME
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.landing import LandingArea, LandingFile
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse


def open_warehouse(
    inputs: Inputs, output_dir: str | None, entities: Sequence[Entity]
) -> Warehouse:
    """Open a warehouse whose raw tables for ``entities`` extend the input tables without moving or modifying them."""
    warehouse = Warehouse(inputs.spark, output_dir)
    for entity in entities:
        if not warehouse.raw(entity).exists():
            warehouse.raw(entity).adopt(inputs.path(entity.raw_table))
    return warehouse


def unpack_landing_files(
    inputs: Inputs,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    start_date: date = date.min,
    end_date: date = date.max,
) -> str:
    """Restore the entities' landing files from the two landing input tables and return the landing folder."""
    landing = LandingArea(inputs.spark, f"{warehouse.root}/landing")
    files_df = inputs.read("landing_files").filter(
        col("entity").isin([entity.name for entity in entities])
    )
    in_date_range = col("drop_date").between(
        date_literal(start_date), date_literal(end_date)
    )
    landing.restore(files_df.filter(in_date_range), inputs.read("landing_records"))
    return landing.folder


def load_late_customers(inputs: Inputs, warehouse: Warehouse) -> dict[str, datetime]:
    """Append late-arriving customer files to the raw table and return the delivery time of each one now loaded.

    If a path is delivered more than once, its deliveries are processed in order and the first valid one is used.
    """
    attempt = row_number().over(
        Window.partitionBy("path").orderBy("delivered_at", "file_id")
    )
    files_df = inputs.read("late_customer_files").withColumn("turn", attempt)
    file_rows = files_df.select("turn", "path", unix_micros("delivered_at")).collect()
    delivered_at = {
        (attempt, LandingFile.at(path)): from_micros(micros)
        for attempt, path, micros in file_rows
    }

    deliveries = {}
    for attempt in sorted({attempt for attempt, _ in delivered_at}):
        landing = LandingArea(inputs.spark, f"{warehouse.root}/late_landing/{attempt}")
        landing.restore(
            files_df.filter(col("turn") == attempt),
            inputs.read("late_customer_records"),
        )
        for result in load_landing(warehouse, landing.folder, entities=[CUSTOMERS]):
            if result.rows_appended or result.status == "skipped":
                deliveries.setdefault(
                    result.path, delivered_at[attempt, LandingFile.at(result.path)]
                )
    return deliveries


def create_build(
    inputs: Inputs,
    output_dir: str | None,
    now: datetime = BUILD_TIME,
    policy: MergePolicy = FULL_REFRESH,
) -> Build:
    """Create a build from the raw input tables and exchange rates, without running it."""
    return Build(
        Warehouse(inputs.spark, output_dir),
        inputs.read_raw(),
        inputs.read("exchange_rates"),
        now,
        policy,
    )


def create_two_builds(
    inputs: Inputs,
    warehouse: Warehouse,
    first_run: datetime,
    now: datetime,
    policy: MergePolicy,
) -> tuple[Build, Build]:
    """Create a full refresh of data ingested before ``first_run`` and a build of all data at ``now``. Neither is run."""
    raw_tables = inputs.read_raw()
    rates_df = inputs.read("exchange_rates")
    initial_build = Build(
        warehouse,
        raw_tables.ingested_before(first_run),
        rates_df,
        first_run,
        FULL_REFRESH,
    )
    return initial_build, Build(warehouse, raw_tables, rates_df, now, policy)


def run_two_mart_builds(
    inputs: Inputs,
    warehouse: Warehouse,
    first_run: datetime,
    now: datetime,
    policy: MergePolicy,
) -> Build:
    """Build the star schema and quarantine for both builds from :func:`create_two_builds`, and return the second."""
    for build in create_two_builds(inputs, warehouse, first_run, now, policy):
        with create_scratch_folder(inputs.spark) as scratch_folder:
            build.marts(scratch_folder)
    return build
