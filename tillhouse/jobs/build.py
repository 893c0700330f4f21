"""Daily build of the star schema and quarantine table from the raw layer, followed by data quality tests.

Every table is published atomically and every step is idempotent, so an interrupted build can be completed by rerunning
it. The steps are public to support runs that need only some of the tables.

The staging layer consists of three views and is not persisted. A run stages and merges only the transactions within the
lookback window, and recomputes only the customers in new loads. Tests then run against the full tables, so they keep
failing until the data is fixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit, when

from tillhouse.entities import TRANSACTIONS, RawTables
from tillhouse.functions.times import to_utc_date
from tillhouse.jobs.customers import update_customer_dimension, update_customer_history
from tillhouse.jobs.load import FileOutcome, load_landing
from tillhouse.jobs.rekey import rekey_customers, rekey_dates
from tillhouse.operators.expectations import list_failures
from tillhouse.operators.merge import LOOKBACK, get_lookback_start, upsert
from tillhouse.plans import star, suites
from tillhouse.plans.branches import staged_branches
from tillhouse.plans.customers import stage_customers_prefiltered
from tillhouse.plans.freshness import mart_freshness
from tillhouse.plans.transactions import (
    get_increment_since,
    get_rejected_transactions,
    staged_transactions,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.json_reports import write_build_report
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

# Models in dependency order, each mapped to the key column that identifies its entity.
MODEL_KEYS = {
    "stg_transactions": "transaction_id",
    "stg_customers": "customer_id",
    "stg_branches": "branch_id",
    "snap_customers": "customer_id",
    "dim_customer": "customer_id",
    "dim_branch": "branch_id",
    "dim_date": "date_sk",
    "dim_exchange_rate": "rate_sk",
    "fact_transactions": "transaction_id",
    "transactions_rejected": "transaction_id",
}

_MERGED_TABLES = ("fact_transactions", "transactions_rejected")
_VERSIONED_TABLES = ("snap_customers", "dim_customer")


@dataclass(frozen=True)
class MergePolicy:
    """Settings for updating existing fact and quarantine tables.

    Each table merges the rows updated within ``lookback`` of its own watermark. ``cap_watermark`` prevents a
    future-dated row from moving that window past the current time. ``full_refresh`` rebuilds both tables instead.
    """

    lookback: timedelta = LOOKBACK
    cap_watermark: bool = False
    full_refresh: bool = False


INCREMENTAL = MergePolicy()
FULL_REFRESH = MergePolicy(full_refresh=True)


@dataclass(frozen=True)
class BuildResult:
    """The persisted reports of a completed build."""

    test_results: DataFrame
    freshness: DataFrame


class Build:
    """A single build run as of ``now``. ``statuses`` tracks the build status of each model.

    If ``calendar`` is omitted, the warehouse's existing calendar is used.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw: RawTables,
        rates: DataFrame,
        now: datetime,
        policy: MergePolicy = INCREMENTAL,
        calendar: star.Calendar | None = None,
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.raw = raw
        self.rates = rates
        self.now = now
        self.today = to_utc_date(now)
        self.policy = policy
        self.statuses = dict.fromkeys(["exchange_rates", *MODEL_KEYS], "skipped")
        self._calendar = calendar or _get_stored_calendar(warehouse.table("dim_date"))
        self._starts: dict[str, datetime | None] = {}
        self._increments: dict[datetime | None, DataFrame] = {None: raw.transactions}
        self._loads_since: Callable[[datetime], DataFrame] = (
            lambda start: raw.transactions
        )

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        now: datetime,
        policy: MergePolicy = INCREMENTAL,
        rates: DataFrame | None = None,
        calendar: star.Calendar | None = None,
    ) -> Build:
        """Create a build from the warehouse's raw tables, defaulting to the previous build's exchange rates.

        The raw layer tracks each load's latest update time, so incremental reads can skip older loads.
        """
        rates = warehouse.read("exchange_rates") if rates is None else rates
        build = cls(warehouse, warehouse.read_raw(), rates, now, policy, calendar)
        build._loads_since = warehouse.raw(TRANSACTIONS).read_since
        return build

    def run(self) -> BuildResult:
        """Build all tables in dependency order, run the tests, and write the freshness report.

        Test failures are recorded and do not stop the build. The JSON build report is written even if a step fails.
        """
        test_statuses = {"tests": "error"}
        try:
            with create_scratch_folder(self.spark) as scratch_folder:
                with self._building("exchange_rates") as table:
                    table.replace(self.rates)
                results_df = self.tests(
                    self.marts(scratch_folder) or self._stage_all(scratch_folder)
                )
            test_statuses = {
                f"test.{r.model}.{r.column_name}.{r.test}": r.status
                for r in results_df.collect()
            }
        finally:
            statuses = {
                f"model.{name}": status for name, status in self.statuses.items()
            } | test_statuses
            write_build_report(
                self.spark, self.warehouse.log_folder("builds"), self.now, statuses
            )
        freshness_df = mart_freshness(
            self.warehouse.read("fact_transactions"), self.now
        )
        return BuildResult(
            results_df, self.warehouse.write_report("freshness", freshness_df)
        )

    def marts(self, scratch_folder: str | None = None) -> DataFrame | None:
        """Build the dimensions, then the fact and quarantine tables.

        The fact increment is staged once and reused for the quarantine. If the quarantine's lookback starts earlier
        (e.g. when it is empty), it reads rejected rows directly, which is much cheaper than fully staging those days.

        Returns the staged transactions if all transactions were staged, otherwise None.
        """
        fact_start, quarantine_start = (
            self._start(self.warehouse.table(name)) for name in _MERGED_TABLES
        )
        staged_df, _ = run_in_parallel(
            self.spark,
            partial(self._stage_since, fact_start, scratch_folder),
            self.dimensions,
        )
        can_reuse = (
            fact_start is None
            or quarantine_start is not None
            and quarantine_start >= fact_start
        )
        run_in_parallel(
            self.spark,
            partial(self.fact, staged_df),
            partial(self.quarantine, staged_df if can_reuse else None),
        )
        return None if fact_start else staged_df

    def star_schema(self) -> None:
        """Build the dimensions and the fact table, skipping the quarantine and tests."""
        self.dimensions()
        self.fact()

    def dimensions(self) -> None:
        """Incrementally update the customer history and dimension, and overwrite the other three dimensions."""
        run_in_parallel(
            self.spark,
            self.customer_dimension,
            self.branch_dimension,
            self.calendar,
            self.rate_dimension,
        )

    def customer_dimension(self) -> None:
        with self._building("snap_customers") as history:
            update_customer_history(history, self.raw.customers)
        with self._building("dim_customer") as table:
            update_customer_dimension(table, history)

    def branch_dimension(self) -> None:
        with self._building("dim_branch") as table:
            table.replace(star.branch_dimension(self.raw.branches))

    def calendar(self) -> None:
        with self._building("dim_date") as table:
            if not table.exists() or _get_stored_calendar(table) != self._calendar:
                table.replace(
                    star.build_date_dimension(self.spark, self._calendar),
                    calendar=str(self._calendar),
                )

    def rate_dimension(self) -> None:
        with self._building("dim_exchange_rate") as table:
            table.replace(star.rate_dimension(self.rates))

    def fact(self, staged_df: DataFrame | None = None) -> None:
        """Upsert the increment into the fact table using the stored dimensions. Reuses ``staged_df`` if provided."""
        with self._building("fact_transactions") as table, create_scratch_folder(
            self.spark
        ) as scratch_folder:
            if not self._is_rebuilt(table):
                self.follow_dimensions()
            raw_df = self._raw_since(self._start(table))
            if staged_df is None:
                increment_df = staged_transactions(
                    raw_df, self.rates, self.today, scratch_folder
                )
            else:
                increment_df = self._within_lookback(table, staged_df)
            fact_df = star.build_fact_rows(
                increment_df, self.stored_dimensions(), self.now, raw_df, table.gather
            )
            self._merge(table, fact_df, gathered=True, **self._dimension_state())

    def follow_dimensions(
        self, unknown_customers_too: bool = False
    ) -> DataFrame | None:
        """Re-key existing fact rows, regardless of age, after a calendar change or a customer history restatement.

        The fact table's metadata records the dimension state it was last synced to, so an interrupted run is recovered
        by the next one. If customer keys were re-resolved, returns the IDs of the updated fact rows.
        """
        fact_table = self.warehouse.table("fact_transactions")
        current_state = self._dimension_state()
        synced_state = fact_table.version().notes
        rekeyed_ids_df = None
        if (
            unknown_customers_too
            or synced_state.get("restatements", 0) != current_state["restatements"]
        ):
            dim_customer_df = self.warehouse.read("dim_customer")
            rekeyed_ids_df = rekey_customers(
                fact_table,
                self.raw.transactions,
                dim_customer_df,
                unknown_customers_too,
            )
        if not synced_state.items() >= current_state.items():
            rekey_dates(
                fact_table,
                _get_stored_calendar(fact_table),
                star.Calendar.parse(current_state["calendar"]),
            )
            fact_table.annotate(**current_state)
        return rekeyed_ids_df

    def quarantine(self, staged_df: DataFrame | None = None) -> None:
        """Upsert the increment's rejected rows into the quarantine. Entries remain even after the source is fixed."""
        with self._building("transactions_rejected") as table:
            if staged_df is None:
                increment_df = get_rejected_transactions(
                    self._raw_since(self._start(table)), self.today
                )
            else:
                increment_df = self._within_lookback(table, staged_df)
            self._merge(table, star.quarantine_rows(increment_df, self.now))

    def tests(self, staged_df: DataFrame | None = None) -> DataFrame:
        """Run all 71 data quality tests against the full tables and persist the results."""
        return self.warehouse.write_report(
            "test_results", suites.run_all_tests(self.models(staged_df), self.today)
        )

    def failures(self, staged_df: DataFrame | None = None) -> DataFrame:
        """Return the rows or values that fail a uniqueness, not-null, accepted-values or referential integrity test."""
        models = self.models(staged_df)
        return list_failures(models, suites.column_expectations(models), MODEL_KEYS)

    def models(self, staged_df: DataFrame | None = None) -> dict[str, DataFrame]:
        """Return the staging views and stored tables by name. If provided, ``staged_df`` must hold all transactions."""
        if staged_df is None:
            staged_df = staged_transactions(
                self.raw.transactions, self.rates, self.today
            )
        views = {
            "stg_transactions": staged_df,
            "stg_customers": stage_customers_prefiltered(self.raw.customers),
            "stg_branches": staged_branches(self.raw.branches),
        }
        return views | {
            name: self.warehouse.read(name) for name in MODEL_KEYS if name not in views
        }

    def stored_dimensions(self) -> dict[str, DataFrame]:
        return {name: self.warehouse.read(name) for name in star.DIMENSION_KEYS}

    def _stage_since(
        self, start: datetime | None, scratch_folder: str | None
    ) -> DataFrame:
        with self._recording("stg_transactions", "stg_customers", "stg_branches"):
            folder = scratch_folder or create_scratch_folder(self.spark).path
            return staged_transactions(
                self._raw_since(start), self.rates, self.today, folder
            )

    def _stage_all(self, scratch_folder: str) -> DataFrame:
        return staged_transactions(
            self.raw.transactions, self.rates, self.today, scratch_folder
        )

    def _raw_since(self, start: datetime | None) -> DataFrame:
        if start not in self._increments:
            self._increments[start] = get_increment_since(
                self._loads_since(start), start
            )
        return self._increments[start]

    def _dimension_state(self) -> dict[str, object]:
        restatements = (
            self.warehouse.table("dim_customer").version().notes["restatements"]
        )
        return {
            "restatements": restatements,
            "calendar": str(_get_stored_calendar(self.warehouse.table("dim_date"))),
        }

    def _is_rebuilt(self, table: Table) -> bool:
        return self.policy.full_refresh or not table.exists()

    def _start(self, table: Table) -> datetime | None:
        """Return the start of this run's lookback window for ``table``, or None for a full load."""
        if self._is_rebuilt(table):
            return None
        if table.name not in self._starts:
            watermark_cap = self.now if self.policy.cap_watermark else None
            self._starts[table.name] = get_lookback_start(
                table.read(), self.policy.lookback, watermark_cap
            )
        return self._starts[table.name]

    def _within_lookback(self, table: Table, staged_df: DataFrame) -> DataFrame:
        start = self._start(table)
        return staged_df.filter(col("updated_at") >= start) if start else staged_df

    def _merge(
        self,
        table: Table,
        rows: DataFrame,
        gathered: bool = False,
        **rebuild_metadata: object,
    ) -> None:
        if self._is_rebuilt(table):
            table.replace(rows, gathered=gathered, **rebuild_metadata)
            return
        with create_scratch_folder(self.spark) as scratch_folder:
            upsert(
                table,
                rows,
                TRANSACTIONS.key,
                work_folder=scratch_folder,
                gathered=gathered,
            )

    @contextmanager
    def _building(self, model_name: str) -> Iterator[Table]:
        with self._recording(model_name):
            yield self.warehouse.table(model_name)

    @contextmanager
    def _recording(self, *model_names: str) -> Iterator[None]:
        self.statuses.update(dict.fromkeys(model_names, "error"))
        yield
        self.statuses.update(dict.fromkeys(model_names, "success"))


def run_daily_pipeline(
    warehouse: Warehouse,
    landing_folder: str,
    rates: DataFrame,
    now: datetime,
    start_date: date = date.min,
    policy: MergePolicy = INCREMENTAL,
) -> tuple[list[FileOutcome], BuildResult]:
    """Load new landing files dropped on or after ``start_date``, then build and test the marts."""
    outcomes = load_landing(warehouse, landing_folder, start_date)
    return outcomes, Build.of(warehouse, now, policy, rates).run()


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct key count of each model in the last build.

    For keys with unique and not-null tests, the counts are reused from the test results.
    """
    tested_keys = [
        f"{name}.{key}"
        for name, key in MODEL_KEYS.items()
        if name not in _VERSIONED_TABLES
    ]
    tested_counts_df = (
        warehouse.report("test_results")
        .read()
        .filter(
            concat_ws(".", "model", "column_name").isin(tested_keys)
            & col("test").isin("unique", "not_null")
        )
        .groupBy("model")
        .agg(
            F.sum("suspect_rows"),
            F.sum(when(col("test") == "unique", col("suspect_values"))),
        )
    )
    versioned_count_dfs = (
        warehouse.read(name).agg(
            lit(name), count("*"), count_distinct(MODEL_KEYS[name])
        )
        for name in _VERSIONED_TABLES
    )
    return reduce(DataFrame.union, versioned_count_dfs, tested_counts_df).toDF(
        "table_name", "row_count", "distinct_keys"
    )


def _get_stored_calendar(table: Table) -> star.Calendar:
    serialized_calendar = table.version().notes.get("calendar")
    return (
        star.Calendar.parse(serialized_calendar)
        if serialized_calendar
        else star.Calendar()
    )
