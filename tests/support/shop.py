"""A test warehouse with a landing area for simulating small daily deliveries."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import (
    at,
    make_branch,
    make_customer,
    frame,
    write_landing_file,
    make_rate,
)
from tillhouse.entities import BRANCHES, CUSTOMERS, Entity
from tillhouse.jobs.build import (
    INCREMENTAL,
    BuildResult,
    MergePolicy,
    run_daily_pipeline,
)
from tillhouse.sources.warehouse import Warehouse


class Shop:
    """Pipeline test harness seeded with customer C1 and branch B1 in the landing area and a rate of 100 IDR per USD."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        self.landing = base_dir / "landing"
        self.rates = frame(spark, "exchange_rates", [make_rate("USD", "01-01", 100)])
        self.deliver("05-01", CUSTOMERS, make_customer("C1"))
        self.deliver("05-01", BRANCHES, make_branch("B1"))

    def deliver(self, drop_date: str, entity: Entity, *rows: dict) -> None:
        write_landing_file(self.landing, drop_date, entity.name, entity.columns, *rows)

    def run(self, now: str, policy: MergePolicy = INCREMENTAL) -> BuildResult:
        return run_daily_pipeline(
            self.warehouse, str(self.landing), self.rates, at(now), policy=policy
        )[1]

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.read("fact_transactions")

    @property
    def quarantine(self) -> DataFrame:
        return self.warehouse.read("transactions_rejected")
