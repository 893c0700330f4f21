"""Shuffle metrics for Spark jobs, and one-month sales datasets large enough to make the metrics meaningful."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from uuid import uuid4

from pyspark.sql import SparkSession

from tests.support.tables import (
    at,
    make_branch,
    make_customer,
    make_rate,
    make_transaction,
    write_tables,
)
from tillhouse.plans.suites import ACCEPTED_VALUES

SALES_COUNT = 40_000


@dataclass
class ShuffleMetrics:
    """Shuffle rows and bytes written by the jobs in a ``with`` block, divided by ``SALES_COUNT``."""

    rows_per_sale: float = 0
    bytes_per_sale: float = 0


@contextmanager
def shuffle_traffic(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.rows_per_sale += stage.shuffleWriteRecords() / SALES_COUNT
        metrics.bytes_per_sale += stage.shuffleWriteBytes() / SALES_COUNT


def write_month_of_sales(input_dir: Path) -> str:
    """Write synthetic input tables with April sales for 50 customers, with 1% of the sales duplicated."""
    rng = Random(0)
    categorical_columns = (
        "payment_method",
        "transaction_status",
        "channel",
        "merchant_category",
        "device_type",
    )

    def make_sale(index: int) -> dict:
        sold_at = f"04-{1 + index * 30 // SALES_COUNT:02} {rng.randrange(24):02}:{rng.randrange(60):02}"
        overrides = {
            column: rng.choice(ACCEPTED_VALUES[column])
            for column in categorical_columns
        }
        amount = Decimal(rng.randrange(-5, 1000))
        return make_transaction(
            f"T{index:06}",
            sold_at,
            sold_at,
            customer_id=f"C{index % 50}",
            amount=amount,
            **overrides,
        )

    sales = list(map(make_sale, range(SALES_COUNT)))
    return write_tables(
        input_dir,
        raw_transactions=sales + sales[::100],
        raw_customers=[make_customer(f"C{index}", "03-01") for index in range(50)],
        raw_branches=[make_branch("B1")],
        exchange_rates=[make_rate("USD", "01-01", 100)],
    )


def write_month_of_many_customers(input_dir: Path) -> str:
    """Write synthetic input tables: about ten sales per customer, timestamped to the second and updated within two days."""
    rng, num_customers = Random(0), SALES_COUNT // 10

    def make_sale(index: int) -> dict:
        sold_at = at("04-01") + timedelta(
            days=index * 30 // SALES_COUNT, seconds=rng.randrange(86_400)
        )
        timestamps = (
            f"{ts:%m-%d %H:%M:%S}"
            for ts in (sold_at, sold_at + timedelta(seconds=rng.randrange(172_800)))
        )
        amount = Decimal(rng.randrange(-5, 1000))
        return make_transaction(
            f"T{index:06}",
            *timestamps,
            customer_id=f"C{rng.randrange(num_customers)}",
            amount=amount,
        )

    def make_customer_version(index: int, loaded: str) -> dict:
        return make_customer(
            f"C{index}", loaded, email=f"{rng.randbytes(20).hex()}@example.com"
        )

    customer_updates = [
        make_customer_version(index, "04-15") for index in range(0, num_customers, 20)
    ]
    return write_tables(
        input_dir,
        raw_transactions=list(map(make_sale, range(SALES_COUNT))),
        raw_customers=[
            make_customer_version(index, "03-01") for index in range(num_customers)
        ]
        + customer_updates,
        raw_branches=[make_branch("B1")],
        exchange_rates=[make_rate("USD", "01-01", 100)],
    )
