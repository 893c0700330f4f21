"""Shuffle size and output tests for warehouse jobs when customers and incremental batches are too large to broadcast."""

import pytest
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tests.support.comparison import assert_same_frame, values
from tests.support.traffic import (
    SALES_COUNT,
    shuffle_traffic,
    write_month_of_many_customers,
)
from tillhouse.operators import asof
from tillhouse.operators.merge import upsert
from tillhouse.plans.customers import staged_customers
from tillhouse.plans.transactions import staged_transactions
from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.workspace import create_build
from tillhouse.session import changed_settings
from tillhouse.sources.inputs import Inputs

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(autouse=True)
def many_customers(monkeypatch):
    monkeypatch.setattr(asof, "BROADCAST_BYTES", 10_000)


@pytest.fixture(scope="module")
def month(tmp_path_factory):
    return write_month_of_many_customers(tmp_path_factory.mktemp("month"))


@pytest.fixture(scope="module")
def built_fact(spark, month, tmp_path_factory):
    build = create_build(Inputs(spark, month), str(tmp_path_factory.mktemp("built")))
    build.star_schema()
    return build.warehouse.table("fact_transactions")


@pytest.fixture
def fact(built_fact, warehouse):
    table = warehouse.table("fact_transactions")
    table.replace(built_fact.read_to_copy(), gathered=True)
    return table


def test_merge_log_across_all_partitions_does_not_shuffle_all_target_keys(spark, fact):
    with changed_settings(spark, NO_BROADCASTS):
        merge_log_df = upsert(
            fact,
            fact.read().filter(col("transaction_id").endswith("00")),
            "transaction_id",
        )
        with shuffle_traffic(spark) as shuffle_metrics:
            assert values(merge_log_df.filter("old_day = new_day"), "action") == [
                "updated"
            ] * (SALES_COUNT // 100)
    assert 0 < shuffle_metrics.bytes_per_sale < 2


def test_upsert_shuffles_only_keys_of_replaced_rows(spark, fact):
    updates_df = (
        fact.read()
        .filter(col("transaction_id").rlike("[02468]$"))
        .withColumn("promo_code", lit("NEW"))
    )
    with changed_settings(spark, NO_BROADCASTS), shuffle_traffic(
        spark
    ) as shuffle_metrics:
        upsert(fact, updates_df, "transaction_id", gathered=True)
    assert tuple(
        fact.read().agg(count("*"), count_if(col("promo_code") == "NEW")).first()
    ) == (SALES_COUNT, SALES_COUNT // 2)
    assert 0 < shuffle_metrics.bytes_per_sale < 40


def test_quarantine_mirror_builds_shuffle_packed_timestamps(spark, month, warehouse):
    with shuffle_traffic(spark) as shuffle_metrics:
        assert (
            QUERIES["check_quarantine_mirror"](spark, month, warehouse.root).count()
            == 0
        )
    assert 0 < shuffle_metrics.bytes_per_sale < 100


def test_staging_for_data_tests_does_not_shuffle_single_record_customers(
    spark, month, warehouse
):
    build = create_build(Inputs(spark, month), warehouse.root)
    build.marts()
    staged_df = build.models()["stg_customers"]
    with shuffle_traffic(spark) as shuffle_metrics:
        assert len(staged_df.collect()) == SALES_COUNT // 10
    assert_same_frame(staged_df, staged_customers(build.raw.customers))
    assert 0 < shuffle_metrics.bytes_per_sale < 3


def test_initial_build_shuffles_current_customer_versions_once(spark, month, warehouse):
    with shuffle_traffic(spark) as shuffle_metrics:
        create_build(Inputs(spark, month), warehouse.root).customer_dimension()
    assert values(
        warehouse.read("snap_customers").groupBy(isnull("valid_to")).count(), "count"
    ) == [200, 4000]
    assert 0 < shuffle_metrics.bytes_per_sale < 9


def test_mart_build_and_data_tests_stay_within_shuffle_budget(spark, month, warehouse):
    with shuffle_traffic(spark) as shuffle_metrics:
        assert (
            QUERIES["run_fact_and_quarantine_tests"](
                spark, month, warehouse.root
            ).count()
            == 23
        )
    assert 0 < shuffle_metrics.bytes_per_sale < 105


def test_fact_build_stays_within_shuffle_budget(spark, month, warehouse):
    with shuffle_traffic(spark) as shuffle_metrics:
        assert (
            QUERIES["build_fact_transactions"](spark, month, warehouse.root).count()
            == SALES_COUNT
        )
    assert 0 < shuffle_metrics.bytes_per_sale < 85


def test_transactions_are_shuffled_once_for_customer_join_and_date_partitioning(
    spark, month, warehouse, tmp_path
):
    build = create_build(Inputs(spark, month), warehouse.root)
    build.dimensions()
    staged_df = staged_transactions(
        build.raw.transactions, build.rates, build.today, str(tmp_path / "work")
    )
    with shuffle_traffic(spark) as shuffle_metrics:
        build.fact(staged_df)
    fact_df = warehouse.read("fact_transactions")
    assert fact_df.filter(col("customer_sk") != -1).count() == SALES_COUNT
    assert len(fact_df.inputFiles()) == 30
    assert 0 < shuffle_metrics.bytes_per_sale < 55


def test_initial_build_does_not_shuffle_single_record_customers(
    spark, month, warehouse
):
    with shuffle_traffic(spark) as shuffle_metrics:
        create_build(Inputs(spark, month), warehouse.root).customer_dimension()
    assert warehouse.read("dim_customer").count() == 4201
    assert 0 < shuffle_metrics.bytes_per_sale < 4
