"""Tests for the shuffle volume of warehouse jobs. One full-row shuffle costs 60 to 100 bytes per transaction."""

import shutil
from datetime import timedelta

import pytest
from pyspark.sql.functions import coalesce, col, lit, nullif

from tests.support.comparison import assert_same_frame, values
from tests.support.tables import at, day
from tests.support.traffic import shuffle_traffic, write_month_of_sales
from tillhouse.jobs.build import INCREMENTAL
from tillhouse.jobs.rekey import rekey_customers, rekey_dates
from tillhouse.jobs.repair import repair_marts
from tillhouse.operators import expectations
from tillhouse.plans.integrity import ambiguous_pair_count
from tillhouse.plans.reconciliation import find_rekeyed_sales
from tillhouse.plans.star import Calendar
from tillhouse.plans.suites import mart_expectations
from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.workspace import create_build
from tillhouse.sources.inputs import Inputs


@pytest.fixture(scope="module")
def month(tmp_path_factory):
    return write_month_of_sales(tmp_path_factory.mktemp("month"))


@pytest.fixture(scope="module")
def built(spark, month, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    create_build(Inputs(spark, month), root, at("05-02 06:00")).marts()
    return root


@pytest.fixture
def next_build(spark, month, built, warehouse):
    shutil.copytree(built, warehouse.root)
    return create_build(
        Inputs(spark, month), warehouse.root, at("05-03 06:00"), INCREMENTAL
    )


def test_incremental_build_with_quality_checks_avoids_full_row_shuffle(
    spark, next_build
):
    with shuffle_traffic(spark) as shuffle_metrics:
        next_build.run()
    assert 0 < shuffle_metrics.bytes_per_sale < 60


def test_repair_of_consistent_fact_reports_no_changes_and_avoids_full_row_shuffle(
    spark, next_build
):
    with shuffle_traffic(spark) as shuffle_metrics:
        assert repair_marts(next_build).count() == 0
    assert 0 < shuffle_metrics.bytes_per_sale < 60


def test_customer_rekey_and_its_report_shuffle_only_affected_rows(
    spark, next_build, warehouse
):
    fact = warehouse.table("fact_transactions")
    history_df = warehouse.read("snap_customers")
    customer_sk = fact.read().first().customer_sk
    affected_rows = (
        fact.read()
        .filter(col("customer_sk") == customer_sk)
        .orderBy("transaction_id")
        .collect()
    )
    fact.replace(
        fact.read().withColumn(
            "customer_sk", coalesce(nullif("customer_sk", lit(customer_sk)), lit(-1))
        )
    )
    before_df = fact.read()
    with shuffle_traffic(spark) as shuffle_metrics:
        rekeyed = rekey_customers(
            fact, next_build.raw.transactions, warehouse.read("dim_customer")
        )
        assert len(
            find_rekeyed_sales(
                before_df, history_df, fact.read(), history_df, rekeyed
            ).collect()
        ) == len(affected_rows)
    assert (
        fact.read()
        .filter(col("customer_sk") == customer_sk)
        .orderBy("transaction_id")
        .collect()
        == affected_rows
    )
    assert fact.read().count() == before_df.count()
    assert 0 < shuffle_metrics.bytes_per_sale < 30


def test_ambiguous_pair_count_does_not_shuffle_transactions_of_customers_without_conflicts(
    spark, month
):
    with shuffle_traffic(spark) as shuffle_metrics:
        assert (
            ambiguous_pair_count(Inputs(spark, month).read_raw())
            .first()
            .ambiguous_pairs
            == 0
        )
    assert 0 < shuffle_metrics.bytes_per_sale < 2


def test_table_rewrite_and_reclaim_do_not_shuffle(spark, next_build, warehouse):
    fact = warehouse.table("fact_transactions")
    row_count = fact.read().count()
    with shuffle_traffic(spark) as shuffle_metrics:
        for _ in range(2):
            fact.replace(fact.read_to_copy(), gathered=True)
        assert fact.reclaim(timedelta(0)) > 0
    assert fact.read().count() == row_count
    assert shuffle_metrics.bytes_per_sale == 0


def test_merge_does_not_shuffle_unchanged_rows(spark, month, warehouse):
    with shuffle_traffic(spark) as shuffle_metrics:
        QUERIES["merge_fact_incremental"](spark, month, warehouse.root).count()
    assert 0 < shuffle_metrics.bytes_per_sale < 70


def test_fact_and_quarantine_reconciliation_adds_little_shuffle_overhead(
    spark, month, warehouse
):
    with shuffle_traffic(spark) as shuffle_metrics:
        QUERIES["check_quarantine_mirror"](spark, month, warehouse.root).count()
    assert 0 < shuffle_metrics.bytes_per_sale < 80


def test_landing_to_marts_shuffles_full_rows_only_once(spark, month, warehouse):
    with shuffle_traffic(spark) as shuffle_metrics:
        QUERIES["run_landing_to_marts"](spark, month, warehouse.root).count()
    assert 0 < shuffle_metrics.bytes_per_sale < 100


def test_initial_build_with_quality_checks_shuffles_full_rows_only_once(
    spark, month, warehouse
):
    with shuffle_traffic(spark) as shuffle_metrics:
        QUERIES["run_daily_warehouse_build"](spark, month, warehouse.root).count()
    assert 0 < shuffle_metrics.bytes_per_sale < 100


def test_list_failures_avoids_full_shuffle_of_valid_keys(spark, next_build, warehouse):
    suites = mart_expectations(next_build.stored_dimensions())
    models = {name: warehouse.read(name) for name in suites}
    key_columns = dict.fromkeys(suites, "transaction_id")
    with shuffle_traffic(spark) as shuffle_metrics:
        assert expectations.list_failures(models, suites, key_columns).collect() == []
    assert 0 < shuffle_metrics.bytes_per_sale < 25


def test_mart_expectations_avoid_full_shuffle_of_valid_keys(
    spark, next_build, warehouse
):
    suites = mart_expectations(next_build.stored_dimensions())
    with shuffle_traffic(spark) as shuffle_metrics:
        results = expectations.run_expectations(
            {name: warehouse.read(name) for name in suites}, suites
        ).collect()
    assert [result.passed for result in results] == [True] * 23
    assert 0 < shuffle_metrics.bytes_per_sale < 25


def test_fact_build_shuffles_full_rows_only_once(spark, month, warehouse):
    with shuffle_traffic(spark) as shuffle_metrics:
        QUERIES["build_fact_transactions"](spark, month, warehouse.root).count()
    assert 0 < shuffle_metrics.bytes_per_sale < 60


def test_rekey_dates_applies_calendar_change_without_a_shuffle(spark, next_build):
    fact = next_build.warehouse.table("fact_transactions")
    calendar_without_april = Calendar(last=day("03-31"))
    original_df = fact.read()
    rekey_dates(fact, Calendar(), calendar_without_april)
    assert values(fact.read().select("date_sk").distinct()) == [-1]
    with shuffle_traffic(spark) as shuffle_metrics:
        rekey_dates(fact, calendar_without_april, Calendar())
    assert_same_frame(fact.read(), original_df)
    assert shuffle_metrics.bytes_per_sale == 0
