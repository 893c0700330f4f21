"""Tests for the physical plan properties that determine whether a query scales to much larger inputs."""

import inspect
import traceback
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.plans import get_plan_details, get_formatted_plan, count_shuffles
from tests.support.tables import at, make_transaction, write_tables
from tillhouse.plans.transactions import get_increment_since
from tillhouse.queries import incidents, monitoring, staging
from tillhouse.queries.catalog import QUERIES
from tillhouse.sources.inputs import Inputs

READ_ONLY_QUERIES = [
    query
    for query in QUERIES.values()
    if "output_dir" not in inspect.signature(query).parameters
]

WRITE_QUERIES = [query for query in QUERIES.values() if query not in READ_ONLY_QUERIES]

FORBIDDEN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_read_only_plans_have_no_cross_joins_or_python_execution(spark, data, query):
    plan = get_formatted_plan(query(spark, data["awkward"]))
    for operator in (*FORBIDDEN_OPERATORS, "ExistingRDD"):
        assert operator not in plan


def test_write_plans_have_no_cross_joins_or_python_execution(spark, data, monkeypatch):
    """The jobs run concurrently, so each write is identified by its call stack."""
    writes = []
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        plan = get_formatted_plan(df)
        callers = [call.name for call in traceback.extract_stack(limit=8)]
        writes.append(
            (
                callers,
                [operator for operator in FORBIDDEN_OPERATORS if operator in plan],
            )
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda query: query(spark, data["awkward"]), WRITE_QUERIES))
    assert len(writes) >= len(WRITE_QUERIES)
    assert [(callers, forbidden) for callers, forbidden in writes if forbidden] == []


def test_deduplication_uses_partial_aggregation_and_a_single_shuffle(spark, data):
    staged_df = staging.stage_customers(spark, data["sample"])
    assert count_shuffles(staged_df) == 1
    assert "partial_max" in get_formatted_plan(staged_df)


def test_unused_columns_are_pruned_from_scan(spark, data):
    read_schema = get_plan_details(
        incidents.measure_late_arrivals(spark, data["sample"]), "ReadSchema"
    )
    assert "updated_at" in read_schema
    assert "amount" not in read_schema and "source_file" not in read_schema


def test_updated_at_filter_is_pushed_down_to_parquet_scan(spark, data):
    pushed_filters = get_plan_details(
        monitoring.show_daily_arrivals(spark, data["sample"]), "PushedFilters"
    )
    assert "GreaterThanOrEqual(updated_at,2026-05-20 12:00:00)" in pushed_filters


def test_incremental_read_pushes_down_source_file_filter(spark, tmp_path):
    rows = [
        make_transaction("old"),
        make_transaction("odd", updated_at="n/a"),
        make_transaction("new", "05-20", "05-20", "05-21"),
    ]
    raw_df = Inputs(spark, write_tables(tmp_path, raw_transactions=rows)).read(
        "raw_transactions"
    )
    pushed_filters = get_plan_details(
        get_increment_since(raw_df, at("05-18")), "PushedFilters"
    )
    assert "EqualTo(source_file,landing/2026/05/21/transactions.csv)" in pushed_filters
