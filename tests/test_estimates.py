"""Tests comparing sketch-based approximations with exact results."""

import math

import pytest

from tests.support.comparison import run_sql, values
from tests.support.environment import DATA_SETS, get_sample_dir
from tillhouse.queries import monitoring
from tillhouse.queries import shared_sql as sql


@pytest.fixture(params=[*DATA_SETS, "large"])
def folder(request, data):
    return data.get(request.param) or get_sample_dir("sf0.1")


def query_exact_rows(input_dir, query):
    return [tuple(row.values()) for row in run_sql(input_dir, query).to_pylist()]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    loads = query_exact_rows(
        folder,
        f"SELECT load_day, list(transaction_id), list(customer_id) FROM {sql.TRANSACTION_VERSIONS} GROUP BY 1 ORDER BY 1",
    )
    seen_transaction_ids = set()
    seen_customer_ids = set()
    estimates = values(monitoring.approx_distinct_keys_by_load(spark, folder))
    for estimate, (load_day, transaction_ids, customer_ids) in zip(
        estimates, loads, strict=True
    ):
        customer_ids = set(customer_ids) - {None}
        seen_transaction_ids.update(transaction_ids)
        seen_customer_ids.update(customer_ids)
        assert estimate[:2] == (load_day, len(transaction_ids))
        exact_counts = (
            len(set(transaction_ids)),
            len(customer_ids),
            len(seen_transaction_ids),
            len(seen_customer_ids),
        )
        assert estimate[2:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_percentiles_are_within_rank_error_tolerance(spark, folder):
    delay_expr = sql.hours_between("updated_ts", "ingestion_ts")
    delays_by_channel_sql = f"""
        SELECT coalesce(channel, 'UNKNOWN'), list_sort(list({delay_expr}))
        FROM {sql.TRANSACTION_VERSIONS} WHERE updated_ts IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    estimates = values(monitoring.approx_delivery_delay_percentiles(spark, folder))
    for (channel, n, *percentiles), (exact_channel, delays) in zip(
        estimates, query_exact_rows(folder, delays_by_channel_sql), strict=True
    ):
        assert (channel, n) == (exact_channel, len(delays))
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n) + 1, n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_detects_all_hot_keys_and_excludes_rare_keys(spark, folder):
    foreign_keys_sql = (
        "raw_transactions UNPIVOT (id FOR name IN (customer_id, branch_id))"
    )
    exact_counts = {
        (name, id_): n
        for name, id_, n in query_exact_rows(
            folder, f"SELECT name, id, count(*) FROM {foreign_keys_sql} GROUP BY ALL"
        )
    }
    ((total_rows,),) = query_exact_rows(folder, "SELECT count(*) FROM raw_transactions")
    estimated_counts = {
        (name, id_): n
        for name, id_, n in values(monitoring.approx_hot_reference_keys(spark, folder))
    }
    assert set(estimated_counts) >= {
        key for key, row_count in exact_counts.items() if row_count >= 0.01 * total_rows
    }
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[key]) <= math.ceil(0.005 * total_rows)
