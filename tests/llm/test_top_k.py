import math
import random

import numpy as np
import pytest

from tests.llm.corpus import collect_rows, with_clashing_columns
from tests.support.comparison import assert_matches_sql, values
from tests.support.environment import get_sample_dir
from tillhouse.llm.queries import threshold_top_k
from tillhouse.llm.queries_sql import NEAREST_VECTORS
from tillhouse.llm.top_k import SortedLists, search_top_k
from tillhouse.sources.literals import create_literal_df


def frame(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    neighbors = []
    for query_id, query in sorted(quantized.items()):
        scores = {
            n: sum(a * b for a, b in zip(query, v, strict=False))
            for n, v in quantized.items()
            if n != query_id
        }
        ranked = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0]))[:k]
        neighbors += [(query_id, rank, *pair) for rank, pair in enumerate(ranked, 1)]
    return neighbors


def test_sample_top_k_matches_reference_sql(spark):
    assert_matches_sql(
        threshold_top_k(spark, get_sample_dir("sf0.01")),
        get_sample_dir("sf0.01"),
        NEAREST_VECTORS,
    )


@pytest.mark.parametrize("block_rows", [40, 1000])
def test_ties_and_duplicates_rank_by_lowest_id_for_any_block_size(spark, block_rows):
    rng = random.Random(0)
    rows = [
        (
            n - 50,
            [0.01, 0.0, -0.01] if n % 3 else [rng.randint(-3, 3) / 256 for _ in "xyz"],
        )
        for n in range(200)
    ]
    vectors_df = frame(spark, rows)
    assert values(
        search_top_k(vectors_df, vectors_df, 4, block_rows=block_rows)
    ) == brute_force_top_k(rows, 4)


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [3e6 + 1 / 256, -0.001]),
        (5, [4e6 + 3 / 256, 1.0]),
    ]
    ignored_rows = [
        valid_rows[0],
        (1, [0.0, 9.0]),
        (None, [1.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
    ]
    vectors_df = with_clashing_columns(frame(spark, valid_rows + ignored_rows))
    assert values(search_top_k(vectors_df, vectors_df, 10)) == brute_force_top_k(
        valid_rows, 10
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    vectors_df = frame(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    assert values(
        search_top_k(vectors_df, vectors_df.filter("vec_id = 1"), 2), "score"
    ) == [2 - 2**63, 2**63 - 2]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df = frame(spark, [])
    single_df = frame(spark, [(1, [1.0])])
    assert [
        collect_rows(search_top_k(*inputs, 3))
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[], [], []]


def test_threshold_terminates_search_early_without_changing_results():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(0, 50, (20_000, 3)))
    queries = np.floor(rng.normal(0, 50, (20, 3)))
    ids, _, scored_counts = SortedLists(np.arange(len(vectors)), vectors).search(
        np.full(20, -1), queries, 5
    )
    assert (ids == np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5]).all()
    assert scored_counts.max() < len(vectors) / 3
