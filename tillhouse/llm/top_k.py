"""Exact top-k search by inner product, using the threshold algorithm over sorted per-dimension lists.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (PODS 2001). Each list is scanned in
descending order for a positive query component and ascending order for a negative one, and every row seen is fully
scored. The query's inner product with the values at the current depth is an upper bound on the score of any unseen
row, so the search stops once the k-th best score exceeds that bound.

Vectors and queries are hash-partitioned into blocks of bounded size. Each task searches one vector block for one query
block and emits only the top k results per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

_MAX_SCORE = 2**63 - 2
_NO_SCORE = -_MAX_SCORE - 1

_QUERY_BATCH_SIZE = 512


def search_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    scale: float = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding`` columns. Each component x is quantized to floor(``scale`` * x), so
    scores are integers and do not depend on summation order. A query never matches its own id. Ties go to the smaller
    id, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the greatest vector. Scores are clamped just inside the range of a long.
    Other columns are ignored. Empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors_df, queries_df = materialize(
        _get_valid_vectors(vectors_df, scale)
    ), materialize(_get_valid_vectors(queries_df, scale))
    num_vector_blocks, num_query_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (vectors_df, queries_df)
    )

    def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_tile(vector_table, query_table, k, scale)

    tile_cols = "vector_block", "query_block"
    tiled_vectors_df = vectors_df.select(
        "*",
        _block_id(num_vector_blocks).alias(tile_cols[0]),
        _explode_block_ids(num_query_blocks).alias(tile_cols[1]),
    )
    tiled_queries_df = queries_df.select(
        "*",
        _explode_block_ids(num_vector_blocks).alias(tile_cols[0]),
        _block_id(num_query_blocks).alias(tile_cols[1]),
    )
    tiles = tiled_vectors_df.groupBy(*tile_cols).cogroup(
        tiled_queries_df.groupBy(*tile_cols)
    )
    results_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """A block of integer-valued vectors, with row indices sorted by ascending value for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores, best first, and the number of rows scored for it.

        All queries scan the lists together with a doubling step size, so one matrix product scores each step's new
        rows for all active queries.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        num_scored = np.zeros(len(queries), np.int64)
        # The bound pairs positive components with the descending scan and negative ones with the ascending scan.
        queries_by_sign = np.hstack((queries.clip(min=0), queries.clip(max=0)))
        active = np.arange(len(queries))
        is_seen = np.zeros(len(self._ids), bool)
        depth = 0
        while len(active) and not is_seen.all():
            next_depth = min(2 * depth + 1, len(self._ids))
            rows = self._rows_between(
                depth, next_depth, queries_by_sign[active].any(axis=0)
            )
            rows, depth = rows[~is_seen[rows]], next_depth
            is_seen[rows] = True

            scores = _inner_products(queries[active], self._vectors[rows])
            scores[query_ids[active, None] == self._ids[rows]] = _NO_SCORE
            top_k = _merge_top_k(
                best_ids[active], best_scores[active], self._ids[rows], scores
            )
            best_ids[active], best_scores[active] = top_k
            num_scored[active] += len(rows)

            upper_bounds = _inner_products(
                queries_by_sign[active],
                np.hstack((self._values[-depth], self._values[depth - 1]))[None],
            )
            # An unseen row that ties the k-th score could still win on id.
            active = active[upper_bounds[:, 0] >= best_scores[active, -1]]
        return best_ids, best_scores, num_scored

    def _rows_between(
        self, start_depth: int, end_depth: int, scan_mask: np.ndarray
    ) -> np.ndarray:
        """Return the row indices in a depth range. ``scan_mask`` selects the lists: descending, then ascending."""
        if end_depth == len(self._ids):
            return np.arange(end_depth)
        both_ends = np.hstack(
            (self._rows[::-1][start_depth:end_depth], self._rows[start_depth:end_depth])
        )
        return np.unique(both_ends[:, scan_mask])


def _get_valid_vectors(vectors_df: DataFrame, scale: float) -> DataFrame:
    # NaN sorts above infinity, and a null component makes the whole predicate null.
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    valid_df = vectors_df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_tile(
    vector_table: pa.Table, query_table: pa.Table, k: int, scale: float
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(vector_table) and len(query_table):
        num_dims = max(
            pc.max(pc.list_value_length(table["embedding"])).as_py()
            for table in (vector_table, query_table)
        )
        sorted_lists = SortedLists(*_quantize(vector_table, num_dims, scale))
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
            query_ids, queries = _quantize(
                query_table.slice(start, _QUERY_BATCH_SIZE), num_dims, scale
            )
            ids, scores, _ = sorted_lists.search(query_ids, queries, k)
            query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
            results.append(
                np.stack(
                    (
                        query_ids[query_idx],
                        ids[query_idx, rank_idx],
                        scores[query_idx, rank_idx],
                    )
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _quantize(
    table: pa.Table, num_dims: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    embeddings = table["embedding"].combine_chunks()
    matrix = np.zeros((len(table), num_dims))
    matrix[np.arange(num_dims) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), np.floor(scale * matrix)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if every partial sum fits exactly and Python integers otherwise."""
    max_product = int(np.abs(queries).max(initial=0)) * int(
        np.abs(vectors).max(initial=0)
    )
    if max_product * queries.shape[1] < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(queries) @ to_int(vectors).T)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new ``ids`` and ``scores`` into each query's top k. Scores below the k-th are pruned before sorting."""
    num_queries, k = best_ids.shape
    query_idx, candidate_idx = np.nonzero(scores >= best_scores[:, -1:])
    all_query_idx = np.concatenate((np.repeat(np.arange(num_queries), k), query_idx))
    all_ids = np.concatenate((best_ids.ravel(), ids[candidate_idx]))
    all_scores = np.concatenate((best_scores.ravel(), scores[query_idx, candidate_idx]))
    order = np.lexsort((all_ids, -all_scores, all_query_idx))
    top_idx = order[
        all_query_idx[order].searchsorted(np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return all_ids[top_idx], all_scores[top_idx]
