"""Score documents with a byte-level prediction by partial matching (PPM) language model, pretrained on the corpus.

See Moffat, "Implementing the PPM Data Compression Scheme" (1990). Each byte is coded in the longest context in which it
was observed. Each longer context costs an escape, weighted by its number of distinct bytes (method C), and the bytes it
predicted are excluded from shorter contexts. Below the empty context, all remaining bytes are equally likely.

The context trie is distributed. Its base levels (contexts of up to two bytes) are inherently small and are broadcast to
every task. The subtries below them are partitioned across the cluster, and each computes its own n-grams' code lengths.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from tillhouse.llm.additive import AdditiveModel, count_keys, sum_weights
from tillhouse.llm.arrays import split_lowercase_words
from tillhouse.llm.joins import get_shuffle_partitions
from tillhouse.llm.unigram import train_unigram_model
from tillhouse.sources.scratch import materialize

# These two bytes never occur in UTF-8. The first pads the start of a text and is the only byte that is never predicted.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 255

# Contexts shorter than this form the base levels, which therefore hold fewer than 256 ** 3 counts.
_BASE_LEVELS = 3

_NGRAMS_PER_TASK = 500_000


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    broadcast_keys: int = 1_000_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Returns ``doc_id``, the PPM log10 probability ``score`` and its ``bits_per_byte``, plus ``n_tokens``, ``n_known``,
    ``train_tokens`` and ``base_score`` from ``train_unigram_model``. Both models use the same normalized text: words
    with A-Z lowercased, joined by single spaces and followed by an end marker.

    A null text is treated as empty, leaving only the end marker. Long texts are not truncated. Duplicate rows are
    trained on and returned once per occurrence, regardless of id. A null ``is_training`` counts as false, and without
    training rows all bytes are equally likely. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    baseline, train_tokens = train_unigram_model(docs, is_training)
    totals = sum_weights(
        docs,
        baseline,
        train_ppm_model(docs, is_training, order),
        broadcast_keys=broadcast_keys,
    )
    return totals.select(
        "doc_id",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def train_ppm_model(
    docs: DataFrame, is_training: Column, order: int = 4
) -> AdditiveModel:
    """Train a model for scoring ``docs``, with contexts of up to ``order`` bytes and terms ``bits`` and ``n_bytes``."""
    if not _BASE_LEVELS <= order <= 6:
        raise ValueError(f"the order must be from {_BASE_LEVELS} to 6")
    counts = materialize(count_keys(docs, partial(_ngrams, order=order), is_training))
    base_levels = docs.sparkSession.sparkContext.broadcast(
        [tuple(level) for level in _build_base_levels(counts)]
    )

    def compute_code_lengths(subtries: pa.Table) -> pa.Table:
        ngrams = subtries["key"].to_numpy()
        train_counts = subtries["trained"].to_numpy()
        levels = _extend_levels(
            [_ContextLevel(*level) for level in base_levels.value],
            ngrams[train_counts > 0],
            train_counts[train_counts > 0],
            order,
        )
        return subtries.select(["key", "uses"]).append_column(
            "bits", [_code_lengths(levels, ngrams)]
        )

    num_groups = max(
        8 * get_shuffle_partitions(docs), counts.count() // _NGRAMS_PER_TASK
    )
    subtrie_key = shiftright("key", 8).bitwiseAND(_byte_mask(_BASE_LEVELS))
    bucketed = counts.withColumn("group", pmod(xxhash64(subtrie_key), lit(num_groups)))
    weights = materialize(
        bucketed.groupBy("group").applyInArrow(
            compute_code_lengths, "key long, uses long, bits double"
        )
    )
    return AdditiveModel(
        partial(_ngrams, order=order), weights.withColumn("n_bytes", lit(1.0))
    )


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length, in sorted arrays. An n-gram packs a context and its next byte into an int."""

    ngrams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Per context, the total count of its predicted bytes in the next shorter context. An escape excludes this count there.
    excluded: np.ndarray


def _ngrams(text: bytes, order: int) -> np.ndarray:
    """Encode each byte of the normalized text, including the end marker, with the ``order`` bytes before it."""
    symbols = b" ".join(split_lowercase_words(text)) + _END
    windows = np.ndarray(len(symbols), ">i8", _START * 7 + symbols, strides=1)
    return windows & _byte_mask(order + 1)


def _byte_mask(num_bytes: int) -> int:
    return 256**num_bytes - 1


def _build_base_levels(counts: DataFrame) -> list[_ContextLevel]:
    ngram = col("key").bitwiseAND(_byte_mask(_BASE_LEVELS))
    base_counts = (
        counts.filter("trained > 0").groupBy(ngram).agg(F.sum("trained")).toArrow()
    )
    return _extend_levels(
        [], base_counts[0].to_numpy(), base_counts[1].to_numpy(), _BASE_LEVELS - 1
    )


def _extend_levels(
    levels: list[_ContextLevel],
    full_ngrams: np.ndarray,
    full_counts: np.ndarray,
    order: int,
) -> list[_ContextLevel]:
    """Extend ``levels`` up to contexts of ``order`` bytes by aggregating the counts of the full-length n-grams."""
    for length in range(len(levels), order + 1):
        ngrams, ngram_indices = np.unique(
            full_ngrams & _byte_mask(length + 1), return_inverse=True
        )
        counts = np.bincount(ngram_indices, full_counts)
        contexts, context_indices, distinct = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        lower_order_counts = (
            _look_up(ngrams & _byte_mask(length), levels[-1].ngrams, levels[-1].counts)[
                0
            ]
            if levels
            else counts
        )
        totals = np.bincount(context_indices, counts)
        excluded = np.bincount(context_indices, lower_order_counts)
        levels = [
            *levels,
            _ContextLevel(ngrams, counts, contexts, totals, distinct, excluded),
        ]
    return levels


def _code_lengths(levels: list[_ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including escapes."""
    probability = np.ones(len(ngrams))
    is_pending = np.ones(len(ngrams), bool)
    excluded_total = excluded_distinct = np.zeros(len(ngrams))
    for length, level in reversed(list(enumerate(levels))):
        suffixes = ngrams & _byte_mask(length + 1)
        (count,) = _look_up(suffixes, level.ngrams, level.counts)
        total, distinct, excluded = _look_up(
            suffixes >> 8, level.contexts, level.totals, level.distinct, level.excluded
        )
        escape_count = distinct - excluded_distinct
        # A context that predicts no new bytes is skipped with no escape cost.
        has_cost = is_pending & (escape_count > 0)
        probability[has_cost] *= (
            np.where(count > 0, count, escape_count)[has_cost]
            / (total - excluded_total + escape_count)[has_cost]
        )
        is_pending &= count == 0
        excluded_total = excluded
        excluded_distinct = distinct
    probability[is_pending] /= _ALPHABET_SIZE - excluded_distinct[is_pending]
    return -np.log2(probability)


def _look_up(
    query_keys: np.ndarray, sorted_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up ``query_keys`` in ``sorted_keys`` and return the matching values of ``columns``, or zero if missing."""
    if not len(sorted_keys):
        return [np.zeros(len(query_keys)) for _ in columns]
    indices = np.minimum(sorted_keys.searchsorted(query_keys), len(sorted_keys) - 1)
    return [
        np.where(sorted_keys[indices] == query_keys, column[indices], 0)
        for column in columns
    ]
