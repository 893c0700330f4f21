"""Counting and scoring for additive models, which sum weights over a text's keys, such as words or byte n-grams.

A model's weight table grows with the corpus and is never pruned. A bounded number of the most frequent keys are
broadcast for map-side lookup. The remaining rare keys are joined, so every key contributes its exact weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
)

from tillhouse.llm.arrays import iter_values, iter_chunks
from tillhouse.llm.columns import text_or_empty
from tillhouse.sources.scratch import materialize

KeyExtractor = Callable[[bytes], np.ndarray]

_KEYS_PER_CHUNK = 1 << 20

# A task merges its buffered counts when they exceed this limit, and flushes them if still above half the limit.
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class AdditiveModel:
    """A model that scores a text by summing the weights of its keys.

    ``keys_of`` extracts one or more 64-bit keys from a UTF-8 text. ``weights`` is a materialized table with one row
    per ``key`` in the corpus being scored, holding its corpus frequency (``uses``) and the double columns to sum.
    """

    keys_of: KeyExtractor
    weights: DataFrame

    @property
    def terms(self) -> list[str]:
        return [name for name in self.weights.columns if name not in ("key", "uses")]


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count occurrences of each ``key`` in all documents (``uses``) and in training documents (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for counts in _count_keys_by_chunk(batches, extract_keys):
            buffer.append(counts)
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches(1 << 16)
        if buffer:
            yield from _merge_counts(buffer).to_batches(1 << 16)

    texts = docs.select(
        _utf8_text().alias("text"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, "key long, uses long, trained long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
    )


def sum_weights(
    docs: DataFrame, *models: AdditiveModel, broadcast_keys: int = 1_000_000
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and each model's weight columns summed over the text's keys.

    At most ``broadcast_keys`` rows of each model are broadcast. This affects performance, not the result.
    """
    thresholds = [
        _find_broadcast_threshold(model.weights, broadcast_keys) for model in models
    ]
    aliases = [f"part_{i}" for i in range(len(models))]
    common_sums = (
        _sum_common_keys(*args).alias(name)
        for name, *args in zip(aliases, models, thresholds, strict=True)
    )
    # doc_id may be null or duplicated, so add a surrogate key. Materialize it to keep it stable across task retries.
    keyed = materialize(
        docs.select("doc_id", *common_sums).withColumn(
            "number", monotonically_increasing_id()
        )
    )

    scored, totals = keyed, []
    for name, model, threshold in zip(aliases, models, thresholds, strict=True):
        # This join has no hot keys: every key in it is less frequent than any broadcast key.
        rare_keys = keyed.select("number", explode(f"{name}.rare_keys").alias("key"))
        rare_weights = rare_keys.join(
            model.weights.where(col("uses") < threshold), "key"
        )
        rare_sums = rare_weights.groupBy("number").agg(
            *(F.sum(term).alias(term) for term in model.terms)
        )
        scored = scored.join(rare_sums, "number", "left")
        totals += [
            (col(name)[term] + coalesce(term, lit(0.0))).alias(term)
            for term in model.terms
        ]
    return scored.select("doc_id", *totals)


def _utf8_text() -> Column:
    return text_or_empty().cast("binary")


def _count_keys_by_chunk(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor
) -> Iterator[pa.Table]:
    for batch in batches:
        for is_training in (True, False):
            indices = pc.indices_nonzero(
                pc.equal(batch["is_training"], is_training)
            ).to_pylist()
            for chunk, _ in iter_chunks(
                (extract_keys(batch["text"][i].as_py()) for i in indices),
                _KEYS_PER_CHUNK,
            ):
                keys, counts = np.unique(chunk, return_counts=True)
                yield pa.table(
                    {"key": keys, "uses": counts, "trained": counts * is_training}
                )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(counts)
    keys, inverse = np.unique(combined["key"].to_numpy(), return_inverse=True)
    sums = {
        name: np.bincount(inverse, combined[name].to_numpy()).astype(np.int64)
        for name in ("uses", "trained")
    }
    return pa.table({"key": keys, **sums})


def _find_broadcast_threshold(weights: DataFrame, max_keys: int) -> int:
    """Return the smallest power-of-two threshold for which at most ``max_keys`` keys have ``uses >= threshold``."""
    histogram = weights.groupBy(length(F.bin("uses"))).count().collect()
    num_keys = 0
    for bit_length, count in sorted(histogram, reverse=True):
        num_keys += count
        if num_keys > max_keys:
            return 2**bit_length
    return 1


def _sum_common_keys(model: AdditiveModel, min_frequency: int) -> Column:
    """Return a struct of weight sums for keys with ``uses >= min_frequency``, with the other keys in ``rare_keys``."""
    extract_keys, terms = model.keys_of, model.terms
    common = (
        model.weights.where(col("uses") >= min_frequency)
        .select("key", *terms)
        .toArrow()
    )
    broadcast = model.weights.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common.columns]
    )

    def sum_chunk(
        index: pd.Index, keys: np.ndarray, lengths: np.ndarray
    ) -> pa.StructArray:
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        positions = index.get_indexer(keys)
        rare_indices = np.flatnonzero(positions < 0)
        # Missing keys get position -1, which selects the zero appended to each weight column.
        sums = [
            np.add.reduceat(np.append(weights, 0.0)[positions], offsets[:-1])
            for weights in broadcast.value[1:]
        ]
        rare_keys = pa.ListArray.from_arrays(
            rare_indices.searchsorted(offsets).astype(np.int32), keys[rare_indices]
        )
        return pa.StructArray.from_arrays([*sums, rare_keys], [*terms, "rare_keys"])

    @arrow_udf(
        ", ".join([*(f"{term} double" for term in terms), "rare_keys array<long>"])
    )
    def sum_common_keys(texts: pa.Array) -> pa.Array:
        index = pd.Index(broadcast.value[0])
        chunks = iter_chunks(map(extract_keys, iter_values(texts)), _KEYS_PER_CHUNK)
        return pa.concat_arrays(
            [sum_chunk(index, keys, lengths) for keys, lengths in chunks]
        )

    return sum_common_keys(_utf8_text())
