"""Bloom filter prefiltering that isolates the few rows that need a shuffle, so the rest can skip it.

The relevant keys are added to a fixed-size Bloom filter, which is broadcast. It returns false positives, increasingly
so as it fills up, so an exact check must follow. Rows with the same key always end up on the same side of a split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

# Filter size in 64-bit words, which caps the broadcast row count. The false positive rate is 5% at ten million keys.
_FILTER_WORDS = 2**20


def fingerprint(*columns: str | Column) -> Column:
    """Return a 40-bit hash that is cheap to shuffle. Different fingerprints imply different values."""
    return shiftrightunsigned(xxhash64(*columns), 24)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``keys_df`` and those whose key is not, without shuffling them."""
    cast_key = col(key).try_cast(rows.schema[key].dataType)
    return _split_by_bloom_filter(
        rows,
        [key],
        _build_bloom_filter(keys_df.select(fingerprint(cast_key).alias("_print"))),
    )


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str], work_folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is definitely unique. Only fingerprints are shuffled.

    If ``work_folder`` is set, the filter is materialized there so it is not rebuilt each time the rows are read.
    """
    bloom_df = _build_duplicate_filter(rows, keys)
    return _split_by_bloom_filter(
        rows, keys, materialize(bloom_df, work_folder) if work_folder else bloom_df
    )


def flag_possible_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``may_repeat`` flag to ``rows``, returning both sides of :func:`split_possible_duplicates` in one pass."""
    joined_df = rows.join(
        broadcast(_build_duplicate_filter(rows, keys)), _might_contain(keys), "left"
    )
    return joined_df.select(*rows.columns, col("_word").isNotNull().alias("may_repeat"))


def _build_duplicate_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _build_bloom_filter(
        rows.groupBy(fingerprint(*keys).alias("_print")).count().filter("count > 1")
    )


def _build_bloom_filter(fingerprints_df: DataFrame) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(col("_print"))
    return fingerprints_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    is_candidate = _might_contain(keys)
    return rows.join(broadcast(bloom_df), is_candidate, "left_semi"), rows.join(
        broadcast(bloom_df), is_candidate, "left_anti"
    )


def _might_contain(keys: Sequence[str]) -> Column:
    word_index, mask = _bloom_word_and_mask(fingerprint(*keys))
    return (word_index == col("_word")) & (bitwise_not("_bits").bitwiseAND(mask) == 0)


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a fingerprint's word index in the filter and the mask of its three bits in that word."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return shiftright(key_hash, 18).bitwiseAND(_FILTER_WORDS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
