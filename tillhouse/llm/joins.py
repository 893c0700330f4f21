"""Join helpers for two common cases in corpus processing: skewed keys and highly selective joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_SALT_COLUMN = "_salt"

# Maximum number of 64-bit words in the key bitmap. This bounds the broadcast size regardless of the key count.
_BITMAP_WORDS = 1 << 19


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting the join key to spread skew across tasks.

    The salt is derived from ``salt_by``. Lookup rows are replicated only for the salts that occur with their key, so a
    rare key needs one copy and a hot key one per partition. ``df`` is scanned twice and should be cheap to read.
    """
    salted = df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    replicated_lookup = salted.select(key, _SALT_COLUMN).distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys`` and rows whose key is not.

    Membership is tested with a size-bounded hash bitmap (a single-hash Bloom filter). Only the first result needs an
    exact join to remove false positives, so wide rows that are ruled out are never shuffled. A very large key set
    saturates the bitmap, which hurts performance but never drops rows.
    """
    word_index, bit_mask = _bitmap_position(col(key))
    bitmap = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = _bitmap_position(df[key])
    is_set = (word_index == bitmap["word"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``keys``, plus possible false positives."""
    return split_by_keys(df, keys, key)[0]


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    return pmod(key_hash, lit(_BITMAP_WORDS)), bit_mask
