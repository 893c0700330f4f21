"""Deduplicate rows by key.

The row to keep is selected with an aggregate rather than a window. Partial aggregation reduces each task's rows to one
per key, so even a key with billions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from tillhouse.functions.keys import key_suffix

# Number of hash buckets in the key filter, which caps the number of rows broadcast.
_FILTER_SLOTS = 2**21


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run a faster ``groupBy(keys).agg(...)`` for string or struct aggregates, which use sort-based aggregation."""
    return (
        rows.groupBy(key_suffix(keys[0]).alias("_key_tail"), *keys)
        .agg(*aggregates)
        .drop("_key_tail")
    )


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, treating nulls as lowest.

    Ties are broken by the remaining columns in order, so the result never depends on input order or partitioning.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest_df = aggregate_by_key(
        rows, keys, F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*rows.columns)


def prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows for the keys in ``keys_df`` and for some false-positive keys, without shuffling ``rows``.

    Use this to deduplicate only a few keys of a large table, then apply an exact join. Keys are hashed into a fixed
    number of buckets, so the filter gets less selective with more keys, but the broadcast size stays bounded.
    """
    bucket = pmod(xxhash64(key), lit(_FILTER_SLOTS))
    buckets_df = keys_df.select(bucket.alias("_slot")).distinct()
    return rows.join(broadcast(buckets_df), bucket == col("_slot"), "left_semi")
