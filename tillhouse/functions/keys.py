"""Surrogate keys, hashed from natural keys so that they are stable across rebuilds and need no sequence generator."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    xxhash64,
)

# Surrogate and natural keys of each dimension's unknown member, which unmatched facts reference.
UNKNOWN_SK = -1
UNKNOWN_ID = "UNKNOWN"


def surrogate_key(text: Column) -> Column:
    """Return the first 15 hex digits of the MD5 hash of ``text`` as a non-negative bigint."""
    return conv(substring(md5(text), 1, 15), 16, 10).cast("long")


def row_key(*columns: Column) -> Column:
    """Return a non-null MD5 hex digest of columns of any type. Nulls and empty strings hash differently."""
    return md5(
        concat_ws(
            "|", *(coalesce(column.cast("string"), lit("<null>")) for column in columns)
        )
    )


def content_hash(column_names: Iterable[str]) -> Column:
    """Return a bigint hash of the given columns for comparing rows."""
    columns = [col(name) for name in column_names]
    # xxhash64 skips nulls, so also hash each column's null flag to capture their positions.
    return xxhash64(*columns, *(column.isNull() for column in columns))


def key_or_unknown(key: Column) -> Column:
    """Return the surrogate key, falling back to the unknown member's key if the lookup found no match."""
    return coalesce(key, lit(UNKNOWN_SK))


def key_suffix(key_column: str) -> Column:
    """Return the last eight characters of a key, for use as the leading sort column when sorting by that key.

    Spark sorts quickly when the eight-byte sort prefixes differ, but business IDs differ only in their last characters.
    Unlike a hash, the suffix keeps adjacent IDs together, so the sorted rows still compress well in a shuffle.
    """
    return substring(col(key_column).cast("string"), -8, 8)
