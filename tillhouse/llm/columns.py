"""Shared column expressions for the corpus operators, and helpers for adding columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

END_TOKEN = "<|endoftext|>"

ROW_COLUMN = "row"


def text_or_empty() -> Column:
    return coalesce(F.col("text"), lit(""))


def document_key() -> Column:
    """Return a join key that matches results to rows even with null or duplicate IDs. The struct makes it null-safe."""
    return F.struct("doc_id", xxhash64("text").alias("text_hash"))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a hash-based uniform value strictly between 0 and 1 that is stable across runs and task retries."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *key_columns), 12).cast("double") + 0.5
    ) / 2**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In an array lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest each row in the ``ROW_COLUMN`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_rows(packed: DataFrame, **added: Column) -> DataFrame:
    """Restore rows nested by ``pack_rows`` and append the ``added`` columns, replacing any with the same name."""
    retained = [
        name
        for name in packed.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added
    ]
    return packed.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in retained),
        *(col.alias(name) for name, col in added.items()),
    )


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Restore rows nested by ``pack_rows``, replacing ``text`` and recomputing ``n_chars`` if present."""
    rows = unpack_rows(
        packed.select(F.col(ROW_COLUMN).withField("text", text).alias(ROW_COLUMN))
    )
    if "n_chars" not in rows.columns:
        return rows
    return rows.withColumn(
        "n_chars", length("text").cast(rows.schema["n_chars"].dataType)
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once for each row and add its fields as columns."""
    packed = pack_rows(rows, added=struct)
    return unpack_rows(
        packed,
        **{
            name: F.col("added")[name] for name in packed.schema["added"].dataType.names
        },
    )
