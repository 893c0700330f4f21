"""Number duplicate rows so that hash partitioning can distribute them like distinct rows.

Duplicates are counted map-side and then regenerated from the count. The numbering is therefore deterministic across
runs and task retries, and no single task receives all duplicates of a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    sha2,
    to_json,
    xxhash64,
)

from tillhouse.llm.columns import ROW_COLUMN, pack_rows, unpack_rows
from tillhouse.llm.joins import get_shuffle_partitions, split_by_keys
from tillhouse.sources.scratch import materialize

# JSON drops microseconds by default, so rows that differ only in microseconds would be treated as duplicates.
_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def replicate_rows(counts_df: DataFrame, run_copies: int = 4096) -> DataFrame:
    """Replicate each row of a materialized table ``count`` times, replacing the count with a 0-based ``copy`` index.

    Counts must be positive. A count above ``run_copies`` is split into chunks of that size, which are repartitioned
    before being exploded.
    """
    is_frequent = col("count") > run_copies
    chunks_df = counts_df.withColumn(
        "copy", explode(sequence(lit(0), col("count") - 1, lit(run_copies)))
    )
    balanced_df = chunks_df.filter(~is_frequent).union(
        chunks_df.filter(is_frequent).repartition(get_shuffle_partitions(counts_df))
    )
    last_copy = least(col("copy") + run_copies, col("count")) - 1
    return balanced_df.withColumn("copy", explode(sequence("copy", last_copy))).drop(
        "count"
    )


def resolve_hash_collisions(
    df: DataFrame, hash_col: str, collisions_df: DataFrame
) -> DataFrame:
    """Return all rows, giving a distinct hash to each row whose 64-bit ``hash_col`` appears in ``collisions_df``.

    The new hash is derived from all columns of the row and its index among its duplicates. A few other rows may also
    be rehashed. The remaining rows are not shuffled.
    """
    colliding_df, remaining_df = split_by_keys(df, collisions_df, hash_col)
    # Group by a digest, because Spark normalizes maps and floats in a grouping key.
    row_digest = sha2(
        to_json(ROW_COLUMN, _FULL_PRECISION_TIMESTAMP_OPTIONS), 256
    ).alias("content")
    counts_df = (
        pack_rows(colliding_df)
        .groupBy(row_digest)
        .agg(first(ROW_COLUMN).alias(ROW_COLUMN), count("*").alias("count"))
    )
    return remaining_df.unionByName(
        unpack_rows(
            replicate_rows(materialize(counts_df)),
            **{hash_col: xxhash64("content", "copy")},
        )
    )
