"""Range-partition documents into shards of nearly equal byte size, using sampled splitters."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from tillhouse.llm.columns import pack_rows, text_or_empty, unpack_rows
from tillhouse.llm.joins import get_shuffle_partitions
from tillhouse.llm.ranges import KeyRanges, compute_key_ranges
from tillhouse.sources.literals import create_literal_df

# Shards consist of whole ranges, each at most twice its target size, so a shard is within 1/32 of the mean size.
_RANGES_PER_SHARD = 64


def stored_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one byte for its separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs_df: DataFrame, num_shards: int, key: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add each document's 0-based ``shard`` and its ``slot``, a gapless 0-based index in the shard ordered by ``key``.

    ``key`` is an integer or a string. It defaults to a hash of the text, which shuffles the corpus and keeps identical
    texts adjacent. Equal keys share a shard unless their range is oversized, and are ordered by a hash of the id and
    the text. A shard's ``stored_size`` is within about 3% plus one document of the mean.

    Null text counts as empty, and null keys sort first. Duplicate rows each get their own slot and can span several
    shards if there are enough of them. With fewer documents than shards, or a document larger than a shard, some
    shards stay empty. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = xxhash64(lit(seed), text_or_empty()) if key is None else key
    keyed_df = pack_rows(
        docs_df, key=key, tie=xxhash64("doc_id", "text"), size=stored_size()
    )

    partitions_per_shard = math.ceil(get_shuffle_partitions(docs_df) / num_shards)
    ranges = compute_key_ranges(
        keyed_df, num_shards * max(_RANGES_PER_SHARD, 2 * partitions_per_shard), seed
    )
    schema = "range int, shard int, part int, first_slot long"
    layout_df = create_literal_df(
        docs_df.sparkSession,
        _assign_ranges_to_shards(ranges, num_shards, partitions_per_shard),
        schema,
    )

    assigned_df = ranges.keyed.withColumn("range", ranges.index()).join(
        broadcast(layout_df), "range"
    )
    index_in_partition = (
        row_number().over(Window.partitionBy("shard", "part").orderBy("key", "tie")) - 1
    )
    partitioned_df = assigned_df.repartitionById(
        num_shards * partitions_per_shard, "part"
    )
    return unpack_rows(
        partitioned_df, shard=col("shard"), slot=col("first_slot") + index_in_partition
    )


def write_shards(
    docs_df: DataFrame,
    path: str,
    num_shards: int,
    key: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet under ``path/shard=N`` and read it back.

    Within a shard, files sorted by name hold consecutive slots. Fails if ``path`` already exists.
    """
    sharded_df = assign_shards(docs_df, num_shards, key, seed)
    sharded_df.write.partitionBy("shard").parquet(path)
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _assign_ranges_to_shards(
    ranges: KeyRanges, num_shards: int, partitions_per_shard: int
) -> list[tuple[int, int, int, int]]:
    """Assign each range by its midpoint and return (range, shard, partition, first slot of the partition) tuples.

    Each partition is sorted by one task, so sorting a shard can use the cluster's available parallelism.
    """
    total_size, cumulative_size = sum(ranges.sizes), 0
    shard_row_counts = Counter()
    first_slots = {}
    layout = []
    for range_id, (size, row_count) in enumerate(
        zip(ranges.sizes, ranges.rows, strict=True)
    ):
        partition_id = (
            (2 * cumulative_size + size)
            * num_shards
            * partitions_per_shard
            // (2 * total_size)
        )
        shard_id = partition_id // partitions_per_shard
        layout.append(
            (
                range_id,
                shard_id,
                partition_id,
                first_slots.setdefault(partition_id, shard_row_counts[shard_id]),
            )
        )
        shard_row_counts[shard_id] += row_count
        cumulative_size += size
    return layout
