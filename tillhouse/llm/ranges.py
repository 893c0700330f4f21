"""Range partitioning into roughly equal sizes, with boundaries chosen from size-weighted samples."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, when

from tillhouse.llm.columns import deterministic_uniform
from tillhouse.llm.repeats import resolve_hash_collisions
from tillhouse.sources.scratch import materialize

_SAMPLES_PER_RANGE = 16

_MIN_TIEBREAKER = -(2**63)

Position = tuple[bool, object, int]


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of (key, tie), with their exact ``sizes`` and row counts (``rows``).

    ``keyed`` holds the input rows with their final tiebreakers. ``records`` holds one summary row per (key, tie).
    """

    splitters: list[Position]
    sizes: list[int]
    rows: list[int]
    keyed: DataFrame
    records: DataFrame

    def index(self) -> Column:
        """Return the index of the range containing a row's ``key`` and ``tie``."""
        return _range_index(self.splitters)


def compute_key_ranges(
    keyed_df: DataFrame, num_ranges: int, seed: int = 0
) -> KeyRanges:
    """Split rows with a ``key``, a tiebreaker ``tie`` and a positive ``size`` into about ``num_ranges`` ranges.

    Keys are integers or strings, and nulls sort first. The initial splitters fall between keys. Any range over twice
    the target size is then resampled and split again, this time also by tiebreaker within a key, so a key with a third
    of the data spans a third of the ranges. Rows with the same key and tiebreaker stay together unless their combined
    size exceeds the target, in which case each gets a new tiebreaker.

    Only a few samples and one summary row per range are collected to the driver, regardless of the row count.
    """
    key_sizes_df = _aggregate_key_sizes(keyed_df)
    duplicate_size = when(col("rows") > 1, col("size"))
    total_size, max_duplicate_size = key_sizes_df.agg(
        F.sum("size"), F.max(duplicate_size)
    ).first()
    target_size = (total_size or 1) / num_ranges
    if (max_duplicate_size or 0) > target_size:
        keyed_df = resolve_hash_collisions(
            keyed_df, "tie", key_sizes_df.filter(duplicate_size > target_size)
        )
        key_sizes_df = _aggregate_key_sizes(keyed_df)

    splitters = sorted(
        {
            (*pos[:2], _MIN_TIEBREAKER)
            for pos in _quantiles(
                _sample_by_size(key_sizes_df, target_size, seed), target_size
            )
        }
    )
    for attempt_seed in count(seed + 1):
        assigned_df = key_sizes_df.withColumn("range", _range_index(splitters))
        range_stats = _collect_range_stats(assigned_df)
        # A single (key, tie) cannot be split, so one huge record alone does not make a range oversized.
        oversized_ranges = [
            row.range
            for row in range_stats
            if row.size > target_size + max(target_size, row.largest)
        ]
        if not oversized_ranges:
            break
        samples = _sample_by_size(
            assigned_df.filter(col("range").isin(oversized_ranges)),
            target_size,
            attempt_seed,
        )
        new_splitters = (
            pos
            for _, group in groupby(samples, lambda row: row.range)
            for pos in _quantiles(group, target_size)
        )
        splitters = sorted({*splitters, *new_splitters})

    # Only the first range can be empty, in which case it needs no splitter.
    return KeyRanges(
        splitters=[splitters[row.range - 1] for row in range_stats[1:]],
        sizes=[row.size for row in range_stats],
        rows=[row.rows for row in range_stats],
        keyed=keyed_df,
        records=key_sizes_df,
    )


def _aggregate_key_sizes(keyed_df: DataFrame) -> DataFrame:
    return materialize(
        keyed_df.groupBy("key", "tie").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )


def _position(key: object, tie: int) -> Position:
    return (False, 0, tie) if key is None else (True, key, tie)


def _range_index(splitters: list[Position]) -> Column:
    @arrow_udf("int")
    def range_index(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        positions = map(_position, keys.to_pylist(), tiebreakers.to_pylist())
        return pa.array(
            [bisect_right(splitters, position) for position in positions], pa.int32()
        )

    return range_index("key", "tie")


def _sample_by_size(
    key_sizes_df: DataFrame, target_size: float, seed: int
) -> list[Row]:
    """Sample records in proportion to their size and return them in key order, each with its sampling ``weight``."""
    sampling_interval = target_size / _SAMPLES_PER_RANGE
    sampled_df = key_sizes_df.filter(
        deterministic_uniform(seed, "key", "tie") * sampling_interval < col("size")
    )
    samples = sampled_df.withColumn(
        "weight", greatest(col("size"), lit(sampling_interval))
    ).collect()
    return sorted(samples, key=lambda sample: _position(sample.key, sample.tie))


def _quantiles(samples: Iterable[Row], target_size: float) -> Iterator[Position]:
    """Yield the positions that split sorted samples into groups with a total weight of about ``target_size``."""
    running_weight = 0.0
    for sample in samples:
        if running_weight and running_weight + sample.weight / 2 > target_size:
            yield _position(sample.key, sample.tie)
            running_weight = 0.0
        running_weight += sample.weight


def _collect_range_stats(assigned_df: DataFrame) -> list[Row]:
    aggregates = (
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.max("size").alias("largest"),
    )
    return sorted(assigned_df.groupBy("range").agg(*aggregates).collect())
