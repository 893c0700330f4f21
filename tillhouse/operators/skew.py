"""Data skew handling: detect hot keys and distribute their rows across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.functions.times import epoch_day
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize

SALT = "_salt"
DAY = "_day"
TASK = "_task"

# Hot keys are split into buckets much smaller than a shuffle partition, so a few in one partition do not overload it.
_BUCKETS_PER_PARTITION = 8

# Sampling this many rows per bucket estimates a hot key's share with about 10% relative error.
_SAMPLED_ROWS_PER_BUCKET = 100

# A day with more rows than this is spread over several tasks, so that each can sort its rows in memory.
_ROWS_PER_TASK = 500_000

_SAMPLE_FRACTION = 0.02


def with_group_aggregate(
    rows: DataFrame,
    group_key: str,
    hash_column: str,
    name: str,
    aggregate: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add column ``name``, an aggregate over each row's group. Unlike a window, this spreads a group across tasks.

    Rows are salted by the hash of ``hash_column``. ``aggregate`` is computed per salt bucket, and only those partial
    results are merged by ``combine``.
    """
    num_salts = _shuffle_partitions(rows)
    salted_df = rows.withColumn(
        SALT, pmod(xxhash64(hash_column), lit(num_salts))
    ).repartition(group_key, SALT)
    partial_agg_df = salted_df.groupBy(group_key, SALT).agg(aggregate.alias(name))
    group_agg_df = partial_agg_df.withColumn(
        name, combine(name).over(Window.partitionBy(group_key))
    )
    return salted_df.join(group_agg_df, [group_key, SALT]).drop(SALT)


class Salting:
    """Splits each hot value of ``key`` into salt buckets, in proportion to its share of the rows.

    Shares are estimated from ``reference_df``, which can be any cheap DataFrame with a similar key distribution. A poor
    estimate affects balance, not correctness. The number of hot keys is bounded by the bucket count, so they are
    broadcast.
    """

    def __init__(self, reference_df: DataFrame, key: str) -> None:
        self._key = key
        self._pieces = _shuffle_partitions(reference_df) * _BUCKETS_PER_PARTITION
        sample_size = self._pieces * _SAMPLED_ROWS_PER_BUCKET
        sample_df = reference_df.select(key).sample(
            sample_size / max(reference_df.count(), sample_size), seed=0
        )
        salt_counts_df = sample_df.groupBy(key).agg(
            F.ceil(count(key) / _SAMPLED_ROWS_PER_BUCKET).alias("_salts")
        )
        # Materialize the salt counts so both sides of a join agree on them, even if a lost task is retried.
        self._hot = broadcast(materialize(salt_counts_df.filter(col("_salts") > 1)))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts. Null keys never match and are spread across all partitions.

        The salt is a hash of the row, so a retried task sends its rows to the same partitions.
        """
        num_salts = when(col(self._key).isNull(), self._pieces).otherwise(col("_salts"))
        salt = when(
            num_salts.isNotNull(), pmod(xxhash64(*rows.columns), num_salts)
        ).otherwise(0)
        return rows.join(self._hot, self._key, "left").select(
            *rows.columns, salt.alias(SALT)
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        return rows.join(self._hot, self._key, "left").select(
            *rows.columns, all_salts.alias(SALT)
        )


class DayPartitioner:
    """Assigns rows to ``count`` tasks, combining adjacent small days and splitting large days across tasks.

    Daily row counts are estimated from ``reference_df`` and its ``timestamp``. A poor estimate affects balance, not
    correctness. The task count depends on data volume, regardless of the session's number of shuffle partitions.
    """

    def __init__(self, reference_df: DataFrame, timestamp: Column) -> None:
        spark = reference_df.sparkSession
        sample_df = reference_df.select(epoch_day(timestamp).alias(DAY)).sample(
            _SAMPLE_FRACTION, seed=0
        )
        day_sizes = [
            (day, row_count / _SAMPLE_FRACTION)
            for day, row_count in sample_df.groupBy(DAY).count().collect()
        ]
        target_task_size = min(
            sum(row_count for _, row_count in day_sizes)
            / spark.sparkContext.defaultParallelism,
            _ROWS_PER_TASK,
        )
        assignments, cumulative_rows = [], 0
        for day, row_count in sorted(day_sizes, key=lambda day_size: day_size[0] or 0):
            assignments.append(
                (
                    day,
                    int(cumulative_rows / target_task_size),
                    ceil(row_count / _ROWS_PER_TASK),
                )
            )
            cumulative_rows += row_count
        self.count = max(
            (first_task + num_tasks for _, first_task, num_tasks in assignments),
            default=1,
        )
        self._places = broadcast(
            create_literal_df(
                spark, assignments, "_sampled_day int, _first int, _tasks int"
            )
        )

    def deal(self, rows: DataFrame, timestamp: Column, hash_column: str) -> DataFrame:
        """Add the ``DAY`` (epoch day) and ``TASK`` columns. Large days are split by the hash of ``hash_column``."""
        dated_df = rows.withColumn(DAY, epoch_day(timestamp))
        joined_df = dated_df.join(
            self._places, col(DAY).eqNullSafe(col("_sampled_day")), "left"
        )
        sampled_day_task = col("_first") + pmod(xxhash64(hash_column), col("_tasks"))
        task = coalesce(sampled_day_task, pmod(xxhash64(DAY), lit(self.count)))
        return joined_df.select(*dated_df.columns, task.cast("int").alias(TASK))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
