"""As-of and point-in-time joins: look up the record, rate or version in effect at each row's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillhouse.functions.times import epoch_day
from tillhouse.operators.skew import DAY, SALT, TASK, Salting

BROADCAST_BYTES = 64 * 2**20

# Target number of right rows per key and time bucket. A broadcast join probe only scans the rows in its own bucket.
_ENTRIES_PER_PERIOD = 8

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str | Column,
    right_time: str,
    key_sample: DataFrame | None = None,
    right_bytes: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key and a time at or before its own.

    No left row is dropped or duplicated; without a match, or with a null key or time, the added columns are null.
    ``right`` must have one row per key and time, share no column name with ``left`` except the join key, and be cheap
    to rescan, because its size is estimated first. If it is small, it is broadcast and ``left`` is not shuffled.
    Otherwise both sides are unioned and sorted once, with hot keys salted. Hot keys are detected in ``key_sample``,
    which defaults to ``left``. When joining the same ``right`` repeatedly, pass its ``measure_bytes`` result as
    ``right_bytes``. If ``left_time`` is an expression, it is evaluated after the shuffle.
    """
    event_time = _as_column(left_time)
    right = right.filter(col(key).isNotNull() & col(right_time).isNotNull())
    if should_broadcast(measure_bytes(right) if right_bytes is None else right_bytes):
        return _join_on_intervals(left, right, key, event_time, right_time)
    salting = Salting(left if key_sample is None else key_sample, key)
    lookup_df = salting.replicate(right).select(key, SALT, _payload_struct(right, key))
    combined_df = (
        salting.scatter(left)
        .unionByName(lookup_df, allowMissingColumns=True)
        .repartition(key, SALT)
    )
    return _forward_fill(combined_df, [key, SALT], event_time, right_time).select(
        *left.columns, "_match.*"
    )


def point_in_time_join(
    left: DataFrame,
    history_df: DataFrame,
    key: str,
    left_time: str | Column,
    key_sample: DataFrame | None = None,
    history_bytes: int | None = None,
) -> DataFrame:
    """Join each left row to the version whose ``[valid_from, valid_to)`` interval contains its time.

    Versions must not overlap. The added columns are null before a key's first version and after an expired one.
    """
    joined_df = asof_join(
        left, history_df, key, left_time, "valid_from", key_sample, history_bytes
    )
    return _nullify_expired_versions(joined_df, history_df, key, _as_column(left_time))


def point_in_time_join_by_day(
    assigned_df: DataFrame,
    history_df: DataFrame,
    key: str,
    left_time: str | Column,
    num_partitions: int,
) -> DataFrame:
    """Return the result of :func:`point_in_time_join` in the partitions that ``DayPartitioner`` assigned by time.

    Rows are shuffled once, directly to their partition, and each version is replicated to every partition that has its
    key on a day when it is valid. Finding those partitions takes an extra scan of the keys and days, so ``assigned_df``
    must be deterministic.
    """
    event_time = _as_column(left_time)
    # Encode each (day, partition) pair as a single long that sorts by day.
    day_partition_codes = collect_set(
        col(DAY).cast("long") * num_partitions + col(TASK)
    )
    key_partitions_df = assigned_df.groupBy(key).agg(
        day_partition_codes.alias("_places")
    )
    start_code, end_code = (
        epoch_day(col(bound)).cast("long") * num_partitions
        for bound in ("valid_from", "valid_to")
    )
    valid_codes = F.filter(
        "_places",
        lambda code: (code >= start_code)
        & (end_code.isNull() | (code < end_code + num_partitions)),
    )
    partition_id = explode(
        array_distinct(
            transform(
                valid_codes, lambda code: pmod(code, lit(num_partitions)).cast("int")
            )
        )
    )
    lookup_df = history_df.join(key_partitions_df, key).select(
        key, partition_id.alias(TASK), _payload_struct(history_df, key)
    )

    combined_df = (
        assigned_df.drop(DAY)
        .unionByName(lookup_df, allowMissingColumns=True)
        .repartitionById(num_partitions, TASK)
    )
    joined_df = _forward_fill(
        combined_df, [key, TASK], event_time, "valid_from"
    ).select(*assigned_df.drop(DAY, TASK).columns, "_match.*")
    return _nullify_expired_versions(joined_df, history_df, key, event_time)


def should_broadcast(right_bytes: int) -> bool:
    """Return whether a right side of this size, from :func:`measure_bytes`, is small enough to broadcast."""
    return right_bytes <= BROADCAST_BYTES


def measure_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size in bytes with a single scan that reads only its variable-width columns."""
    variable_width_cols = (
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    row_count, *sizes = df.agg(
        count("*"),
        *(F.sum(octet_length(col(c).cast("string"))) for c in variable_width_cols),
    ).first()
    return 8 * len(df.columns) * row_count + sum(filter(None, sizes))


def _as_column(time: str | Column) -> Column:
    return col(time) if isinstance(time, str) else time


def _join_on_intervals(
    left: DataFrame, right: DataFrame, key: str, event_time: Column, right_time: str
) -> DataFrame:
    """Broadcast the right rows as disjoint intervals, so that a hash join finds at most one match per left row.

    Joining on both the key and a time bucket keeps probes equally cheap for keys with very many right rows.
    """
    is_numeric = isinstance(right.schema[right_time].dataType, NumericType)

    def to_double(time: str | Column) -> Column:
        return (
            _as_column(time) if is_numeric else _as_column(time).cast("timestamp")
        ).cast("double")

    def get_time_bucket(time: str | Column) -> Column:
        """Return the bucket index, clamped to the key's first and last bucket. A null (open) end maps to the last."""
        bucket_spec = col("_periods")
        position = (
            try_divide(
                to_double(time) - bucket_spec.first,
                bucket_spec.last - bucket_spec.first,
            )
            * bucket_spec.number
        )
        return floor(greatest(least(position, bucket_spec.number - 1), lit(0)))

    key_window = Window.partitionBy("_key")
    bucket_spec = struct(
        F.min(to_double("_until")).over(key_window).alias("first"),
        F.max(to_double("_until")).over(key_window).alias("last"),
        ceil(count("*").over(key_window) / _ENTRIES_PER_PERIOD).alias("number"),
    )
    intervals_df = (
        right.withColumnRenamed(key, "_key")
        .withColumn("_until", lead(right_time).over(key_window.orderBy(right_time)))
        .withColumn("_periods", bucket_spec)
    )
    multi_bucket_keys_df = intervals_df.filter(
        "_until IS NULL AND _periods.number > 1"
    ).select("_key", "_periods")
    bucketed_df = intervals_df.withColumn(
        "_period",
        explode(sequence(get_time_bucket(right_time), get_time_bucket("_until"))),
    )

    keys_match = col(key) == col("_key")
    in_interval = (event_time >= col(right_time)) & (
        col("_until").isNull() | (event_time < col("_until"))
    )
    return (
        left.join(broadcast(multi_bucket_keys_df), keys_match, "left")
        .withColumn("_own_period", get_time_bucket(event_time))
        .drop("_key", "_periods")
        .join(
            broadcast(bucketed_df),
            keys_match & (col("_own_period") == col("_period")) & in_interval,
            "left",
        )
        .drop("_key", "_until", "_periods", "_period", "_own_period")
    )


def _payload_struct(right: DataFrame, key: str) -> Column:
    return struct(*(name for name in right.columns if name != key)).alias("_entry")


def _forward_fill(
    combined_df: DataFrame,
    partition_cols: list[str],
    event_time: Column,
    right_time: str,
) -> DataFrame:
    """Sort both sides by time within each group and forward-fill the latest right row, avoiding join fan-out."""
    payload = col("_entry")
    # Compute the window's sort keys after the shuffle to keep them out of the shuffled data.
    timeline_df = combined_df.withColumns(
        {
            "_at": coalesce(event_time, payload[right_time]),
            "_is_probe": payload.isNull(),
        }
    )
    running_window = (
        Window.partitionBy(xxhash64(*partition_cols), *partition_cols)
        .orderBy("_at", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return timeline_df.withColumn(
        "_match", last("_entry", ignorenulls=True).over(running_window)
    ).filter("_is_probe")


def _nullify_expired_versions(
    joined_df: DataFrame, history_df: DataFrame, key: str, event_time: Column
) -> DataFrame:
    is_valid = col("valid_to").isNull() | (event_time < col("valid_to"))
    return joined_df.withColumns(
        {name: when(is_valid, col(name)) for name in history_df.columns if name != key}
    )
