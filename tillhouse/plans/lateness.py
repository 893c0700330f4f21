"""Measure late-arriving data and the lookback window needed to capture it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    parse_timestamp,
    whole_days_between,
    whole_hours_between,
)
from tillhouse.operators.merge import LOOKBACK
from tillhouse.sources.scratch import materialize


def late_arrivals(fact_df: DataFrame, threshold_days: float = 1) -> DataFrame:
    """Return one row with the count, mean lag and maximum lag of transactions that lag by more than ``threshold_days``.

    Lag is the number of whole hours from the transaction to its update, expressed in days.
    """
    lag = col("lag_days")
    lags_df = fact_df.select(
        (whole_hours_between(col("transaction_ts"), col("updated_at")) / 24).alias(
            "lag_days"
        )
    )
    late_lag = when(lag > threshold_days, lag)
    return lags_df.agg(
        count(late_lag).alias("late_arriving_rows"),
        avg(late_lag).alias("avg_lag_days"),
        F.max(late_lag).alias("max_lag_days"),
    )


def rows_beyond_lookback(
    fact_df: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the rows whose lag from transaction to update, in whole days, exceeds the lookback window."""
    lag = whole_days_between(col("transaction_ts"), col("updated_at"))
    lags_df = fact_df.select(
        "transaction_id", "transaction_ts", "updated_at", lag.alias("lag_days")
    )
    return lags_df.filter(col("lag_days") > lookback.days)


def parse_arrivals(raw_df: DataFrame) -> DataFrame:
    """Select ``transaction_id``, ``ingestion_ts`` and the parsed ``updated_at`` from each raw row."""
    return raw_df.select(
        "transaction_id",
        "ingestion_ts",
        parse_timestamp(col("updated_at")).alias("updated_at"),
    )


def compute_load_watermarks(raw_df: DataFrame) -> DataFrame:
    """Return one row per load with the ``watermark`` set by earlier loads and the ``previous_load`` timestamp.

    Rows are aggregated per load first, so the unpartitioned window processes only a few hundred rows per year.
    """
    prior_loads_window = Window.orderBy("ingestion_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    loads_df = (
        parse_arrivals(raw_df)
        .groupBy("ingestion_ts")
        .agg(F.max("updated_at").alias("newest"))
    )
    return loads_df.select(
        "ingestion_ts",
        F.max("newest").over(prior_loads_window).alias("watermark"),
        F.max("ingestion_ts").over(prior_loads_window).alias("previous_load"),
    )


def lookback_coverage(raw_df: DataFrame, max_days: int) -> DataFrame:
    """Count the incoming rows that each lookback window of 0 through ``max_days`` days would have captured.

    The capped count uses a watermark capped at the previous load time. Rows are first aggregated by the minimum
    lookback that captures them, which avoids exploding every input row across all lookbacks.
    """

    def compute_min_lookback_days(watermark: Column) -> Column:
        lag_micros = micros_between(col("updated_at"), watermark)
        return least(
            greatest(ceil(lag_micros / MICROS_PER_DAY), lit(0)), lit(max_days + 1)
        )

    watermarks_df = materialize(compute_load_watermarks(raw_df)).filter(
        col("watermark").isNotNull()
    )
    lookback_counts_df = (
        parse_arrivals(raw_df)
        .join(watermarks_df, "ingestion_ts")
        .groupBy(
            compute_min_lookback_days(col("watermark")).alias("needed"),
            compute_min_lookback_days(least("watermark", "previous_load")).alias(
                "needed_capped"
            ),
        )
        .agg(count("updated_at").alias("rows"))
    )
    zero_count_df = raw_df.sparkSession.range(0, 1, numPartitions=1).select(
        col("id").alias("rows")
    )
    lookback = col("lookback_days")
    return (
        lookback_counts_df.unionByName(zero_count_df, allowMissingColumns=True)
        .withColumn("lookback_days", explode(sequence(lit(0), lit(max_days))))
        .groupBy(lookback)
        .agg(
            F.sum("rows").alias("judged_rows"),
            F.sum(when(col("needed") <= lookback, col("rows")).otherwise(0)).alias(
                "caught_rows"
            ),
            F.sum(
                when(col("needed_capped") <= lookback, col("rows")).otherwise(0)
            ).alias("caught_rows_capped"),
        )
        .withColumn("caught_share", try_divide("caught_rows", "judged_rows"))
    )
