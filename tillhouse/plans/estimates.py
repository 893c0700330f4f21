"""Approximate metrics for large raw tables. Each scans once into fixed-size sketches without shuffling input rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.functions.keys import UNKNOWN_ID
from tillhouse.functions.times import hours_between, parse_timestamp
from tillhouse.plans.transactions import ingestion_day

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14

# This KLL sketch size keeps the rank error of a percentile below 0.1% of the rows.
_QUANTILE_SKETCH_SIZE = 4096

# A scan can have a million tasks. Pre-merge their sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 1024


def distinct_keys_by_load(raw_df: DataFrame) -> DataFrame:
    """Return each load day's row count, with daily and cumulative estimates of distinct transactions and customers.

    The cumulative estimate merges the daily sketches, which avoids a second scan.
    """
    keys = {"transactions": col("transaction_id"), "customers": col("customer_id")}
    # Hash the keys because the sketch ignores empty strings, which must count as ids.
    sketches = {
        name: hll_sketch_agg(
            when(key.isNotNull(), xxhash64(key)), _DISTINCT_SKETCH_BITS
        )
        for name, key in keys.items()
    }
    daily_sketches_df = _sketch_by(
        raw_df.withColumn("load_day", ingestion_day()),
        "load_day",
        sketches,
        hll_union_agg,
    )
    cumulative_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches_df.select(
        "load_day",
        "row_count",
        *(hll_sketch_estimate(name).alias(f"approx_{name}") for name in keys),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"approx_{name}_to_date"
            )
            for name in keys
        ),
    )


def delivery_delay_percentiles(
    raw_df: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate per-channel percentiles of the delay in hours between a row's update and its ingestion."""
    delays_df = raw_df.select(
        coalesce("channel", lit(UNKNOWN_ID)).alias("channel"),
        hours_between(parse_timestamp(col("updated_at")), col("ingestion_ts")).alias(
            "delay"
        ),
    )
    sketches = {"delays": kll_sketch_agg_double("delay", _QUANTILE_SKETCH_SIZE)}
    return _sketch_by(
        delays_df.dropna(), "channel", sketches, kll_merge_agg_double
    ).select(
        "channel",
        "row_count",
        *(
            kll_sketch_get_quantile_double("delays", lit(p / 100)).alias(f"p{p}_hours")
            for p in percentiles
        ),
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float
) -> DataFrame:
    """Return, per string column, every value found in at least ``min_share`` of the rows and none below half that."""
    threshold = 0.75 * min_share
    # Tracking this many items keeps each value's frequency error below a tenth of min_share.
    max_items_tracked = lit(math.ceil(30 / min_share))
    column_sketches_df = _sketch_by(
        df.unpivot([], columns, "column_name", "key_value"),
        "column_name",
        {
            "counts": call_function(
                "approx_top_k_accumulate", "key_value", max_items_tracked
            )
        },
        lambda sketch: call_function("approx_top_k_combine", sketch, max_items_tracked),
    )
    candidates = call_function(
        "approx_top_k_estimate", "counts", lit(math.ceil(1 / threshold) + 1)
    )
    return (
        column_sketches_df.select("row_count", "column_name", inline(candidates))
        .filter(
            col("item").isNotNull() & (col("count") >= col("row_count") * threshold)
        )
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("approx_rows"),
        )
    )


def _sketch_by(
    df: DataFrame,
    key: str,
    sketches: Mapping[str, Column],
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Compute the exact ``row_count`` and each named sketch per ``key``, using a two-stage aggregation."""
    partial_sketches_df = (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(key, "_group")
        .agg(
            count("*").alias("row_count"),
            *(sketch.alias(name) for name, sketch in sketches.items()),
        )
    )
    merged_sketches = (merge_fn(name).alias(name) for name in sketches)
    return partial_sketches_df.groupBy(key).agg(
        F.sum("row_count").alias("row_count"), *merged_sketches
    )
