"""Anomaly detection for daily loads.

A single scan aggregates raw into metrics per load date. Each metric uses the median across loads as its baseline and
the median absolute deviation (MAD) as its spread, so anomalous loads do not skew the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dayofweek,
    exp,
    explode,
    greatest,
    lit,
    log,
    median,
    nullif,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.times import hours_between, parse_timestamp
from tillhouse.operators.merge import LOOKBACK
from tillhouse.plans.suites import ACCEPTED_VALUES
from tillhouse.plans.transactions import ingestion_day

# Flag a load when a metric is more than this many standard deviations from its baseline. With about 30 metrics per
# day, a lower threshold would produce false positives every week.
ANOMALY_THRESHOLD = 5.0

# Scale factor from MAD to standard deviation for normally distributed values.
_MAD_TO_STDDEV = 1.4826

# Floor for the standard deviation of log volume. Variation of about 10% is normal, however stable the history is.
_MIN_VOLUME_STDDEV = 0.1

_NULL_RATE_COLUMNS = (
    "customer_id",
    "branch_id",
    "amount",
    "currency",
    "promo_code",
    "sold_at",
    "updated_ts",
)
_DISTRIBUTION_COLUMNS = ("currency", "payment_method", "transaction_status", "channel")


def _monitored_conditions() -> dict[str, Column]:
    """Return the row conditions whose match rate is monitored per load, keyed by metric name."""
    lag_hours = hours_between(col("updated_ts"), col("ingestion_ts"))
    return {
        **{f"null:{name}": col(name).isNull() for name in _NULL_RATE_COLUMNS},
        **{
            f"mix:{name}={v}": col(name) == v
            for name in _DISTRIBUTION_COLUMNS
            for v in ACCEPTED_VALUES[name]
        },
        "mix:negative_amount": col("amount") < 0,
        "lag:updated_after_load": lag_hours < 0,
        "lag:loaded_over_a_day_late": lag_hours > 24,
        "lag:loaded_beyond_lookback": lag_hours > 24 * LOOKBACK.days,
        "lag:updated_over_a_day_after_sale": hours_between(
            col("sold_at"), col("updated_ts")
        )
        > 24,
    }


def compute_load_metrics(raw: DataFrame) -> DataFrame:
    """Compute the ``value``, baseline (``norm``) and robust z-score (``score``) per ``load_day`` and metric.

    Volume is the log row count and is compared with loads on the same weekday. The other metrics are row proportions,
    whose standard deviation is floored at the sampling error for a load of that size. Missing days between loads are
    scored on volume only, using a row count of 0.5.
    """
    row_count = col("row_count")
    parsed = raw.withColumns(
        {
            "sold_at": parse_timestamp(col("transaction_date")),
            "updated_ts": parse_timestamp(col("updated_at")),
        }
    )
    rates = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in _monitored_conditions().items()
    )
    loads = parsed.groupBy(ingestion_day().alias("load_day")).agg(
        count("*").alias("row_count"), *rates
    )
    date_spine = raw.agg(
        explode(sequence(F.min(ingestion_day()), F.max(ingestion_day()))).alias(
            "load_day"
        )
    )
    metrics = (
        date_spine.join(loads, "load_day", "left")
        .withColumn("row_count", coalesce(row_count, lit(0)))
        .withColumn("volume", log(greatest(row_count, lit(0.5))))
        .unpivot(["load_day", "row_count"], None, "metric", "value")
        .filter(col("value").isNotNull())
    )
    is_volume = col("metric") == "volume"
    baseline_window = Window.partitionBy(
        "metric", when(is_volume, dayofweek("load_day"))
    )
    baseline = col("norm")
    deviation = col("value") - col("norm")
    robust_stddev = _MAD_TO_STDDEV * median(F.abs(deviation)).over(
        Window.partitionBy("metric")
    )
    mean_rate = (col("value") + baseline) / 2
    min_stddev = when(
        is_volume, greatest(exp(-baseline / 2), lit(_MIN_VOLUME_STDDEV))
    ).otherwise(sqrt((mean_rate * (1 - mean_rate) + 1 / row_count) / row_count))
    with_baseline = metrics.withColumn("norm", median("value").over(baseline_window))
    return with_baseline.withColumn(
        "score", deviation / greatest(robust_stddev, min_stddev)
    )


def detect_load_anomalies(
    raw: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the most anomalous metric, its absolute z-score and all metrics above ``threshold`` per ``load_day``."""
    abs_score = F.abs("score")
    deviating_metrics = sort_array(
        collect_list(when(abs_score > threshold, col("metric")))
    )
    return (
        compute_load_metrics(raw)
        .groupBy("load_day", "row_count")
        .agg(
            F.max(when(col("metric") == "volume", exp("norm"))).alias("expected_rows"),
            F.max(abs_score).alias("anomaly_score"),
            (F.max(abs_score) > threshold).alias("is_anomaly"),
            F.max(struct(abs_score, "metric"))["metric"].alias("top_metric"),
            nullif(array_join(deviating_metrics, ","), lit("")).alias(
                "deviating_metrics"
            ),
        )
    )
