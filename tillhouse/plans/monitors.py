"""Volume and data quality monitors for the fact and quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_trunc,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    to_date,
    try_divide,
    when,
)

from tillhouse.operators.profiling import unpivot_to_rows, share_of_total
from tillhouse.operators.rules import explode_reasons
from tillhouse.plans.transactions import (
    LAST_VALIDATED_COLUMN,
    ingestion_day,
    is_rejected,
    transaction_versions,
    with_typed_columns,
)
from tillhouse.sources.literals import create_date_spine

# Alert when the fraction of rejected rows exceeds this threshold.
MAX_REJECT_RATE = 0.05

# Length of the trailing average window, and the allowed range of daily volume as multiples of that average.
BASELINE_DAYS = 7
LOW_VOLUME, HIGH_VOLUME = 0.5, 2.0


def volume_baseline(
    fact: DataFrame, start_date: date, end_date: date, day: str = "transaction_day"
) -> DataFrame:
    """Compare the row count of each check_date in the inclusive range with the average of the previous seven days.

    Days without rows are excluded from the average. Reads of the stored fact table are pruned to the needed partitions.
    """
    in_range = fact.filter(
        col(day).between(start_date - timedelta(days=BASELINE_DAYS), end_date)
    )
    exploded = (
        in_range.groupBy(day)
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(BASELINE_DAYS))))
    )
    daily_volume = (
        exploded.select(date_add(day, "age").alias("check_date"), "age", "count")
        .filter(col("check_date").between(start_date, end_date))
        .unionByName(
            create_date_spine(fact.sparkSession, start_date, end_date, "check_date"),
            allowMissingColumns=True,
        )
        .groupBy("check_date")
        .agg(
            F.sum(when(col("age") == 0, col("count"))).alias("today_count"),
            avg(when(col("age") > 0, col("count"))).alias("trailing_7d_avg"),
        )
    )
    count = col("today_count")
    baseline = col("trailing_7d_avg")
    status = (
        when(count.isNull(), "NO_DATA_TODAY")
        .when(count < baseline * LOW_VOLUME, "LOW_VOLUME")
        .when(count > baseline * HIGH_VOLUME, "HIGH_VOLUME")
        .otherwise("OK")
    )
    return daily_volume.withColumns(
        {
            "ratio_to_baseline": count / baseline,
            "status": status,
            "test_passed": status.isin("OK", "NO_DATA_TODAY"),
        }
    )


def daily_arrivals(fact: DataFrame, since: datetime) -> DataFrame:
    """Return the row count and first and last update time per update day from ``since`` on. Empty days are omitted."""
    return (
        fact.filter(col("updated_at") >= since)
        .groupBy(to_date("updated_at").alias("load_day"))
        .agg(
            F.count("*").alias("rows_loaded"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def future_rows_by_day(fact: DataFrame, now: datetime) -> DataFrame:
    """Count rows dated after ``now`` per day. Unlike the quality rule, this uses timestamps, so later today counts."""
    future = fact.filter(col("transaction_ts") > now)
    return future.groupBy(to_date("transaction_ts").alias("transaction_date")).agg(
        F.count("*").alias("future_rows")
    )


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named layer."""
    counts = (
        df.agg(lit(name).alias("layer"), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )
    return reduce(DataFrame.union, counts)


def reject_reasons(quarantine: DataFrame) -> DataFrame:
    """Summarize failures per quality rule: count, rejection dates and share of all failures."""
    per_day = quarantine.groupBy(
        "dq_reason", to_date("rejected_at").alias("day")
    ).count()
    per_reason = (
        per_day.withColumn("reason", explode_reasons(col("dq_reason")))
        .groupBy("reason")
        .agg(
            F.sum("count").alias("occurrences"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
            count_distinct("day").alias("days_seen"),
        )
    )
    return per_reason.withColumn(
        "pct_of_total", share_of_total(col("occurrences"))
    ).orderBy(desc("occurrences"))


def quarantine_rate(
    fact: DataFrame, quarantine: DataFrame, threshold: float = MAX_REJECT_RATE
) -> DataFrame:
    """Return the ratio of rejected to loaded rows per batch date in either table, or null if no rows were loaded."""
    loaded = fact.select(
        to_date("loaded_at").alias("batch_date"), lit(False).alias("rejected")
    )
    rejected = quarantine.select(to_date("rejected_at"), lit(True))
    per_day = (
        loaded.union(rejected)
        .groupBy("batch_date")
        .agg(
            count_if(~col("rejected")).alias("total_rows"),
            count_if("rejected").alias("rejected_rows"),
        )
    )
    rate = try_divide("rejected_rows", "total_rows")
    return per_day.withColumns(
        {"quarantine_rate": rate, "is_breach": (rate > threshold).eqNullSafe(True)}
    )


def hourly_reject_rate(raw: DataFrame, threshold: float = MAX_REJECT_RATE) -> DataFrame:
    """Return the raw row count and reject rate at ingestion per update hour. Supports batch and streaming input."""
    typed = with_typed_columns(
        transaction_versions(raw, through=LAST_VALIDATED_COLUMN)
    ).filter(col("updated_at").isNotNull())
    per_hour = typed.groupBy(date_trunc("hour", "updated_at").alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        count_if(is_rejected(ingestion_day())).alias("rejected_rows"),
    )
    rate = col("rejected_rows") / col("row_count")
    return per_hour.withColumns({"reject_rate": rate, "is_breach": rate > threshold})


def service_level_summary(
    freshness: DataFrame, rates: DataFrame, threshold: float = MAX_REJECT_RATE
) -> DataFrame:
    """Return the freshness, quarantine rate and overall SLO statuses for the dashboard header."""
    latest_rate = max_by(
        "quarantine_rate", when(col("quarantine_rate").isNotNull(), col("batch_date"))
    )
    metrics = freshness.unionByName(rates, allowMissingColumns=True).agg(
        F.max("hours_since_updated").cast("double").alias("hours"),
        F.max("slo_hours").cast("double").alias("slo_hours"),
        F.max("status").alias("freshness"),
        coalesce(latest_rate, lit(0.0)).alias("rate"),
    )
    rate_breached = col("rate") > threshold
    any_breached = rate_breached | (col("freshness") == "BREACH")
    null_double = lit(None).cast("double")
    slos = {
        "freshness": (col("hours"), col("slo_hours"), col("freshness")),
        "quarantine_rate": (
            col("rate"),
            lit(threshold),
            when(rate_breached, "BREACH").otherwise("OK"),
        ),
        "overall": (
            null_double,
            null_double,
            when(any_breached, "BREACH").otherwise("OK"),
        ),
    }
    names = ("value", "threshold", "status")
    return metrics.select(
        unpivot_to_rows(
            "slo",
            {slo: dict(zip(names, row, strict=True)) for slo, row in slos.items()},
        )
    )
