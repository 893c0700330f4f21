"""Top-down forecast of daily branch volume: each branch's share of sales times the chain-wide daily forecast.

Branch-level data is too noisy to estimate weekly seasonality, so seasonality and trend are fitted on the daily totals.
Both use medians, which are robust to outliers such as promotions and outages.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    lit,
    posexplode,
    to_date,
    try_divide,
)

from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def holds(self, day: Column) -> Column:
        return day.between(self.first, self.last)


def forecast_totals(history: dict[date, int], days: list[date]) -> list[float]:
    """Forecast the chain-wide total for each of ``days`` as the weekday median scaled by a linear trend."""
    ordinals = np.array([day.toordinal() for day in sorted(history)])
    totals = np.array([history[day] for day in sorted(history)], dtype=float)
    medians = np.array(
        [
            _weekday_median(totals[ordinals % 7 == weekday], totals)
            for weekday in range(7)
        ]
    )

    is_open = medians[ordinals % 7] > 0
    ordinals, deseasonalized = (
        ordinals[is_open],
        totals[is_open] / medians[ordinals[is_open] % 7],
    )
    half = len(ordinals) // 2
    target_ordinals = np.array([day.toordinal() for day in days])
    if half < 7:
        return medians[target_ordinals % 7].tolist()
    slope = np.median(
        (deseasonalized[-half:] - deseasonalized[:half])
        / (ordinals[-half:] - ordinals[:half])
    )
    return np.maximum(
        medians[target_ordinals % 7]
        * (1 + slope * (target_ordinals - np.median(ordinals))),
        0,
    ).tolist()


def _weekday_median(weekday_totals: np.ndarray, all_totals: np.ndarray) -> float:
    return float(np.median(weekday_totals if len(weekday_totals) else all_totals))


def branch_volume_baseline(
    transactions: DataFrame, branches: DataFrame, training: Period, forecast: Period
) -> DataFrame:
    """Return ``actual_rows`` and ``expected_rows`` per branch and ``forecast`` day, fitting on ``training`` only."""
    day = col("day")
    branch_ids = branches.select("branch_id").distinct()
    sales = transactions.select("branch_id", to_date("transaction_ts").alias("day"))
    counts = sales.groupBy("branch_id", "day").agg(count("*").alias("actual_rows"))
    counts = materialize(counts.join(branch_ids, "branch_id"))

    train_counts = counts.filter(training.holds(day))
    history = dict.fromkeys(training.days(), 0) | dict(
        train_counts.groupBy("day").agg(F.sum("actual_rows")).collect()
    )
    totals = forecast_totals(history, forecast.days())
    share = coalesce(try_divide("sales", lit(sum(history.values()))), lit(0.0))
    expected = (
        branch_ids.join(
            train_counts.groupBy("branch_id").agg(F.sum("actual_rows").alias("sales")),
            "branch_id",
            "left",
        )
        .select("branch_id", "sales", posexplode(lit(totals)).alias("offset", "total"))
        .withColumns(
            {
                "day": date_add(lit(forecast.first), "offset"),
                "expected_rows": share * col("total"),
            }
        )
    )
    with_actuals = expected.join(
        counts.filter(forecast.holds(day)), ["branch_id", "day"], "left"
    )
    return with_actuals.select(
        "branch_id", "day", "actual_rows", "expected_rows"
    ).fillna(0, "actual_rows")
