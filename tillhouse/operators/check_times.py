"""Compute monitoring values as of each scheduled check time, for all checks in a single pass."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tillhouse.functions.times import micros_between


@dataclass(frozen=True)
class CheckTimes:
    """A schedule of checks from ``first`` to ``last`` inclusive, at the fixed interval ``every``."""

    first: datetime
    last: datetime
    every: timedelta = timedelta(days=1)

    @classmethod
    def once(cls, now: datetime) -> CheckTimes:
        return cls(now, now)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with its ``checked_at`` timestamp."""
        checks_df = spark.range(
            0, (self.last - self.first) // self.every + 1, numPartitions=1
        )
        offset = col("id") * self._step_micros
        return checks_df.select(
            timestamp_micros(unix_micros(lit(self.first)) + offset).alias("checked_at")
        )

    def running_max(self, *event_dfs: DataFrame) -> DataFrame:
        """Return each column's maximum per check, over the events with ``known_at`` at or before the check time.

        The DataFrames may have different value columns. Events are pre-aggregated by the earliest check at or after
        ``known_at``, so the window processes one row per check regardless of the number of events.
        """
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        events_df = reduce(union, event_dfs).filter(col("known_at") <= self.last)
        value_cols = [name for name in events_df.columns if name != "known_at"]

        clamped_time = greatest("known_at", lit(self.first))
        micros_to_next_check = pmod(
            -micros_between(lit(self.first), clamped_time), lit(self._step_micros)
        )
        aligned_df = events_df.select(
            timestamp_micros(unix_micros(clamped_time) + micros_to_next_check).alias(
                "checked_at"
            ),
            *value_cols,
        )
        per_check_df = (
            union(
                self.frame(events_df.sparkSession),
                aligned_df.filter(col("checked_at") <= self.last),
            )
            .groupBy("checked_at")
            .agg(*(F.max(name).alias(name) for name in value_cols))
        )
        running_window = Window.orderBy("checked_at").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return per_check_df.select(
            "checked_at",
            *(F.max(name).over(running_window).alias(name) for name in value_cols),
        )

    @property
    def _step_micros(self) -> int:
        return self.every // timedelta(microseconds=1)
