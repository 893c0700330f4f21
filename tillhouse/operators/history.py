"""SCD Type 2 history: one row per version of a key, valid over ``[valid_from, valid_to)``.

Any number of snapshots can be applied in one pass by comparing each state of a key with the previous one. A key's
window partition holds at most one row per snapshot, regardless of how many source rows it had.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from tillhouse.functions.times import from_micros
from tillhouse.operators.profiling import summarize_each
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table


@dataclass(frozen=True)
class SnapshotSeries:
    """A series of snapshots of a table.

    ``states`` has one row per key and ``seen_at``, with the key's values at that snapshot. A change in a ``tracked``
    column opens a new version; other columns keep their values from the start of the version.

    If the snapshots are full extracts, ``extract_times`` holds their ``seen_at`` values (duplicates are allowed), and a
    key missing from an extract is treated as deleted. Otherwise missing keys are left unchanged.
    """

    states: DataFrame
    key: str
    tracked: Sequence[str]
    extract_times: DataFrame | None = None

    @property
    def values(self) -> list[str]:
        return [
            name for name in self.states.columns if name not in (self.key, "seen_at")
        ]


def build_history(snapshots: SnapshotSeries) -> DataFrame:
    """Build the history from scratch by applying the snapshots in chronological order."""
    return _build_versions(
        snapshots.states.withColumn("valid_from", col("seen_at")),
        snapshots,
        snapshots.extract_times,
    )


def extend_history(
    history_df: DataFrame, snapshots: SnapshotSeries, applied_through: datetime
) -> DataFrame:
    """Extend ``history_df`` with the ``snapshots`` taken after ``applied_through``, the time of its last snapshot.

    Snapshots at or before that time are duplicates or stale, and are ignored.
    """
    watermark = lit(applied_through)
    history_df = history_df.select(
        snapshots.key, "valid_from", "valid_to", *snapshots.values
    )
    current_df = (
        history_df.filter(col("valid_to").isNull())
        .drop("valid_to")
        .withColumn("seen_at", watermark)
    )
    pending_df = snapshots.states.filter(col("seen_at") > watermark).withColumn(
        "valid_from", col("seen_at")
    )
    times_df = snapshots.extract_times
    if times_df is not None:
        times_df = (
            times_df.select("seen_at")
            .filter(col("seen_at") > watermark)
            .union(current_df.select("seen_at").limit(1))
        )
    versions_df = _build_versions(
        current_df.unionByName(pending_df), snapshots, times_df
    )
    return history_df.filter(col("valid_to").isNotNull()).unionByName(versions_df)


def apply_snapshots(table: Table, snapshots: SnapshotSeries) -> None:
    """Create or extend the history stored in ``table``.

    The last snapshot time is stored in the table's metadata, because it cannot be derived from the history rows if
    that snapshot changed nothing.
    """
    times_df = (
        snapshots.states if snapshots.extract_times is None else snapshots.extract_times
    )
    (latest_micros,) = times_df.agg(unix_micros(F.max("seen_at"))).first()
    watermark_micros = table.version().notes.get("applied_through")
    if watermark_micros is None:
        table.replace(build_history(snapshots), applied_through=latest_micros)
    elif latest_micros is not None and latest_micros > watermark_micros:
        table.replace(
            extend_history(table.read(), snapshots, from_micros(watermark_micros)),
            applied_through=latest_micros,
        )


def count_column_changes(
    history_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """For each tracked column, count the versions that changed it, changed only it, or reverted it."""
    window = Window.partitionBy(key).orderBy("valid_from")

    def matches_prior_version(name: str, offset: int) -> Column:
        has_prior_version = lag("valid_from", offset).over(window).isNotNull()
        return when(
            has_prior_version, col(name).eqNullSafe(lag(name, offset).over(window))
        )

    changes_df = history_df.select(
        *((~matches_prior_version(name, 1)).alias(name) for name in tracked_columns),
        *(
            matches_prior_version(name, 2).alias(f"{name}_is_back")
            for name in tracked_columns
        ),
    )
    is_sole_change = sum(col(name).cast("int") for name in tracked_columns) == 1
    counts = {
        name: {
            "changes": count_if(name),
            "sole_changes": count_if(col(name) & is_sole_change),
            "reversals": count_if(col(name) & col(f"{name}_is_back")),
        }
        for name in tracked_columns
    }
    return summarize_each(changes_df, "column_name", counts)


def _build_versions(
    states_df: DataFrame, snapshots: SnapshotSeries, extract_times_df: DataFrame | None
) -> DataFrame:
    """Keep the states that open a version, and close each version at its key's next change or deletion.

    A state ``opens`` a version if it differs from the previous state or its key reappears after a deletion.
    ``gone_at`` is set if the key is missing from the next extract. States with neither are not version boundaries.
    """
    key = snapshots.key
    window = Window.partitionBy(key).orderBy("seen_at")
    tracked_values = struct(*snapshots.tracked)
    is_new_version = ~lag(tracked_values).over(window).eqNullSafe(tracked_values)
    deleted_at = lit(None).cast("timestamp")
    if extract_times_df is not None:
        states_df = states_df.join(_with_next_extract_time(extract_times_df), "seen_at")
        is_new_version = is_new_version | (
            lag("next_extract").over(window) != col("seen_at")
        )
        deleted_at = when(
            ~lead("seen_at").over(window).eqNullSafe(col("next_extract")),
            col("next_extract"),
        )

    boundaries_df = states_df.withColumns(
        {"opens": is_new_version, "gone_at": deleted_at}
    ).filter("opens OR gone_at IS NOT NULL")
    next_boundary = lead(
        when(col("opens"), col("seen_at")).otherwise(col("gone_at"))
    ).over(window)
    versions_df = boundaries_df.withColumn(
        "valid_to", coalesce("gone_at", next_boundary)
    )
    return versions_df.filter("opens").select(
        key, "valid_from", "valid_to", *snapshots.values
    )


def _with_next_extract_time(extract_times_df: DataFrame) -> DataFrame:
    """Return one row per extract, with the time of the next extract."""
    times_df = extract_times_df.select("seen_at").distinct()
    return materialize(
        times_df.withColumn(
            "next_extract", lead("seen_at").over(Window.orderBy("seen_at"))
        )
    )
