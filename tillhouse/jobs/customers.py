"""Incremental updates of the customer history (SCD Type 2) and dimension, limited to the customers in new loads.

The history always matches a full rebuild from the raw layer, regardless of load order. Applied loads are tracked in the
table metadata, and customers in any other load are recomputed from all their records. Closed versions are partitioned
by end month, so a daily load rewrites only the open versions and one month, leaving older partitions untouched.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from tillhouse.functions.times import from_micros
from tillhouse.operators.merge import overwrite_by_key
from tillhouse.operators.sieve import split_by_keys
from tillhouse.plans import star
from tillhouse.plans.customers import (
    KEY,
    build_customer_history,
    build_customer_history_prefiltered,
)
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table


def update_customer_history(
    history: Table, raw_df: DataFrame, arrivals: Mapping[str, datetime] | None = None
) -> None:
    """Create or update the ``history`` table from the raw customer records in ``raw_df``.

    A load takes effect at its ``ingestion_ts``. A load that predates already applied loads restates the history:
    versions may be added, shifted or removed. The ``restatements`` counter in the table metadata signals that the fact
    table must be re-keyed.

    ``arrivals`` maps source files to later effective times, which avoids restating the history. These overrides are
    persisted in the metadata, and a file that was already applied keeps its original effective time.
    """
    metadata = history.version().notes
    applied_loads = {tuple(load) for load in metadata.get("loads", ())}
    raw_loads = {
        tuple(load)
        for load in raw_df.groupBy("source_file", unix_micros("ingestion_ts"))
        .count()
        .collect()
    }
    if history.exists() and raw_loads == applied_loads:
        return

    applied_files = {file for file, _, _ in applied_loads}
    arrivals = {
        file: arrival_ts
        for file, arrival_ts in (arrivals or {}).items()
        if file not in applied_files
    }
    arrivals |= {
        file: datetime.fromisoformat(iso_ts)
        for file, iso_ts in metadata.get("arrivals", {}).items()
    }

    def get_effective_times(loads: set[tuple]) -> list[datetime]:
        return [
            arrivals.get(file, from_micros(ingestion_micros))
            for file, ingestion_micros, _ in loads
        ]

    is_append_only = applied_loads < raw_loads
    is_restatement = bool(applied_loads) and not (
        is_append_only
        and min(get_effective_times(raw_loads - applied_loads))
        > max(get_effective_times(applied_loads))
    )
    metadata = {
        "loads": sorted(raw_loads),
        "arrivals": {
            file: arrival_ts.isoformat() for file, arrival_ts in arrivals.items()
        },
        "restatements": metadata.get("restatements", 0) + is_restatement,
    }
    if not (applied_loads and is_append_only):
        with create_scratch_folder(raw_df.sparkSession) as scratch_folder:
            history.replace(
                _repartition_closed_versions(
                    history,
                    build_customer_history_prefiltered(
                        raw_df, arrivals, scratch_folder
                    ),
                ),
                gathered=True,
                **metadata,
            )
        return
    new_records_df = raw_df.filter(
        col("source_file").isin([file for file, _, _ in raw_loads - applied_loads])
    )
    affected_records_df, _ = split_by_keys(raw_df, new_records_df, KEY)
    with create_scratch_folder(raw_df.sparkSession) as scratch_folder:
        overwrite_by_key(
            history,
            build_customer_history(affected_records_df, arrivals),
            KEY,
            scratch_folder,
            **metadata,
        )


def update_customer_dimension(dimension: Table, history: Table) -> None:
    """Sync ``dimension`` with ``history``. They share a partitioning scheme, so only changed partitions are copied."""
    history_version = history.version()
    metadata = {
        "history_version": history_version.number,
        "restatements": history_version.notes["restatements"],
    }
    synced_version = dimension.version().notes.get("history_version")
    if synced_version is None:
        dimension.replace(
            star.customer_dimension(history.read_to_copy()), gathered=True, **metadata
        )
    elif synced_version != history_version.number:
        months = history.days_changed_since(synced_version)
        members_df = dimension.with_day(
            star.customer_dimension(
                history.read_to_copy().filter(history.on_days(months))
            )
        )
        # The unknown member is an open version, so it is written only when the open partition is rewritten.
        dimension.replace_days(
            members_df.filter(dimension.on_days(months)),
            months,
            gathered=True,
            **metadata,
        )


def _repartition_closed_versions(history: Table, versions_df: DataFrame) -> DataFrame:
    """Repartition closed versions by month. Open versions, the majority, share a table partition and skip the shuffle."""
    is_open = col("valid_to").isNull()
    return history.with_day(versions_df.filter(is_open)).unionByName(
        history.gather(versions_df.filter(~is_open))
    )
