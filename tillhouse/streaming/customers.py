"""Maintain the SCD Type 2 customer history from a stream of raw customer loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.dedup import prefilter_by_key
from tillhouse.operators.history import build_history
from tillhouse.operators.merge import overwrite_by_key
from tillhouse.plans.customers import KEY, deduplicate_per_load, build_load_snapshots
from tillhouse.sources.table import Table
from tillhouse.streaming.sink import start_foreach_batch


def start_customer_history(
    raw_stream: DataFrame,
    records_table: Table,
    history_table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the SCD Type 2 ``history_table`` as if a snapshot were taken after every load.

    ``records_table`` accumulates the deduplicated customer records of each load. Each micro-batch rebuilds the history
    of its customers from that table, so batches may contain multiple or partial loads, arrive late, or be replayed.
    If the history is partitioned by version end date, only partitions with changed versions are rewritten.
    """

    def update_history(batch_df: DataFrame, scratch_dir: str) -> None:
        records_table.append(deduplicate_per_load(batch_df))
        if not history_table.exists():
            history_table.replace(
                build_history(build_load_snapshots(records_table.read()))
            )
            return
        history_df = build_history(
            build_load_snapshots(prefilter_by_key(records_table.read(), batch_df, KEY))
        )
        overwrite_by_key(history_table, history_df, KEY, scratch_dir)
        history_table.reclaim()

    return start_foreach_batch(
        raw_stream, update_history, checkpoint_dir, trigger_interval
    )
