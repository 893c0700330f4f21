"""A ``foreachBatch`` sink for writing streams to tables.

Spark's checkpoint tracks processed files, and the last micro-batch is replayed after a crash. Every batch function in
this package is idempotent, which gives end-to-end exactly-once semantics.

Per-transaction state is kept in the target table rather than in the executors' state store. It has no size limit and
needs no watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.scratch import create_scratch_folder


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, scratch_dir)`` for each micro-batch, then delete that batch's scratch directory.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Otherwise it processes the available
    data and stops.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with create_scratch_folder(stream.sparkSession) as scratch_dir:
            batch_fn(batch_df, scratch_dir)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
