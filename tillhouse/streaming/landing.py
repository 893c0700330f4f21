"""Ingest transaction files from the landing area into the raw and fact tables as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import TRANSACTIONS
from tillhouse.jobs.load import came_from, load_files, log_outcomes
from tillhouse.plans.transactions import (
    ingestion_day,
    is_rejected,
    prepare_for_storage,
    get_latest_versions,
    transaction_versions,
    with_typed_columns,
)
from tillhouse.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS
from tillhouse.sources.landing import LandingArea, LandingFile
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sink import start_foreach_batch
from tillhouse.streaming.transactions import merge_versions

PARTS_PER_BATCH = 10_000


def start_landing_to_fact(
    warehouse: Warehouse,
    landing_dir: str,
    fact_table: Table,
    every: str | None = None,
    parts_per_batch: int = PARTS_PER_BATCH,
) -> StreamingQuery:
    """Start a stream that appends each new transaction file to the raw table once and upserts it into ``fact_table``.

    A CSV stream requires a single schema, but each file has its own header, so the stream only discovers paths and
    the batch loader reads the files. Failed files are recorded in the load log and do not stop the stream.
    Each path is processed only once, so files must be fully written before they are moved into place.
    """
    spark = warehouse.spark
    landing = LandingArea(spark, landing_dir)
    raw_table = warehouse.raw(TRANSACTIONS)
    empty_df, _ = prepare_for_storage(
        _deduplicate_and_flag(create_literal_df(spark, [], TRANSACTIONS.raw_schema))
    )
    fact_table.ensure_columns(fact_table.with_day(empty_df).schema)

    def ingest_batch(batch_df: DataFrame, scratch_dir: str) -> None:
        files = sorted(
            {LandingFile.at(row.path) for row in batch_df.collect()} - {None}
        )
        outcomes = load_files(landing, files, TRANSACTIONS, raw_table)
        log_outcomes(warehouse, outcomes)
        # Include skipped files: on replay they are already in the raw table but still need to be merged.
        merge_versions(
            fact_table,
            _deduplicate_and_flag(
                raw_table.read().filter(came_from(outcomes, "loaded", "skipped"))
            ),
            scratch_dir,
        )

    path_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=parts_per_batch,
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        .load(f"{landing.folder}/[0-9]*/*/*/{TRANSACTIONS.name}.csv")
        .select("path")
    )
    return start_foreach_batch(
        path_stream, ingest_batch, warehouse.progress_folder(fact_table.name), every
    )


def _deduplicate_and_flag(raw_df: DataFrame) -> DataFrame:
    latest_df = with_typed_columns(
        get_latest_versions(transaction_versions(raw_df, through="source_file"))
    )
    return latest_df.withColumn("is_quarantined", is_rejected(ingestion_day()))
