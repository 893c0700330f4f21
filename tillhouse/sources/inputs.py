"""Read a folder of input tables, each stored as ``NAME.parquet`` (a single file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from tillhouse.entities import CUSTOMERS, ENTITIES, RawTables
from tillhouse.session import configure
from tillhouse.sources.seeds import RATE_SCHEMA

_SCHEMAS = {
    **{entity.raw_table: entity.raw_schema for entity in ENTITIES},
    "customer_extracts": CUSTOMERS.source_schema.add("extract_date", DateType()),
    "exchange_rates": RATE_SCHEMA,
    "landing_files": "file_id bigint, path string, entity string, drop_date date, header string",
    "landing_records": "record_id bigint, file_id bigint, record string",
    "late_customer_files": "file_id bigint, path string, drop_date date, header string, delivered_at timestamp",
    "late_customer_records": "record_id bigint, file_id bigint, record string",
    "workbooks": (
        "delivery_id bigint, drop_date date, allow_overwrite boolean, "
        "sheets array<struct<name: string, header: array<string>>>"
    ),
    "workbook_rows": "row_id bigint, delivery_id bigint, sheet_no int, cells array<string>",
    "job_runs": "run_id string, job_name string, status string, started_at timestamp, finished_at timestamp",
    "build_results": "run_id string, written_at timestamp, body string",
}

# A micro-batch reads whole files up to this total size, which limits reprocessing when a stream restarts.
STREAM_BATCH_BYTES = 256 * 2**30

# By default, a file stream ignores files a week older than the newest it has seen, which could skip late-arriving files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Inputs:
    """Readers for the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, ignoring columns that the source added later."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of all its files."""
        return self.spark.read.option("mergeSchema", True).parquet(self.path(name))

    def read_raw(self) -> RawTables:
        return RawTables(*(self.read(entity.raw_table) for entity in ENTITIES))

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(_SCHEMAS[name]).options(
            maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
        )
        # The file source requires a folder or a glob pattern. Using a glob also supports single-file tables.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")
