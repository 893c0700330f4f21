"""Storage locations and partitioning of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES, Entity, RawTables
from tillhouse.session import configure
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import DayPartitioning, Table

FACT_PARTITIONING = DayPartitioning(
    "transaction_day", day_of="transaction_ts", cluster_by=("customer_sk", "branch_sk")
)
BY_TRANSACTION_DAY = DayPartitioning("transaction_day", day_of="transaction_ts")
BY_UPDATE_DAY = DayPartitioning("updated_day", day_of="updated_at")
BY_REJECTION_DAY = DayPartitioning("rejected_day", day_of="rejected_at")
BY_CLOSING_MONTH = DayPartitioning("closed_month", day_of="valid_to", by_month=True)

# Warehouse layer of each table written by the daily load and build.
LAYERS = {
    **{entity.raw_table: "raw" for entity in ENTITIES},
    "exchange_rates": "seeds",
    "snap_customers": "snapshots",
    "dim_customer": "marts",
    "dim_branch": "marts",
    "dim_date": "marts",
    "dim_exchange_rate": "marts",
    "fact_transactions": "marts",
    "transactions_rejected": "quarantine",
}
_PARTITIONING = {
    "snap_customers": BY_CLOSING_MONTH,
    "dim_customer": BY_CLOSING_MONTH,
    "fact_transactions": FACT_PARTITIONING,
    "transactions_rejected": BY_REJECTION_DAY,
}

# Columns used only for table maintenance.
_INTERNAL_COLUMNS = {
    "snap_customers": ("closed_month", "is_first"),
    "dim_customer": ("closed_month",),
}


class Warehouse:
    """The tables under ``root``, one folder per layer. Defaults to a temporary warehouse in scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/") if root else create_scratch_folder(spark).path
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Look up a table written by the daily load and build."""
        if name not in self._tables:
            self._tables[name] = self.table_in(
                LAYERS[name], name, _PARTITIONING.get(name)
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read().drop(*_INTERNAL_COLUMNS.get(name, ()))

    def raw(self, entity: Entity) -> Table:
        return self.table(entity.raw_table)

    def read_raw(self) -> RawTables:
        return RawTables(*(self.raw(entity).read() for entity in ENTITIES))

    def table_in(
        self, layer: str, name: str, partitioning: DayPartitioning | None = None
    ) -> Table:
        """Return a handle to any table in ``layer``, such as a streaming sink."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", partitioning)

    def mart(self, name: str, partitioning: DayPartitioning | None = None) -> Table:
        return self.table_in("marts", name, partitioning)

    def report(self, name: str) -> Table:
        return self.table_in("reports", name)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table with ``df`` and read it back."""
        table = self.report(name)
        table.replace(df)
        return table.read()

    def retired_folders(self) -> list[str]:
        """List the data folders, across all layers, that are no longer referenced by any table."""
        fs = FileSystem(self.spark, self.root)
        layers = fs.names_in(self.root)
        tables = (
            self.table_in(layer, name)
            for layer in layers
            for name in fs.names_in(f"{self.root}/{layer}")
        )
        return [
            folder
            for table in tables
            if table.exists()
            for folder in table.retired_folders()
        ]

    def log_folder(self, name: str) -> str:
        """Return the folder for an append-only log of JSON reports."""
        return f"{self.root}/logs/{name}"

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/progress/{stream_name}"
