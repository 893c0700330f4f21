"""The three source entities and their schema contracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_TYPE = DecimalType(18, 4)
CONVERTED_MONEY_TYPE = DecimalType(38, 8)

# Audit columns that the loader adds to every raw row: the ingestion timestamp and the source landing file.
LOAD_METADATA_COLUMNS = ("ingestion_ts", "source_file")


@dataclass(frozen=True)
class Entity:
    """A source record type.

    ``columns`` is its schema contract, in raw table order with the business key first. ``broken_marker`` is the sentinel
    ID that the source sets on a transaction whose foreign key to this entity is invalid.
    """

    name: str
    columns: tuple[str, ...]
    money_columns: tuple[str, ...] = ()
    status_column: str | None = None
    broken_marker: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def source_schema(self) -> StructType:
        """The schema of the contract columns in the raw table: decimals for money, strings for everything else."""
        return StructType(
            [
                StructField(c, MONEY_TYPE if c in self.money_columns else StringType())
                for c in self.columns
            ]
        )

    @property
    def raw_schema(self) -> StructType:
        return self.source_schema.add("ingestion_ts", TimestampType()).add(
            "source_file", StringType()
        )


TRANSACTIONS = Entity(
    name="transactions",
    columns=(
        "transaction_id",
        "customer_id",
        "branch_id",
        "transaction_date",
        "amount",
        "payment_method",
        "transaction_status",
        "channel",
        "updated_at",
        "merchant_category",
        "device_type",
        "currency",
        "fraud_flag",
        "promo_code",
    ),
    money_columns=("amount",),
)

CUSTOMERS = Entity(
    name="customers",
    columns=(
        "customer_id",
        "customer_name",
        "city",
        "registration_date",
        "customer_status",
        "customer_segment",
        "email",
        "phone_number",
        "birth_date",
        "occupation",
        "income_band",
        "kyc_status",
    ),
    status_column="customer_status",
    broken_marker="C99999",
)

BRANCHES = Entity(
    name="branches",
    columns=(
        "branch_id",
        "branch_name",
        "region",
        "branch_status",
        "branch_type",
        "opening_date",
        "manager_name",
        "city",
    ),
    status_column="branch_status",
    broken_marker="B999",
)

ENTITIES = (CUSTOMERS, TRANSACTIONS, BRANCHES)
MASTER_ENTITIES = (CUSTOMERS, BRANCHES)


@dataclass(frozen=True)
class RawTables:
    """The append-only raw table for each entity."""

    customers: DataFrame
    transactions: DataFrame
    branches: DataFrame

    def of(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def ingested_before(self, cutoff: datetime) -> RawTables:
        """Return a point-in-time view of the tables, with only the rows ingested before ``cutoff``."""
        return RawTables(
            *(
                self.of(entity).filter(col("ingestion_ts") < cutoff)
                for entity in ENTITIES
            )
        )
