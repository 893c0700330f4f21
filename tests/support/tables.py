"""Builders for small input tables. All names, addresses and numbers are synthetic test data."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import BRANCHES, CUSTOMERS, TRANSACTIONS

_TEXT = pa.string()
_ID = pa.int64()
_DAY = pa.date32()
_TIME = pa.timestamp("us", "UTC")
_MONEY = pa.decimal128(18, 4)
_LOAD_METADATA_FIELDS = {"ingestion_ts": _TIME, "source_file": _TEXT}
_SHEETS_TYPE = pa.list_(pa.struct({"name": _TEXT, "header": pa.list_(_TEXT)}))


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, _TEXT)


SCHEMAS = {
    "raw_transactions": (
        _string_fields(*TRANSACTIONS.columns)
        | {"amount": _MONEY}
        | _LOAD_METADATA_FIELDS
        | _string_fields("installment_months", "terminal_note")
    ),
    "raw_customers": _string_fields(*CUSTOMERS.columns) | _LOAD_METADATA_FIELDS,
    "raw_branches": _string_fields(*BRANCHES.columns) | _LOAD_METADATA_FIELDS,
    "customer_extracts": _string_fields(*CUSTOMERS.columns) | {"extract_date": _DAY},
    "exchange_rates": {"currency": _TEXT, "rate_date": _DAY, "rate_to_idr": _MONEY},
    "landing_files": {
        "file_id": _ID,
        "path": _TEXT,
        "entity": _TEXT,
        "drop_date": _DAY,
        "header": _TEXT,
    },
    "landing_records": {"record_id": _ID, "file_id": _ID, "record": _TEXT},
    "late_customer_files": {
        "file_id": _ID,
        "path": _TEXT,
        "drop_date": _DAY,
        "header": _TEXT,
        "delivered_at": _TIME,
    },
    "late_customer_records": {"record_id": _ID, "file_id": _ID, "record": _TEXT},
    "workbooks": {
        "delivery_id": _ID,
        "drop_date": _DAY,
        "allow_overwrite": pa.bool_(),
        "sheets": _SHEETS_TYPE,
    },
    "workbook_rows": {
        "row_id": _ID,
        "delivery_id": _ID,
        "sheet_no": pa.int32(),
        "cells": pa.list_(_TEXT),
    },
    "job_runs": _string_fields("run_id", "job_name", "status")
    | {"started_at": _TIME, "finished_at": _TIME},
    "build_results": {"run_id": _TEXT, "written_at": _TIME, "body": _TEXT},
}


def at(text: str) -> datetime:
    """Parse a string such as ``05-01`` or ``05-01 06:30`` as a UTC timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=timezone.utc)


def day(text: str) -> date:
    return at(text).date()


def _make_load_metadata(entity: str, loaded: str) -> dict:
    return {
        "ingestion_ts": at(loaded),
        "source_file": f"landing/{at(loaded):%Y/%m/%d}/{entity}.csv",
    }


def make_transaction(
    transaction_id: str,
    sold: str = "05-01 10:00",
    updated: str = "05-01 12:00",
    loaded: str = "05-02",
    **overrides: object,
) -> dict:
    """Build a raw transaction from defaults that pass every data quality rule, then apply ``overrides``."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "branch_id": "B1",
        "transaction_date": f"{at(sold):%Y-%m-%d %H:%M:%S}",
        "amount": Decimal(10),
        "payment_method": "Cash",
        "transaction_status": "SUCCESS",
        "channel": "WEB",
        "updated_at": f"{at(updated):%Y-%m-%d %H:%M:%S}",
        "merchant_category": "FOOD",
        "device_type": "IOS",
        "currency": "USD",
        "fraud_flag": "N",
        "promo_code": None,
        **_make_load_metadata("transactions", loaded),
        **overrides,
    }


def make_customer(customer_id: str, loaded: str = "05-01", **overrides: object) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Test Customer",
        "city": "Medan",
        "registration_date": "2025-01-01 08:00:00",
        "customer_status": "ACTIVE",
        "customer_segment": "GOLD",
        "email": f"{customer_id}@example.test",
        "phone_number": None,
        "birth_date": "1990-01-01",
        "occupation": "Clerk",
        "income_band": "<5M",
        "kyc_status": "PENDING",
        **_make_load_metadata("customers", loaded),
        **overrides,
    }


def make_branch(branch_id: str, loaded: str = "05-01", **overrides: object) -> dict:
    return {
        "branch_id": branch_id,
        "branch_name": "Medan Square",
        "region": "West",
        "branch_status": "ACTIVE",
        "branch_type": "REGULAR",
        "opening_date": "2020-01-01",
        "manager_name": "Test Manager",
        "city": "Medan",
        **_make_load_metadata("branches", loaded),
        **overrides,
    }


def make_rate(currency: str, valid_from: str, rate_to_idr: object) -> dict:
    return {
        "currency": currency,
        "rate_date": day(valid_from),
        "rate_to_idr": Decimal(rate_to_idr),
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_rows(input_dir: Path | str, table_name: str, rows: Sequence[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet part file."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(input_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables to ``input_dir``. Tables not given in ``rows`` are written empty."""
    for table_name in SCHEMAS:
        append_rows(input_dir, table_name, rows.get(table_name, ()))
    return str(input_dir)


def format_csv_line(fields: Iterable[object], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_landing_file(
    landing_dir: Path,
    drop_date: str,
    entity: str,
    columns: Sequence[str],
    *records: dict | str,
) -> Path:
    """Write a CSV file to a landing area. Each record is a dict to select ``columns`` from, or a preformatted line."""
    path = landing_dir / f"{at(drop_date):%Y/%m/%d}" / f"{entity}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        (
            r
            if isinstance(r, str)
            else format_csv_line(r.get(name.strip()) for name in columns)
        )
        for r in records
    ]
    path.write_bytes(
        "".join(f"{line}\n" for line in [",".join(columns), *lines]).encode()
    )
    return path
