"""Generate small synthetic input tables dominated by edge cases.

Values are sampled from short lists so that rows tie on every sort key. Timestamps fall on and around every
boundary that the queries use. Keys are skewed: one transaction id and one customer each have a third of the rows.
"""

from __future__ import annotations

import csv
import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support.tables import (
    at,
    make_branch,
    format_csv_line,
    make_customer,
    day,
    make_rate,
    make_transaction,
)
from tillhouse.entities import BRANCHES, CUSTOMERS, TRANSACTIONS

LOAD_TIMES = (
    "03-01 06:00",
    "03-02 06:00:00.000001",
    "04-14 23:59:59",
    "04-15 00:00",
    "05-21 02:00",
    "05-24 12:00",
    "05-24 23:59:59.999999",
    "05-25 00:00",
    "05-30 02:00",
    "06-02 02:00",
    "06-03 00:00",
    "06-03 09:00",
)

EXTRACT_DATES = ("03-01", "04-01", "04-15", "05-22", "06-01")

MALFORMED_TIMESTAMPS = (
    None,
    "",
    "2026-05-23",
    "2026-05-23T10:00:00",
    "2026/05/23 10:00:00",
    "2026/05/23",
    "2026-5-3 1:02:03",
    "2026-02-30 10:00:00",
    "2026-05-23 24:00:00",
    "2026-05-23 10:00:60",
    "2026-05-23 10:00:00 ",
    "2026-05-23 10:00:00\n",
    " 2026-05-23 1:00:00",
    "2026-05-23 1:0:0.25",
    "2026-05-23 10:00:0Z",
    "2026-05-23 10:00:00.5",
    "0000-00-00 00:00:00",
    "２０２６-05-23 10:00:00",
    "now",
)

BOUNDARY_TIMESTAMPS = (
    "2026-03-01 00:00:00",
    "2026-04-16 23:59:59",
    "2026-04-17 00:00:00",
    "2026-05-01 00:00:00",
    "2026-05-20 12:00:00",
    "2026-05-25 00:00:00",
    "2026-06-03 12:00:00",
    "2026-06-03 23:59:59",
    "2026-06-04 00:00:00",
    "1899-12-31 23:59:59",
    "1582-10-10 00:00:00",
    "0001-01-01 00:00:00",
    "2019-12-31 23:59:59",
    "2031-01-01 00:00:00",
    "9999-12-31 23:59:59",
)

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "NULL",
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "\n",
    "#hash",
    "tab\t",
    "nul\0byte",
    "日本語 🙂",
    "x" * 5_000,
)

AMOUNTS = (
    None,
    "-5",
    "-0.0001",
    "0",
    "0.0001",
    "10",
    "10",
    "12.3456",
    "250000",
    "99999999999999.9999",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    random = Random(seed)
    return {
        "raw_transactions": _with_duplicates(
            random, [_random_transaction(random) for _ in range(1_500)]
        ),
        "raw_customers": _with_duplicates(
            random, [_random_customer(random) for _ in range(300)]
        ),
        "customer_extracts": _with_duplicates(
            random, [_random_extract_row(random) for _ in range(200)]
        ),
        "raw_branches": _with_duplicates(
            random, [_random_branch(random) for _ in range(40)]
        ),
        "exchange_rates": [
            make_rate("IDR", "01-01", 1),
            make_rate("USD", "03-01", "14000.1234"),
            make_rate("usd", "03-01", 7),
            make_rate("USD", "04-17", 15_000),
            make_rate("SGD", "05-24", 10_000),
            make_rate(" USD", "05-01", 0),
            make_rate("", "05-01", "99999999999999.9999"),
        ],
        **_generate_landing_tables(random),
        **_generate_workbook_tables(random),
        **_generate_late_customer_tables(Random(seed)),
        "job_runs": _with_duplicates(
            random, [_random_job_run(random, run_number) for run_number in range(200)]
        ),
        "build_results": _generate_build_results(),
    }


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 10)
    random.shuffle(rows)
    return rows


def _random_id(random: Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{0 if random.random() < 1 / 3 else random.randrange(cardinality)}"


def _biased_choice(
    random: Random, common_value: object, *rare_values: object
) -> object:
    return common_value if random.random() < 0.8 else random.choice(rare_values)


def _random_transaction(random: Random, load_time: str | None = None) -> dict:
    load_time = load_time or random.choice(LOAD_TIMES)
    updated_at = at(load_time[:5]) - timedelta(
        hours=random.choice([-12, 0, 0, 12, 36, 60, 72, 84, 240])
    )
    updated_at -= timedelta(seconds=random.choice([0, 0, 0, 1]))
    transaction_time = updated_at - timedelta(
        hours=random.choice([-1, 1, 24, 25, 96]), seconds=random.choice([0, 0, -1])
    )
    amount = random.choice(AMOUNTS)
    return make_transaction(
        _random_id(random, "T", 500),
        loaded=load_time,
        customer_id=_biased_choice(
            random,
            _random_id(random, "C", 70),
            None,
            "",
            "c1",
            "C1 ",
            "C99999",
            "B999",
            "UNKNOWN",
        ),
        branch_id=_biased_choice(
            random,
            _random_id(random, "B", 12),
            None,
            "",
            "b1",
            "B999",
            "C99999",
            "UNKNOWN",
        ),
        transaction_date=_biased_choice(
            random,
            f"{transaction_time:%Y-%m-%d %H:%M:%S}",
            *MALFORMED_TIMESTAMPS,
            *BOUNDARY_TIMESTAMPS,
        ),
        updated_at=_biased_choice(
            random, f"{updated_at:%Y-%m-%d %H:%M:%S}", *MALFORMED_TIMESTAMPS
        ),
        amount=amount and Decimal(amount),
        payment_method=_biased_choice(random, "Cash", None, "cash", "QRIS", "Barter"),
        transaction_status=_biased_choice(
            random, "SUCCESS", None, "success", "SUCCESS ", "FAILED"
        ),
        channel=_biased_choice(random, "WEB", None, "", "UNKNOWN", "MOBILE"),
        merchant_category=_biased_choice(random, "FOOD", None, "food", "～", "🙂"),
        currency=random.choice(
            ["USD", "USD", "IDR", "usd", "SGD", "EUR", " USD", "", None]
        ),
        fraud_flag=random.choice(["N", "N", "n", "Y", "y", "Y ", "yes", None]),
        promo_code=_biased_choice(random, None, *EDGE_CASE_STRINGS),
        installment_months=random.choice([None, "3", "06"]),
        terminal_note=random.choice(EDGE_CASE_STRINGS),
    )


def _random_customer(random: Random) -> dict:
    customer_id = _random_id(random, "C", 60)
    shared_email = f"shared{random.randrange(20)}@example.test"
    registered_at = random.choice(
        ["2025-01-01 08:00:00", "2025-01-01 20:00:00", "2025-01-02 00:00:00"]
    )
    return make_customer(
        customer_id,
        loaded=random.choice(LOAD_TIMES),
        customer_name=random.choice(EDGE_CASE_STRINGS),
        registration_date=_biased_choice(random, registered_at, *MALFORMED_TIMESTAMPS),
        customer_status=random.choice(
            ["ACTIVE", "INACTIVE", "inactive", "INACTIVE ", "Suspended", None]
        ),
        customer_segment=_biased_choice(random, "GOLD", "gold", "Bronze", None),
        email=_biased_choice(
            random,
            f"{customer_id}@example.test",
            shared_email,
            f" {shared_email.upper()} ",
            "0001",
            "",
            " ",
            None,
        ),
        phone_number=_biased_choice(
            random, None, f"000{random.randrange(20)}", " 0001", "", " "
        ),
        birth_date=_biased_choice(
            random,
            "1990-01-01",
            "1990-02-30",
            "1990-1-1",
            "1990-01-01 00:00:00",
            "0001-01-01",
            None,
        ),
        kyc_status=_biased_choice(
            random, "VERIFIED", "verified", "PENDING", "missing", None
        ),
    )


def _random_extract_row(random: Random) -> dict:
    return _random_customer(random) | {
        "extract_date": day(random.choice(EXTRACT_DATES))
    }


def _random_branch(random: Random) -> dict:
    return make_branch(
        _random_id(random, "B", 10),
        loaded=random.choice(LOAD_TIMES[::3]),
        branch_name=random.choice(
            ["Medan Square", "MEDAN", "Médan", "100% Mall", "", None]
        ),
        city=random.choice(
            ["Medan", "medan", " Medan\t", "M_dan", "%", "Médan", " ", "", None]
        ),
        region=random.choice(["West", "east", "North", None]),
        branch_status=random.choice(["ACTIVE", "Inactive", "Closed", None]),
        opening_date=random.choice(
            ["2020-02-29", "2021-02-29", "20200101", "2020-01-01 ", None]
        ),
    )


def _generate_landing_tables(random: Random) -> dict[str, list[dict]]:
    files, records = [], []

    def add_file(
        drop_date: str,
        entity: str,
        header: list[str],
        num_rows: int = 30,
        extra_row: dict | str | None = None,
    ) -> None:
        make_row = {"customers": _random_customer, "branches": _random_branch}.get(
            entity, lambda r: _random_transaction(r, drop_date)
        )
        rows = [
            make_row(random)
            | {"loyalty_tier": random.choice(EDGE_CASE_STRINGS), "a.b c": "x"}
            for _ in range(num_rows)
        ]
        if isinstance(extra_row, dict):
            rows.append(rows[0] | extra_row)
        quoting_modes = random.choices([csv.QUOTE_MINIMAL, csv.QUOTE_ALL], k=len(rows))
        lines = [
            format_csv_line((row.get(name.strip()) for name in header), quoting)
            for row, quoting in zip(rows, quoting_modes, strict=True)
        ]
        lines += lines[:2] + ([extra_row] if isinstance(extra_row, str) else [])
        file = {
            "file_id": len(files),
            "entity": entity,
            "drop_date": day(drop_date),
            "header": ",".join(header),
        }
        files.append(file | {"path": f"landing/{at(drop_date):%Y/%m/%d}/{entity}.csv"})
        records.extend({"file_id": file["file_id"], "record": line} for line in lines)

    transaction_cols, customer_cols, branch_cols = (
        list(entity.columns) for entity in (TRANSACTIONS, CUSTOMERS, BRANCHES)
    )
    add_file("06-03", "transactions", transaction_cols)
    add_file(
        "06-04",
        "transactions",
        [f" {name}" for name in sorted([*transaction_cols, "terminal_note"])],
        num_rows=200,
    )
    add_file(
        "06-05",
        "transactions",
        [*transaction_cols, "only_in_a_failed_file"],
        extra_row={"amount": "1e3"},
    )
    add_file(
        "06-06",
        "transactions",
        [*transaction_cols, "only_in_an_empty_file"],
        num_rows=0,
    )
    add_file(
        "06-07",
        "transactions",
        [*transaction_cols[:-2], "loyalty_tier", "a.b c"],
        extra_row={"amount": "-007.50"},
    )
    add_file(
        "06-08", "transactions", transaction_cols, extra_row={"transaction_id": ""}
    )
    add_file(
        "06-09",
        "transactions",
        [name for name in transaction_cols if name not in ("amount", "updated_at")],
    )
    add_file("06-10", "transactions", transaction_cols, extra_row="T1,too,few")
    add_file(
        "06-11",
        "transactions",
        transaction_cols,
        extra_row="T1" + "," * len(transaction_cols),
    )
    add_file(
        "06-12",
        "transactions",
        transaction_cols,
        extra_row={"amount": "100000000000000"},
    )
    add_file("06-13", "transactions", transaction_cols, extra_row="")
    add_file("06-14", "transactions", transaction_cols)
    add_file("06-15", "transactions", transaction_cols[1:])
    add_file("06-03", "customers", customer_cols)
    add_file("06-04", "customers", [*reversed(customer_cols), "referral_code"])
    add_file("06-05", "customers", customer_cols[:-1])
    add_file("06-06", "customers", customer_cols, extra_row={"customer_id": None})
    add_file("06-07", "customers", customer_cols, extra_row="C1,short")
    add_file("06-04", "branches", branch_cols[:-1], extra_row={"branch_id": "B11"})
    add_file("06-04", "refunds", transaction_cols)
    return {
        "landing_files": files,
        "landing_records": [r | {"record_id": n} for n, r in enumerate(records)],
    }


def _generate_late_customer_tables(random: Random) -> dict[str, list[dict]]:
    """Generate out-of-order deliveries: two at the same time, one for a date already in raw, and one path sent three times."""
    customer_cols = list(CUSTOMERS.columns)
    deliveries = [
        ("05-10", "06-04 08:00", customer_cols, ["C1,short"]),
        ("05-10", "06-05 08:00", customer_cols[::-1], []),
        ("05-10", "06-07 08:00", customer_cols, []),
        ("02-01", "06-05 08:00", [*customer_cols, "referral_code"], []),
        (LOAD_TIMES[0], "06-06 08:00", customer_cols, []),
        ("04-20", "06-06 09:30", customer_cols[:-1], []),
    ]
    files, records = [], []
    for file_id, (drop_date, delivered_at, header, extra_lines) in enumerate(
        deliveries
    ):
        file = {
            "file_id": file_id,
            "path": f"landing/{at(drop_date):%Y/%m/%d}/customers.csv",
            "drop_date": day(drop_date),
        }
        files.append(
            file | {"header": ",".join(header), "delivered_at": at(delivered_at)}
        )
        lines = [
            format_csv_line(map(_random_customer(random).get, header))
            for _ in range(40)
        ]
        records += [
            {"file_id": file_id, "record": line}
            for line in lines + lines[:2] + extra_lines
        ]
    records_with_ids = [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]
    return {"late_customer_files": files, "late_customer_records": records_with_ids}


def _generate_workbook_tables(random: Random) -> dict[str, list[dict]]:
    required_sheets = ["customers", "transactions", "branches"]
    deliveries = [
        ("06-15", False, required_sheets),
        ("06-15", False, required_sheets),
        ("06-16", True, ["customers", "branches", None]),
        (
            "06-16",
            False,
            [" Customers ", "Notes", "transactions", "BRANCHES", "Transactions"],
        ),
        ("06-16", True, required_sheets),
        ("06-16", False, required_sheets),
        ("06-17", True, required_sheets),
        ("06-17", True, []),
    ]
    headers = [["only"], [""], ["id", "a, b", " padded ", "id"], ["id", "two\nlines"]]
    workbooks, rows = [], []
    for delivery_id, (drop_date, overwrite, sheet_names) in enumerate(
        deliveries, start=8
    ):
        sheets = [
            {"name": name, "header": random.choice(headers)} for name in sheet_names
        ]
        workbooks.append(
            {
                "delivery_id": delivery_id,
                "drop_date": day(drop_date),
                "allow_overwrite": overwrite,
                "sheets": sheets,
            }
        )
        for sheet_no in range(len(sheet_names) + 1):
            for _ in range(random.choice([0, 40, 40])):
                cells = random.choices(EDGE_CASE_STRINGS, k=random.randrange(6))
                rows.append(
                    {
                        "row_id": len(rows),
                        "delivery_id": delivery_id,
                        "sheet_no": sheet_no,
                        "cells": cells,
                    }
                )
    return {"workbooks": workbooks[::-1], "workbook_rows": rows}


def _random_job_run(random: Random, run_number: int) -> dict:
    started_at = at("02-27 06:00") + timedelta(days=random.randrange(100))
    finished_at = started_at + timedelta(
        hours=random.choice([0.5, 1, 1, 6]), seconds=random.choice([0, 1])
    )
    return {
        "run_id": f"run-{run_number}",
        "job_name": _biased_choice(
            random, "warehouse-daily", "Warehouse-Daily", "export", None
        ),
        "status": _biased_choice(
            random, "SUCCESS", "FAILED", "RUNNING", "success", None
        ),
        "started_at": _biased_choice(random, started_at, started_at, None),
        "finished_at": _biased_choice(random, finished_at, finished_at, None),
    }


def _generate_build_results() -> list[dict]:
    passed = json.dumps(
        {"results": [{"status": "success"}, {"status": "warn", "message": "error"}]},
        indent=2,
    )
    failed = '{"results": [{"status": "fail"}, {"status": "error"}, {}]}'
    bodies = [
        passed,
        failed,
        None,
        "",
        "null",
        "[]",
        f"[{failed}]",
        failed[:-1],
        failed + " and more",
        failed + "}",
        failed + ',"x":1',
        failed + ',"is_whole":true}',
        f"{failed},{failed}",
        failed + "]",
        failed.replace('"', "'"),
        '{"results": []}',
        '{"results": null}',
        '{"results": "error"}',
        '{"results": {"status": "error"}}',
        '{"Results": [{"status": "error"}]}',
        '{"results": [null, 3, "error", {"status": 1}, {"status": "ERROR"}, {"status": ["error"]}]}',
        '{"note": 1, "note": 2, "results": [{"status": "pass"}]}',
        failed,
        passed,
    ]
    return [
        {
            "run_id": f"run-{run_number}",
            "written_at": at("03-05") + timedelta(days=8 * (run_number // 2)),
            "body": body,
        }
        for run_number, body in enumerate(bodies)
    ]
