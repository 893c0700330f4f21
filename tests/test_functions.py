"""Tests for column expressions. The malformed strings are synthetic test data."""

import csv
import hashlib
import io
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support.awkward import MALFORMED_TIMESTAMPS, EDGE_CASE_STRINGS
from tests.support.tables import at
from tillhouse.functions import keys, text, times
from tillhouse.session import changed_settings
from tillhouse.sources.literals import create_literal_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, input_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in inputs], f"value {input_type}"
        )
        return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_timestamp_requires_valid_timestamp_in_exact_format(spark, apply, ansi):
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(times.parse_timestamp, ["2024-02-29 23:59:59"]) == [
            times.utc(2024, 2, 29, 23, 59, 59)
        ]
        assert set(apply(times.parse_timestamp, MALFORMED_TIMESTAMPS)) == {None}


def test_parse_date_requires_valid_date_in_exact_format(apply):
    inputs = ["2024-02-29", "2023-02-29", "2024-2-29", "2024-02-29 00:00:00", "2024"]
    assert apply(times.parse_date, inputs) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_parse_mixed_timestamp_accepts_all_source_formats(apply):
    inputs = [
        "2026-05-01 10:00:00",
        "2026-05-01T10:00:00",
        "2026/05/01 10:00:00",
        "2026-05-01",
        "2026/05/01",
    ]
    assert apply(times.parse_mixed_timestamp, inputs) == [
        *[at("05-01 10:00")] * 3,
        at("05-01"),
        None,
    ]


def test_elapsed_units_are_truncated_toward_zero(apply):
    start = lit(at("05-10 23:30"))
    end_times = [
        at("05-11 00:29:59"),
        at("05-11 23:29:59"),
        at("05-11 23:30"),
        at("05-10 21:31"),
    ]
    assert apply(
        lambda end: times.whole_hours_between(start, end), end_times, "timestamp"
    ) == [0, 23, 24, -1]
    assert apply(
        lambda end: times.whole_days_between(start, end), end_times, "timestamp"
    ) == [0, 0, 1, 0]


def test_is_plain_money_requires_plain_decimal_within_precision_and_scale(apply):
    assert all(
        apply(
            text.is_plain_money,
            ["0", "-0.5", "+7", ".25", "3.", "007.500000", "99999999999999.9999"],
        )
    )
    invalid_amounts = [
        "",
        ".",
        "-",
        "1e3",
        "1,000",
        " 1",
        "1\n",
        "NaN",
        "0.00001",
        "100000000000000",
        "１",
    ]
    assert not any(apply(text.is_plain_money, invalid_amounts))


def test_yes_no_ignores_case_but_not_whitespace(apply):
    assert apply(text.yes_no, ["Y", "y", "N", "n", "Y ", "yes", None]) == [
        True,
        True,
        False,
        False,
        None,
        None,
        None,
    ]


def test_contains_ignore_case_treats_wildcards_as_literals(apply):
    cities = ["MEDAN", "M_dan", "%", "", None]
    assert apply(
        lambda city: text.contains_ignore_case(lit("Medan Square"), city), cities
    ) == [True, False, False, True, None]


def test_csv_record_round_trips_through_python_csv_reader(apply):
    (record,) = apply(text.csv_record, [list(EDGE_CASE_STRINGS)], "array<string>")
    assert list(csv.reader(io.StringIO(record, newline=""))) == [
        [cell or "" for cell in EDGE_CASE_STRINGS]
    ]


def test_surrogate_key_is_md5_prefix(apply):
    ids = ["B001", "", "日本"]
    assert apply(keys.surrogate_key, ids) == [
        int(hashlib.md5(i.encode()).hexdigest()[:15], 16) for i in ids
    ]


def test_row_key_distinguishes_null_from_empty_string(apply):
    assert (
        len(
            set(apply(lambda part: keys.row_key(lit("T1"), part), [None, "", "x"]))
            - {None}
        )
        == 3
    )
