"""Column expressions for parsing, validating and formatting source strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    when,
)

# Values that fit decimal(18,4) exactly: an optional sign, up to 14 significant integer digits and up to 4 decimal places.
_MONEY_PATTERN = r"^[+-]?(?=\.?\d)0*\d{0,14}(?:\.\d{0,4}0*)?\z"


def yes_no(text: Column) -> Column:
    """Parse a case-insensitive Y/N flag as a boolean. Any other value becomes null."""
    return when(text.isin("Y", "y"), True).when(text.isin("N", "n"), False)


def strip(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def contains_ignore_case(text: Column, substring: Column) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case. Return null if either is null."""
    return lower(text).contains(lower(substring))


def is_plain_money(text: Column) -> Column:
    """Check whether ``text`` is a plain decimal number that fits decimal(18,4) without rounding."""
    return text.rlike(_MONEY_PATTERN)


def sorted_array_join(strings: Column) -> Column:
    """Sort a string array and join it with commas. Return null if the array is empty."""
    return when(size(strings) > 0, array_join(sort_array(strings), ","))


def csv_record(cells: Column) -> Column:
    """Serialize a string array as one CSV record. Nulls become empty fields, and fields are quoted only when needed."""

    def escape_field(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        needs_quotes = (
            cell.contains(",")
            | cell.contains('"')
            | cell.contains("\n")
            | cell.contains("\r")
        )
        return when(needs_quotes, quoted).otherwise(cell)

    return array_join(transform(cells, escape_field), ",", null_replacement="")


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted because source headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
