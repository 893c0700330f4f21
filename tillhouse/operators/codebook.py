"""Dictionary-encode categorical string columns into a single integer to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    struct,
    when,
)

_SAMPLE_FRACTION = 0.02

# Maximum number of encoded values per column. The codes of up to ten columns fit in a bigint.
_CODES_PER_COLUMN = 64


class Codebook:
    """A dictionary encoding for the frequent values of string ``columns``, built from a sample of ``reference_df``.

    Rows with any other value keep their original strings, so a poor sample hurts compression but never changes a value.
    """

    def __init__(self, reference_df: DataFrame, columns: Sequence[str]) -> None:
        sample_df = reference_df.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
        frequent_items = sample_df.freqItems(
            list(columns), 1 / _CODES_PER_COLUMN
        ).first()
        self._columns = list(columns)
        # Mixed-radix encoding: each column is one digit with its own base. Digit 0 represents null.
        self._digits, place = [], 1
        for name, items in zip(columns, frequent_items, strict=True):
            values = sorted(value for value in items if value is not None)
            self._digits.append(
                (name, lit(values).cast("array<string>"), place, len(values) + 1)
            )
            place *= len(values) + 1

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the columns with ``_codes``, or with the ``_texts`` struct if a value is not in the dictionary."""
        codes = sum(starmap(_encode_column, self._digits))
        fallback_values = when(col("_codes").isNull(), struct(*self._columns))
        return (
            df.withColumn("_codes", codes)
            .withColumn("_texts", fallback_values)
            .drop(*self._columns)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original columns of an encoded DataFrame."""
        decoded_cols = {
            name: coalesce(
                col("_texts")[name],
                get(values, expr(f"int(_codes DIV {place} % {base}) - 1")),
            )
            for name, values, place, base in self._digits
        }
        return df.withColumns(decoded_cols).drop("_codes", "_texts")


def _encode_column(name: str, values: Column, place: int, base: int) -> Column:
    """Return a column's term in the packed integer. One lookup keeps generated code within JVM compilation limits."""
    value_to_code = map_from_arrays(
        values, lit(list(range(place, place * base, place))).cast("array<bigint>")
    )
    return when(col(name).isNull(), 0).otherwise(value_to_code[col(name)])
