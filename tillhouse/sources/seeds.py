"""Read and write seeds: small, manually maintained CSV reference tables, such as exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATE_SCHEMA = "currency string, rate_date date, rate_to_idr decimal(18,4)"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed with an explicit schema. Header or type mismatches raise an error instead of producing nulls."""
    # An explicit null marker keeps quoted empty fields as empty strings.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=r"\N")
    return reader.csv(path, schema=schema, mode="FAILFAST", enforceSchema=False)


def export_seed(df: DataFrame, path: str) -> None:
    """Export a DataFrame as a CSV seed for manual editing. An existing seed is never overwritten."""
    df.write.options(**_CSV_OPTIONS).csv(path)
