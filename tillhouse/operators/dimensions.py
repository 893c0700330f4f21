"""Dimension table helpers for the unknown member and for backdating the first version in SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.keys import UNKNOWN_SK
from tillhouse.functions.times import utc

BEGINNING_OF_TIME = utc(1900, 1, 1)


def with_unknown_member(
    dim_df: DataFrame, surrogate_key_col: str, **values: object
) -> DataFrame:
    """Add the unknown member for unmatched facts: surrogate key -1, the given ``values``, and null elsewhere."""
    values = {surrogate_key_col: UNKNOWN_SK, **values}
    member_cols = [
        lit(value).cast(dim_df.schema[name].dataType).alias(name)
        for name, value in values.items()
    ]
    single_row_df = dim_df.sparkSession.range(0, 1, numPartitions=1)
    return dim_df.unionByName(
        single_row_df.select(*member_cols), allowMissingColumns=True
    )


def exclude_unknown_member(dim_df: DataFrame, surrogate_key_col: str) -> DataFrame:
    """Filter out the unknown member, which natural key lookups should never match."""
    return dim_df.filter(col(surrogate_key_col) != UNKNOWN_SK)


def mark_first_version(history_df: DataFrame, key: str) -> DataFrame:
    """Flag each key's earliest version with ``is_first``, so any subset of the history can be backdated on its own."""
    return history_df.withColumn(
        "is_first",
        col("valid_from") == F.min("valid_from").over(Window.partitionBy(key)),
    )


def backdate_first_version(flagged_df: DataFrame) -> DataFrame:
    """Backdate each key's earliest version to 1900, so that events predating its first record still match it."""
    valid_from = when(col("is_first"), lit(BEGINNING_OF_TIME)).otherwise(
        col("valid_from")
    )
    return flagged_df.withColumn("valid_from", valid_from)
