"""Create small DataFrames from Python values, such as file lists, test lists and date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so its size is known and reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_date_spine(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(column_name)
    )
