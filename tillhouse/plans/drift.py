"""Detect schema drift by comparing tables and files with the schema contract, and inspect new columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count_if,
    desc,
    lit,
    size,
    split,
    transform,
    when,
)

from tillhouse.entities import LOAD_METADATA_COLUMNS, Entity
from tillhouse.functions.text import column_named, sorted_array_join, strip
from tillhouse.operators.profiling import summarize_each


def detect_schema_drift(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Classify each column as expected, missing or unexpected, with its non-null count and first populated load time."""
    metrics_by_column = {}
    for name in (*entity.columns, *raw_df.columns):
        if name in raw_df.columns:
            status = (
                "expected"
                if name in entity.columns + LOAD_METADATA_COLUMNS
                else "unexpected"
            )
            is_populated = column_named(name).isNotNull()
        else:
            status, is_populated = "missing", lit(False)
        metrics_by_column[name] = {
            "status": lit(status),
            "filled_rows": count_if(is_populated),
            "first_filled_at": F.min(when(is_populated, col("ingestion_ts"))),
        }
    return summarize_each(raw_df, "column_name", metrics_by_column)


def find_header_violations(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the files whose ``header`` is missing an expected column. Extra columns alone are not a violation."""
    header_columns = transform(split("header", ","), strip)
    expected_columns = lit(list(entity.columns))
    missing_columns = array_except(expected_columns, header_columns)
    return files_df.filter(size(missing_columns) > 0).withColumns(
        {
            "contract_violations": size(missing_columns).cast("long"),
            "missing_columns": sorted_array_join(missing_columns),
            "unexpected_columns": sorted_array_join(
                array_except(header_columns, expected_columns)
            ),
        }
    )


def get_latest_values(
    raw_df: DataFrame, entity: Entity, column: str, limit: int
) -> DataFrame:
    """Return a column's ``limit`` most recently loaded non-null values, untruncated, with key and load metadata."""
    value = column_named(column)
    non_null_df = raw_df.filter(value.isNotNull()).select(
        entity.key, value, *LOAD_METADATA_COLUMNS
    )
    return non_null_df.orderBy(
        desc("ingestion_ts"), entity.key, value, "source_file"
    ).limit(limit)
