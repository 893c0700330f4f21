"""Staging models for branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from tillhouse.entities import BRANCHES, LOAD_METADATA_COLUMNS
from tillhouse.functions.text import contains_ignore_case
from tillhouse.functions.times import parse_date
from tillhouse.operators.dedup import keep_latest


def staged_branches(raw_df: DataFrame) -> DataFrame:
    """Normalize and cast every raw branch row. Names that do not contain the city are flagged, never corrected."""
    conversions = {
        **{name: upper(name) for name in ("region", "branch_status", "branch_type")},
        "opening_date": parse_date(col("opening_date")),
        "branch_name_city_mismatch": ~contains_ignore_case(
            col("branch_name"), col("city")
        ),
    }
    return raw_df.withColumns(conversions).select(
        *BRANCHES.columns, "branch_name_city_mismatch", *LOAD_METADATA_COLUMNS
    )


def get_current_branches(raw_df: DataFrame) -> DataFrame:
    """Return the staged record from each branch's latest load."""
    records_df = raw_df.select(*BRANCHES.columns, *LOAD_METADATA_COLUMNS)
    return staged_branches(keep_latest(records_df, [BRANCHES.key], ["ingestion_ts"]))
