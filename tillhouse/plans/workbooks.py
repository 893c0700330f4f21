"""Match the sheets of decoded workbooks to entities and determine which deliveries can be published."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    reverse,
    size,
    transform,
    when,
)

from tillhouse.entities import ENTITIES
from tillhouse.functions.text import csv_record, sorted_array_join, strip


def match_entity_sheets(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each delivery's ``sheet_no``, ``header`` and ``row_count`` per entity, or nulls if no sheet matches.

    Matching ignores case and surrounding whitespace. If several sheets match, the last is used. ``missing_sheets``
    lists the entities missing from the delivery, and is null if the delivery is complete.
    """
    entities = lit([entity.name for entity in ENTITIES])
    sheet_names = transform("sheets", lambda sheet: lower(strip(sheet["name"])))
    position_from_end = array_position(reverse(sheet_names), col("entity"))
    sheets = (
        workbooks.withColumn("entity", explode(entities))
        .withColumn(
            "sheet_no",
            when(position_from_end > 0, size("sheets") - position_from_end).cast("int"),
        )
        .withColumns(
            {
                "header": get("sheets", col("sheet_no"))["header"],
                "missing_sheets": sorted_array_join(
                    array_except(entities, sheet_names)
                ),
            }
        )
        .drop("sheets")
    )
    with_counts = sheets.join(
        rows.groupBy("delivery_id", "sheet_no").count(),
        ["delivery_id", "sheet_no"],
        "left",
    )
    row_count = when(col("sheet_no").isNotNull(), coalesce("count", lit(0)))
    return with_counts.withColumn("row_count", row_count).drop("count")


def with_delivery_outcome(
    sheets: DataFrame, published_days: Collection[date]
) -> DataFrame:
    """Add each delivery's ``outcome`` in arrival order, and flag each day's last published delivery as ``is_live``.

    The ``outcome`` is incomplete, written (the first for its day), replaced (if overwriting is allowed) or refused.
    """
    day_window = Window.partitionBy("drop_date")
    delivery_id = col("delivery_id")
    is_complete = col("missing_sheets").isNull()
    is_first = delivery_id == F.min(when(is_complete, delivery_id)).over(day_window)
    outcome = (
        when(~is_complete, "incomplete")
        .when(is_first & ~col("drop_date").isin(list(published_days)), "written")
        .when(col("allow_overwrite"), "replaced")
        .otherwise("refused")
    )
    last_published_id = F.max(when(is_published(), delivery_id)).over(day_window)
    return sheets.withColumn("outcome", outcome).withColumn(
        "is_live", delivery_id.eqNullSafe(last_published_id)
    )


def is_published() -> Column:
    return col("outcome").isin("written", "replaced")


def to_csv_record(cells: Column, header_width: Column) -> Column:
    """Format a sheet row as a CSV record, padded with blanks or truncated to ``header_width`` fields."""
    padding = array_repeat(lit(""), header_width - size(cells))
    return csv_record(F.slice(concat(cells, padding), lit(1), header_width))
