"""Publish workbook deliveries or existing CSV files to the landing area as one all-string CSV file per entity."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, posexplode, regexp_extract

from tillhouse.entities import ENTITIES
from tillhouse.functions.text import csv_record
from tillhouse.plans.workbooks import (
    match_entity_sheets,
    is_published,
    to_csv_record,
    with_delivery_outcome,
)
from tillhouse.sources.csv_files import (
    CsvFile,
    copy_csv_files,
    keep_if_empty,
    measure_files,
    read_records,
    write_csv_files,
)
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.landing import LandingArea, LandingFile, source_file_of
from tillhouse.sources.literals import create_literal_df

log = logging.getLogger(__name__)


def split_deliveries(
    workbooks_df: DataFrame, sheet_rows_df: DataFrame, folder: str
) -> list[Row]:
    """Write ``DELIVERY_ID/ENTITY.csv`` under ``folder`` for every complete delivery, leaving values unchanged.

    Returns one entry per delivery and entity, with its row count and, for a rejected delivery, the missing sheets.
    """
    sheets = _list_sheets(match_entity_sheets(workbooks_df, sheet_rows_df))
    _write_sheets(
        [sheet for sheet in sheets if not sheet.missing_sheets], sheet_rows_df, folder
    )
    return sheets


def measure_split_files(
    spark: SparkSession, sheets: Sequence[Row], folder: str
) -> DataFrame:
    """Read the split files and return row, non-blank cell and character counts per file and column."""
    written_sheets = [
        sheet for sheet in sheets if not sheet.missing_sheets and sheet.header
    ]
    paths = [f"{folder}/{_get_sheet_path(sheet)}" for sheet in written_sheets]
    empty_df = create_literal_df(spark, [], "file_path string, fields array<string>")
    metrics = {
        "row_count": count("*"),
        "filled_cells": count("length"),
        "characters": F.sum("length"),
    }
    part_metrics_df = (
        (read_records(spark, paths) if paths else empty_df)
        .select("file_path", posexplode("fields").alias("column_no", "cell"))
        .withColumn("length", length("cell"))
        .groupBy("file_path", "column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    sheet_path = regexp_extract("file_path", r".*/(-?\d+/\w+\.csv)(?:/|$)", 1).alias(
        "file_path"
    )
    metrics_df = part_metrics_df.groupBy(sheet_path, "column_no").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    columns_df = create_literal_df(
        spark,
        [
            (_get_sheet_path(s), s.delivery_id, s.entity, *col)
            for s in written_sheets
            for col in enumerate(s.header)
        ],
        "file_path string, delivery_id bigint, entity string, column_no int, column_name string",
    )
    return (
        columns_df.join(metrics_df, ["file_path", "column_no"], "left")
        .select("delivery_id", "entity", "column_no", "column_name", *metrics)
        .fillna(0)
    )


def publish_deliveries(
    workbooks_df: DataFrame, sheet_rows_df: DataFrame, landing: LandingArea
) -> DataFrame:
    """Publish deliveries in arrival order and return the outcome for each delivery and entity.

    An existing drop for the same day is left untouched unless the delivery allows overwriting, in which case all three
    files are replaced together. Incomplete deliveries are skipped entirely.
    """
    outcomes_df = with_delivery_outcome(
        match_entity_sheets(workbooks_df, sheet_rows_df),
        {file.drop_date for file in landing.files()},
    )
    sheets = _list_sheets(outcomes_df.withColumn("is_published", is_published()))
    accepted = [sheet for sheet in sheets if sheet.is_published]
    with landing.fs.new_folder(landing.folder, "_preparing") as staging_folder:
        _write_sheets(accepted, sheet_rows_df, staging_folder)
        for delivery_id, drop_date, overwrite in sorted(
            {(s.delivery_id, s.drop_date, s.allow_overwrite) for s in accepted}
        ):
            landing.publish_drop(
                drop_date, f"{staging_folder}/{delivery_id}", overwrite
            )
    return create_literal_df(
        landing.spark,
        [
            (
                s.delivery_id,
                s.entity,
                LandingFile(s.drop_date, s.entity).source_file,
                s.outcome,
                s.row_count,
                s.is_live,
            )
            for s in sheets
        ],
        "delivery_id bigint, entity string, path string, outcome string, row_count bigint, is_live boolean",
    )


def publish_ready_files(
    source_folder: str, drop_date: date, landing: LandingArea, overwrite: bool = False
) -> list[str]:
    """Atomically publish an unchanged copy of each ``ENTITY.csv`` in ``source_folder`` as the drop for ``drop_date``.

    Returns the entities whose file is missing or zero bytes; if there are any, nothing is published. Raises
    ``FileExistsError`` if a drop already exists for that date, unless ``overwrite`` is set.
    """
    fs = FileSystem(landing.spark, source_folder)
    file_names = {entity.name: f"{entity.name}.csv" for entity in ENTITIES}
    if missing := sorted(
        entity
        for entity, name in file_names.items()
        if not fs.size(f"{source_folder}/{name}")
    ):
        log.warning(
            "%s is not published: %s has no file for %s",
            drop_date,
            source_folder,
            ", ".join(missing),
        )
        return missing
    if landing.has_drop(drop_date) and not overwrite:
        raise FileExistsError(f"{drop_date} is published already")
    with landing.fs.new_folder(landing.folder, "_preparing") as staging_folder:
        copy_csv_files(
            landing.spark,
            source_folder,
            list(file_names.values()),
            f"{staging_folder}/drop",
        )
        landing.publish_drop(drop_date, f"{staging_folder}/drop", overwrite)
    return []


def measure_drops(landing: LandingArea) -> DataFrame:
    """Return each landing file's path and header, with the line feed and byte counts of its records."""
    paths = [landing.location(file) for file in landing.files()]
    if not paths:
        return create_literal_df(
            landing.spark,
            [],
            "path string, header string, line_feeds bigint, byte_count bigint",
        )
    grouped_by_file = measure_files(landing.spark, paths).groupBy(
        source_file_of(F.col("file_path")).alias("path")
    )
    totals = (F.sum(name).alias(name) for name in ("line_feeds", "byte_count"))
    return grouped_by_file.agg(F.min("header").alias("header"), *totals)


def _get_sheet_path(sheet: Row) -> str:
    return f"{sheet.delivery_id}/{sheet.entity}.csv"


def _list_sheets(sheets_df: DataFrame) -> list[Row]:
    """Collect output file metadata to the driver: three entries per delivery, with no data rows."""
    sheets = sheets_df.withColumn("header_line", csv_record(F.col("header"))).collect()
    for delivery_id, missing in sorted(
        {(s.delivery_id, s.missing_sheets) for s in sheets if s.missing_sheets}
    ):
        log.warning(
            "delivery %s is rejected: it has no sheet for %s", delivery_id, missing
        )
    return sheets


def _write_sheets(sheets: Sequence[Row], sheet_rows_df: DataFrame, folder: str) -> None:
    layout_df = create_literal_df(
        sheet_rows_df.sparkSession,
        [
            (file_id, s.delivery_id, s.sheet_no, len(s.header or ()))
            for file_id, s in enumerate(sheets)
        ],
        "file_id bigint, delivery_id bigint, sheet_no int, width int",
    )
    record = keep_if_empty(to_csv_record(F.col("cells"), F.col("width")))
    records_df = sheet_rows_df.join(layout_df, ["delivery_id", "sheet_no"]).select(
        "file_id", F.col("row_id").alias("record_id"), record.alias("record")
    )
    files = [
        CsvFile(file_id, _get_sheet_path(s), s.header_line or '""')
        for file_id, s in enumerate(sheets)
    ]
    write_csv_files(files, records_df, folder)
