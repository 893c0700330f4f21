"""JSON reports of build results and freshness checks for downstream systems."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get_json_object, substring_index

from tillhouse.sources.filesystem import FileSystem, unique_name
from tillhouse.sources.literals import create_literal_df

_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": False,
}


def write_json_rows(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as JSON Lines to a new subfolder of ``folder`` and read it back."""
    path = f"{folder}/{unique_name('reports')}"
    df.write.options(**_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).options(**_OPTIONS).json(path)


def write_build_report(
    spark: SparkSession, folder: str, now: datetime, statuses: Mapping[str, str]
) -> None:
    """Write a build's model and test statuses to ``folder``. Run IDs are sequential, so a retry sorts last."""
    report = {
        "written_at": now.isoformat(),
        "results": [
            {"unique_id": name, "status": status} for name, status in statuses.items()
        ],
    }
    fs = FileSystem(spark, folder)
    matches = (re.fullmatch(r"run-(\d+)\.json", name) for name in fs.names_in(folder))
    run_number = max((int(match[1]) for match in matches if match), default=0) + 1
    fs.publish_line(f"{folder}/run-{run_number:08d}.json", json.dumps(report))


def read_build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per report in ``folder``: run_id, written_at and the raw body, which may be malformed JSON."""
    if not FileSystem(spark, folder).exists(folder):
        return create_literal_df(
            spark, [], "run_id string, written_at timestamp, body string"
        )
    reported_at = get_json_object("value", "$.written_at").try_cast("timestamp")
    return spark.read.text(folder, wholetext=True).select(
        substring_index("_metadata.file_name", ".json", 1).alias("run_id"),
        coalesce(reported_at, col("_metadata.file_modification_time")).alias(
            "written_at"
        ),
        col("value").alias("body"),
    )
