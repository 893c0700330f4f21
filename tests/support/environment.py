"""Spark session setup and input data directories for the tests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables
from tillhouse.session import create_session

DATA_SETS = ("sample", "awkward", "empty")


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session that retries failed tasks like a cluster, with the JVM tuned for many short queries."""
    spark = create_session(
        "local[*,2]",
        {
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def prepare_data_sets(base_dir: Path) -> dict[str, str]:
    """Write the generated data sets and return the directory for each entry in ``DATA_SETS``."""
    return {
        "sample": get_sample_dir("sf0.01"),
        "awkward": write_tables(base_dir / "awkward", **generate_edge_case_tables()),
        "empty": write_tables(base_dir / "empty"),
    }
