"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import FileSystem, ManagedFolder, unique_name

# Hex hashes and numbers compress about a third smaller than with Spark's default codec.
COMPRESSION = "zstd"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary folder for local mode with no checkpoint directory. Session settings are not modified."""
    return tempfile.mkdtemp(prefix="tillhouse-")


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a shared folder that is deleted on application exit, or on block exit if used as a context manager."""
    root = _get_shared_root(spark)
    folder = FileSystem(spark, root).new_folder(root, "tillhouse")
    folder.discard_at_exit()
    return folder


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under ``folder`` or a new scratch folder and read it back, so it is computed once.

    This truncates lineage in a way that tolerates executor loss. It also gives the planner the actual data size, so a
    join broadcasts the DataFrame only if it is below Spark's broadcast threshold.
    """
    spark = frame.sparkSession
    path = f"{folder or create_scratch_folder(spark).path}/{unique_name('frame')}"
    frame.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(frame.schema).parquet(path)
