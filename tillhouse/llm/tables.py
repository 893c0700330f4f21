"""Read the corpus tables from a data directory: ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import FileSystem

# Typical Parquet row group size. A row group can only be read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``. A single small file is repartitioned, since processing text costs more than reading it."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    fs = FileSystem(spark, path)
    if fs.is_file(path) and fs.size(path) <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
