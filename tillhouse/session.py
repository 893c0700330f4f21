"""Required Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Source timestamps are UTC strings, and all day boundaries in the warehouse are at midnight UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("tillhouse").config(map=settings or {})
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def clone_session(spark: SparkSession, changes: Mapping[str, object]) -> SparkSession:
    """Create a session with the settings of ``spark`` overridden by ``changes``, without affecting other jobs."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in (inherited_settings | dict(changes)).items():
        if name in changes or spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


@contextmanager
def changed_settings(
    spark: SparkSession, changes: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so small jobs can use task slots that large ones leave idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
