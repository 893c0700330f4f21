"""A versioned Parquet table with atomic commits.

Plain Parquet has no atomic overwrite, so each write goes to a new folder and is committed by a single-line version file
listing the table's folders. Readers see only committed versions, an interrupted write leaves the previous version
intact, and a DataFrame stays pinned to the version it was created from::

    TABLE/data/table_write=w-1f3a.../transaction_day=2026-06-01/part-....parquet
    TABLE/versions/0000000002.json

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import posixpath
import time
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc, when
from pyspark.sql.types import StructType

from tillhouse.functions.times import date_literal
from tillhouse.session import clone_session
from tillhouse.sources.filesystem import FileSystem, ManagedFolder
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import COMPRESSION

# None represents the null partition, which holds all rows of an unpartitioned table.
Day = date | None

# How long readers can keep using a superseded version.
READER_GRACE_PERIOD = timedelta(hours=6)

# A partition is fragmented when it exceeds this file count and its average file size is below this threshold.
_MAX_SMALL_FILES = 8
_SMALL_FILE_BYTES = 16 * 2**20

_WRITE_COLUMN = "table_write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DayPartitioning:
    """Partition by ``column``, the UTC date of the timestamp ``day_of``, and sort each file by ``cluster_by``.

    If ``by_month`` is set, the date is truncated to the first day of the month.
    """

    column: str
    day_of: str
    cluster_by: tuple[str, ...] = ()
    by_month: bool = False

    @property
    def value(self) -> Column:
        return trunc(self.day_of, "month") if self.by_month else to_date(self.day_of)


@dataclass(frozen=True)
class TableVersion:
    """Table metadata as of one commit. Version 0 means the table does not exist yet.

    ``newest`` maps each folder to the maximum update timestamp of its rows, if the writer provided one.
    """

    number: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    notes: dict = field(default_factory=dict)
    newest: dict[str, str] = field(default_factory=dict)
    published_at: float = 0.0

    def with_columns(self, incoming_schema: StructType) -> TableVersion:
        """Apply additive schema evolution: add new columns, keep existing ones and reject type changes."""
        table_schema = StructType.fromJson(self.schema)
        for column in incoming_schema:
            if column.name not in table_schema.names:
                table_schema.add(column)
            elif column.simpleString() != table_schema[column.name].simpleString():
                raise TypeError(
                    f"cannot store {column.simpleString()} in {table_schema[column.name].simpleString()}"
                )
        return replace(self, schema=table_schema.toNullable().jsonValue())

    def without_days(self, days: Collection[Day]) -> TableVersion:
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _parse_partition_day(folder) not in days
            ],
        )

    def with_notes(self, notes: dict) -> TableVersion:
        return replace(self, notes=self.notes | notes)


@dataclass(frozen=True)
class _TrackedWrite:
    """A write made by the current run: its folder, end time and the data folders not yet deleted."""

    folder: ManagedFolder
    ended_at: float
    remaining: set[str]


def _parse_partition_day(folder: str) -> Day:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


class Table:
    """A versioned table at ``path``, optionally partitioned by day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: DayPartitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._fs = FileSystem(spark, path)
        self._scan_once = lru_cache(maxsize=1)(
            lambda version_number: self._scan(self.version(version_number))
        )
        self._own_writes: list[_TrackedWrite] = []

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def day(self) -> Column:
        """The partition column, or a null date if the table is unpartitioned."""
        return (
            col(self.partitioning.column)
            if self.partitioning
            else lit(None).cast("date")
        )

    def with_day(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows`` if the table is partitioned."""
        partitioning = self.partitioning
        return (
            rows.withColumn(partitioning.column, partitioning.value)
            if partitioning
            else rows
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance ``rows`` on it, coalescing small partitions and splitting skewed ones.

        Every write does this unless ``gathered`` is set. Set it for rows that come from this method, or from
        :meth:`read_to_copy` on a table with the same partitioning.
        """
        return (
            self.with_day(rows).hint("rebalance", self.partitioning.column)
            if self.partitioning
            else rows
        )

    def on_days(self, days: Collection[Day]) -> Column:
        """Return a predicate matching stored rows in ``days``. Filtering on it enables partition pruning."""
        is_in_days = self.day.isin([date_literal(day) for day in days if day])
        return when(self.day.isNull(), None in days).otherwise(is_in_days)

    def exists(self) -> bool:
        return self._fs.exists(self._version_file(1))

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given version, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        return (
            TableVersion(**json.loads(self._fs.first_line(self._version_file(number))))
            if number
            else TableVersion()
        )

    def days(self) -> set[Day]:
        """Return the partition days that contain rows."""
        return {_parse_partition_day(folder) for folder in self.version().folders}

    def days_changed_since(self, version_number: int) -> set[Day]:
        """Return the partition days added, rewritten or dropped after ``version_number``."""
        return {
            _parse_partition_day(folder)
            for folder in set(self.version().folders)
            ^ set(self.version(version_number).folders)
        }

    def read(self) -> DataFrame:
        """Read the latest version, caching its file listing. Columns missing from older writes are read as null."""
        version_number = self._latest_number()
        if not version_number:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan_once(version_number)

    def read_to_copy(self) -> DataFrame:
        """Read the latest version in splits the size of a shuffle partition, so a write can sort without spilling."""
        return self._scan(self.version(), self._copying_session)

    def read_since(self, start: datetime) -> DataFrame:
        """Read the latest version, skipping appends known to be older than ``start`` without listing their files."""
        version = self.version()
        skipped = {
            folder
            for folder, max_updated_at in version.newest.items()
            if datetime.fromisoformat(max_updated_at) < start
        }
        return self._scan(
            replace(
                version,
                folders=[folder for folder in version.folders if folder not in skipped],
            )
        )

    def ensure_columns(self, schema: StructType) -> None:
        """Add any missing columns, creating an empty table if it does not exist."""
        version = self.version()
        if not set(schema.names) <= set(StructType.fromJson(version.schema).names):
            self._publish_after(version.with_columns(schema))

    def adopt(self, location: str) -> None:
        """Create an append-only table over existing Parquet data, which is never copied or modified."""
        schema = self.spark.read.option("mergeSchema", True).parquet(location).schema
        self._publish_after(TableVersion(adopted=location).with_columns(schema))

    def replace(
        self, rows: DataFrame, *, gathered: bool = False, **notes: object
    ) -> None:
        """Overwrite the table with ``rows``, storing ``notes`` as metadata in the same commit."""
        self._commit(TableVersion(self._latest_number(), notes=notes), rows, gathered)

    def append(
        self,
        rows: DataFrame,
        max_updated_at: datetime | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Append ``rows``, creating the table if needed. :meth:`read_since` uses ``max_updated_at`` for data skipping."""
        self._commit(self.version(), rows, gathered, max_updated_at)

    def annotate(self, **notes: object) -> None:
        """Store ``notes`` in a metadata-only commit."""
        self._publish_after(self.version().with_notes(notes))

    def replace_days(
        self,
        rows: DataFrame,
        days: Collection[Day],
        *,
        gathered: bool = False,
        **notes: object,
    ) -> None:
        """Overwrite the ``days`` partitions with ``rows``, dropping any left empty. Other partitions' files are kept."""
        self._commit(
            self.version().without_days(days).with_notes(notes), rows, gathered
        )

    def amend_days(
        self,
        retained_df: DataFrame,
        incoming_df: DataFrame,
        days: Collection[Day],
        **notes: object,
    ) -> None:
        """Overwrite the ``days`` partitions with ``retained_df``, which is already rebalanced, and ``incoming_df``.

        Only the incoming rows are shuffled, and they are written to separate files. A partition that becomes fragmented
        as a result is compacted the next time it is amended.
        """
        if fragmented_days := self._fragmented(days):
            incoming_df = retained_df.filter(self.on_days(fragmented_days)).unionByName(
                incoming_df, allowMissingColumns=True
            )
            retained_df = retained_df.filter(~self.on_days(fragmented_days))
        rows = retained_df.unionByName(
            self.gather(incoming_df), allowMissingColumns=True
        )
        self.replace_days(rows, days, gathered=True, **notes)

    def drop_days(self, days: Collection[Day]) -> None:
        """Drop the ``days`` partitions in a metadata-only commit."""
        self._publish_after(self.version().without_days(days))

    def retired_folders(self) -> list[str]:
        """List folders not referenced by the latest version. They are safe to delete when no job is running."""
        data_dir = f"{self.path}/data"
        all_folders = {
            folder
            for write in self._fs.names_in(data_dir)
            for folder in self._folders_of(write) or [write]
        }
        return [
            f"{data_dir}/{folder}"
            for folder in sorted(all_folders - set(self.version().folders))
        ]

    def reclaim(self, grace: timedelta = READER_GRACE_PERIOD) -> int:
        """Vacuum folders this instance wrote that no version has referenced within ``grace``, and return the bytes freed.

        This covers expired partitions, overwritten partitions and uncommitted writes. Data written by earlier runs is
        never deleted; use :meth:`retired_folders` to list it.
        """
        cutoff = time.time() - grace.total_seconds()
        eligible_writes = [
            write
            for write in self._own_writes
            if write.remaining and write.ended_at <= cutoff
        ]
        referenced_folders = (
            self._folders_used_since(cutoff) if eligible_writes else set()
        )
        freed_bytes = 0
        for write in eligible_writes:
            for name in write.remaining - referenced_folders:
                write.remaining.remove(name)
                folder = (
                    write.folder.subfolder(posixpath.basename(name))
                    if write.remaining
                    else write.folder
                )
                freed_bytes += self._fs.size(folder.path)
                folder.discard()
        return freed_bytes

    def stored_rows(self) -> int:
        """Count the rows in all of the table's data files, including files that no version references."""
        reader = self.spark.read.schema(self.read().schema).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(f"{self.path}/data").count()
            if self._fs.exists(f"{self.path}/data")
            else 0
        )

    @cached_property
    def _copying_session(self) -> SparkSession:
        partition_size = self.spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        return clone_session(
            self.spark, {"spark.sql.files.maxPartitionBytes": partition_size}
        )

    def _fragmented(self, days: Collection[Day]) -> set[Day]:
        if not self.partitioning:
            return set()
        file_counts = Counter(
            _parse_partition_day("/".join(path.split("/")[-3:-1]))
            for path in self.read().inputFiles()
        )
        bytes_by_day = Counter()
        for folder in self.version().folders:
            if (day := _parse_partition_day(folder)) in days and file_counts[
                day
            ] > _MAX_SMALL_FILES:
                bytes_by_day[day] += self._fs.size(f"{self.path}/data/{folder}")
        return {
            day
            for day, size in bytes_by_day.items()
            if size < file_counts[day] * _SMALL_FILE_BYTES
        }

    def _folders_used_since(self, cutoff: float) -> set[str]:
        version = self.version()
        referenced_folders = set(version.folders)
        while version.published_at > cutoff:
            version = self.version(version.number - 1)
            referenced_folders.update(version.folders)
        return referenced_folders

    def _scan(
        self, version: TableVersion, session: SparkSession | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.folders:
            reader = (
                (session or self.spark)
                .read.schema(schema)
                .option("basePath", f"{self.path}/data")
            )
            rows = reader.parquet(
                *(f"{self.path}/data/{folder}" for folder in version.folders)
            ).drop(_WRITE_COLUMN)
        else:
            rows = create_literal_df(self.spark, [], schema)
        return (
            rows.unionByName(self.spark.read.schema(schema).parquet(version.adopted))
            if version.adopted
            else rows
        )

    def _commit(
        self,
        base: TableVersion,
        rows: DataFrame,
        gathered: bool,
        max_updated_at: datetime | None = None,
    ) -> None:
        rows = self.with_day(rows) if gathered else self.gather(rows)
        evolved = base.with_columns(rows.schema)
        new_folders = self._write(rows)
        update_times = (
            dict.fromkeys(new_folders, max_updated_at.isoformat())
            if max_updated_at
            else {}
        )
        self._publish_after(
            replace(
                evolved,
                folders=base.folders + new_folders,
                newest=base.newest | update_times,
            )
        )

    def _write(self, rows: DataFrame) -> list[str]:
        partitioning = self.partitioning
        writer = rows.write
        if partitioning:
            writer = rows.sortWithinPartitions(
                partitioning.column, *partitioning.cluster_by
            ).write.partitionBy(partitioning.column)
            if partitioning.cluster_by:
                # Sorted values already compress well. Dictionary encoding would only add an index per value.
                writer = writer.option(
                    f"parquet.enable.dictionary#{partitioning.cluster_by[0]}", False
                )
        target = self._fs.new_folder(f"{self.path}/data", f"{_WRITE_COLUMN}=w")
        try:
            writer.mode("append").parquet(target.path, compression=COMPRESSION)
        except BaseException:
            target.discard()
            raise
        new_folders = self._folders_of(posixpath.basename(target.path))
        self._own_writes.append(_TrackedWrite(target, time.time(), set(new_folders)))
        return new_folders

    def _folders_of(self, write_folder: str) -> list[str]:
        """List a write's partition folders, or the write folder itself if it is unpartitioned."""
        names = self._fs.names_in(f"{self.path}/data/{write_folder}")
        return sorted(
            {
                f"{write_folder}/{name}" if "=" in name else write_folder
                for name in names
            }
        )

    def _publish_after(self, version: TableVersion) -> None:
        """Commit a modified copy of a version under the next version number."""
        next_version = replace(
            version, number=version.number + 1, published_at=time.time()
        )
        self._fs.publish_line(
            self._version_file(next_version.number), json.dumps(asdict(next_version))
        )

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, since streams create many versions and numbering has no gaps."""
        number, step = 0, 1
        while step:
            if self._fs.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"
