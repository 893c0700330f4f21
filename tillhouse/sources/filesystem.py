"""Listing, renaming and small text file I/O on the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Used only for metadata, never for table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def names_in(self, folder: str) -> list[str]:
        """List the sorted names in a folder, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file, without its line ending."""
        io = self._jvm.java.io
        with closing(
            io.BufferedReader(
                io.InputStreamReader(self._fs.open(self._path(path)), "UTF-8")
            )
        ) as reader:
            return reader.readLine() or ""

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(posixpath.dirname(target)))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def publish_line(self, path: str, line: str) -> None:
        """Atomically create a single-line file by writing and renaming a temporary file."""
        temp_path = f"{posixpath.dirname(path)}/{unique_name('_draft')}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(f"{line}\n".encode()))
        self.move(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create an empty, uniquely named folder under ``parent``."""
        path = f"{parent.rstrip('/')}/{unique_name(prefix)}"
        self._fs.mkdirs(self._path(path))
        return ManagedFolder(path, self._fs, self._path(path))


class ManagedFolder:
    """A folder created by the current run. The library never deletes anything else."""

    def __init__(self, path: str, hadoop_fs: object, hadoop_path: object) -> None:
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def subfolder(self, name: str) -> ManagedFolder:
        """Return a handle to a direct subfolder written by the current run."""
        return ManagedFolder(
            f"{self.path}/{name}", self._fs, self._hadoop_path.suffix(f"/{name}")
        )

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error: object) -> None:
        self.discard()
