"""File operations for any storage Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Return a path's total size in bytes and its modification time (``None`` for a folder)."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    mtime = status.getModificationTime() if status.isFile() else None
    return fs.getContentSummary(hadoop_path).getLength(), mtime


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def is_same_location(spark: SparkSession, first: str, second: str) -> bool:
    left, right = (
        fs.makeQualified(path)
        for fs, path in (_resolve_path(spark, first), _resolve_path(spark, second))
    )
    return left.equals(right)


class TemporaryFolder:
    """A randomly named folder that is deleted when the application exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.path = join(parent, f"{purpose}-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
