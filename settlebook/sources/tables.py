"""Parquet table I/O. Reads always use an explicit schema."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from settlebook.sources import files

MONTH_PARTITION = "trade_month"


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | StructType
) -> DataFrame:
    path = table_path(folder, name)
    return spark.read.schema(schema).parquet(
        path, recursiveFileLookup=_is_partitioned_by_month(spark, path)
    )


def table_version(df: DataFrame, folder: str, name: str) -> str:
    """Fingerprint the files of a :func:`read_table` result, to detect added, removed or rewritten files."""
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    metadata = [
        file_names,
        files.get_size_and_mtime(df.sparkSession, table_path(folder, name)),
    ]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and read it back."""
    df.write.mode("overwrite").parquet(table_path(folder, name))
    return read_table(df.sparkSession, folder, name, df.schema)


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet from ``path``, which may be a landing folder or a single file."""
    reader = file_stream_reader(spark, files_per_batch).schema(schema)
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = str(path).rpartition("/")
        return reader.parquet(f"{folder}{separator}{{{file_name}}}")
    return reader.parquet(
        str(path), recursiveFileLookup=_is_partitioned_by_month(spark, path)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader for files of any age. By default Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _is_partitioned_by_month(spark: SparkSession, path: str) -> bool:
    """Check for month partitions, which need recursive lookup as partition discovery ignores root-level files."""
    return bool(files.glob_paths(spark, files.join(path, f"{MONTH_PARTITION}=*")))
