"""CSV I/O: read numbered lines for the loader, or write and read typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, when

from settlebook.operators.joins import lookup
from settlebook.operators.ranking import sum_preceding
from settlebook.schemas import CSV_LINES_DDL, Table
from settlebook.sources import files
from settlebook.sources.scratch import stage
from settlebook.sources.tables import table_path

# Override Spark's defaults: escape quotes by doubling, preserve whitespace and NULs, and use a fixed line separator.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_RECORDS_PER_FILE = 1_000_000

_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def landed_lines_path(source: str, table: Table) -> str:
    """Return the path of a table's CSV lines when landed as Parquet, one row per line."""
    return table_path(source, f"{table.name}_csv")


def read_lines(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table's CSV input as ``line_id``, ``file_name``, ``line_no`` and ``line``, including headers.

    Reads ``<table>_csv.parquet`` from ``source``, falling back to a ``<table>.csv`` file or a
    ``<table>`` folder. The fallback matches any of the table's names, case-insensitively.
    """
    landed_path = landed_lines_path(source, table)
    if files.exists(spark, landed_path):
        return spark.read.schema(CSV_LINES_DDL).parquet(landed_path)
    entries = files.glob_paths(spark, files.join(source, "*"))
    paths = [
        path
        for path in entries
        if path.rpartition("/")[2].lower().removesuffix(".csv") in table.names
    ]
    if not paths:
        raise FileNotFoundError(f"{source} holds no CSV input for {table.name}")
    return number_lines(
        with_file_split(spark.read.text(paths, recursiveFileLookup=True)), source
    )


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Return each line of a text source with its file path and the start offset of its input split."""
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def number_lines(lines_df: DataFrame, source: str) -> DataFrame:
    """Number the output of :func:`with_file_split` within each file, and across files in name order.

    Large files are read in parallel splits. Each line is numbered within its split, then offset by
    the line counts of the preceding splits, so no file has to be processed by a single task.

    ``file_name`` is relative to the table's folder in ``source``, to distinguish files with the same base name.
    """
    prefix_pattern = f"^[^:/]+:(//[^/]*)?/([^/]*/){{0,{files.depth(lines_df.sparkSession, source) + 1}}}"
    numbered_df = stage(
        lines_df.withColumn("id", monotonically_increasing_id()), compression="zstd"
    )
    sizes_df = numbered_df.groupBy("file", "block").agg(
        count("*").alias("lines"), F.min("id").alias("first_id")
    )
    offsets_df = sizes_df.select(
        "file",
        "block",
        # Spark returns a URI-encoded path. Escape plus signs so url_decode does not turn them into spaces.
        expr(
            f"url_decode(replace(regexp_replace(file, '{prefix_pattern}', ''), '+', '%2B')) AS file_name"
        ),
        (
            sum_preceding("lines", Window.orderBy("file", "block")) - col("first_id")
        ).alias("overall"),
        (
            sum_preceding("lines", Window.partitionBy("file").orderBy("block"))
            - col("first_id")
        ).alias("in_file"),
    )
    return lookup(numbered_df, stage(offsets_df), ["file", "block"]).selectExpr(
        "id + overall + 1 AS line_id",
        "file_name",
        "id + in_file + 1 AS line_no",
        "line",
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", gzipped: bool = False
) -> None:
    """Write a folder of CSV files, each with a header. Booleans are ``True`` or ``False``; nulls are empty."""
    bool_columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    bool_strings = {
        name: when(col(name), "True").when(~col(name), "False") for name in bool_columns
    }
    writer = (
        df.withColumns(bool_strings)
        .write.mode(mode)
        .options(**(_FAST_GZIP if gzipped else {}))
    )
    writer.options(**_DIALECT, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_csv`. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
