"""Export a book's star schema as CSV files, in the layout and column order that the loader expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count_if

from settlebook.book import Book
from settlebook.concurrency import map_concurrently
from settlebook.functions.columns import lookup_value
from settlebook.plans.load import load_star, with_reconciliation_status
from settlebook.quality.records import BAD_SHAPE
from settlebook.schemas import STAR, TRADES, Table
from settlebook.sources import files
from settlebook.sources.csv_files import read_csv, write_csv
from settlebook.sources.scratch import create_scratch_folder


def export_star(book: Book, destination: str) -> dict[str, DataFrame]:
    """Overwrite one CSV folder per table, with trades deduplicated, and return the tables as read back."""

    def export_table(table: Table) -> tuple[str, DataFrame]:
        df = book.trades if table is TRADES else book.dimension(table)
        path = files.join(destination, table.name)
        write_csv(df.select(table.columns), path)
        return table.name, read_csv(book.spark, path, table.ddl)

    return dict(map_concurrently(book.spark, export_table, STAR))


def reload_star(book: Book, destination: str) -> DataFrame:
    """Export a book, load the export into ``destination``, and reconcile the row counts with the book.

    The loader expects one line per record and would split a multiline row into several malformed records. Such rows
    are excluded and each counted as one ``BAD_SHAPE`` record. Only the loader reads these files, so they are gzipped.
    """
    export_dir = create_scratch_folder(book.spark, "export")

    def export_table(table: Table) -> tuple[str, int]:
        df = (
            book.trades.select(table.columns)
            if table is TRADES
            else book.dimension(table)
        )
        is_multiline = concat_ws(
            "", *[field.name for field in table.fields if field.type == "string"]
        ).rlike("[\r\n]")
        metrics = Observation()
        flagged = df.withColumn("spans_lines", is_multiline).observe(
            metrics, count_if("spans_lines").alias("rows")
        )
        write_csv(
            flagged.where("NOT spans_lines").drop("spans_lines"),
            files.join(export_dir, table.name),
            gzipped=True,
        )
        return table.name, metrics.get["rows"]

    excluded_count = lookup_value(
        "table_name", dict(map_concurrently(book.spark, export_table, STAR))
    )
    report = load_star(book.spark, export_dir, destination)
    return with_reconciliation_status(
        report.withColumns(
            {name: col(name) + excluded_count for name in ("source_records", BAD_SHAPE)}
        )
    )
