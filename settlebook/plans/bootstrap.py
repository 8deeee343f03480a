"""Initial load of a new book: build the star schema, views and KPI tables from CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.plans.load import load_star
from settlebook.plans.refresh import Refresh, refresh_kpis
from settlebook.sources import files
from settlebook.sources.rates import write_rates
from settlebook.sources.scratch import checkpoint
from settlebook.sources.tables import replace_table, table_path
from settlebook.views import catalog


@dataclass(frozen=True)
class Warehouse:
    """A loaded book with its load reconciliation report and initial KPI refresh."""

    book: Book
    load_report: DataFrame
    refresh: Refresh


def bootstrap(
    spark: SparkSession, source: str, destination: str, *, strict: bool = False
) -> Warehouse:
    """Load the star schema, publish the views, then refresh the KPIs, stopping at the first failure.

    ``source`` holds the CSV input. Its ``fx_rates`` table is copied, falling back to the standard rates
    if absent, so that ``destination`` is a complete book for downstream jobs.
    """
    report = replace_table(
        load_star(spark, source, destination, strict=strict), destination, "load_report"
    )
    if files.exists(spark, table_path(source, "fx_rates")):
        replace_table(checkpoint(Book(spark, source).fx_rates), destination, "fx_rates")
    else:
        write_rates(spark, destination)
    book = Book(spark, destination)
    catalog.publish(book)
    return Warehouse(book, report, refresh_kpis(spark, destination, destination))
