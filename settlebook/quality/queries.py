"""Data quality reports for the book in ``data_dir``. The checks run on all rows, before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.operators.reshape import union_all
from settlebook.quality import checks, records
from settlebook.quality.profile import build_sanity_profile
from settlebook.schemas import DIMENSIONS, STAR
from settlebook.sources.csv_files import read_lines


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trade IDs. One version means harmless exact duplicates; more indicate a conflict."""
    return checks.find_duplicate_keys(Book(spark, data_dir).deliveries)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each trade column that the warehouse requires."""
    return checks.count_nulls(Book(spark, data_dir).deliveries)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates, counterparties and employees referenced by trades but missing from the dimension tables."""
    book = Book(spark, data_dir)
    return checks.find_orphan_keys(
        book.deliveries, {table: book.dimension(table) for table in DIMENSIONS}
    )


def check_range_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries with an hour outside 0 to 23 or a string too long for its warehouse column."""
    return checks.find_limit_violations(Book(spark, data_dir).deliveries)


def check_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty fields and type or length violations per CSV column, before loading."""
    return union_all(
        records.profile_fields(read_lines(spark, data_dir, table), table)
        for table in STAR
    )


def unknown_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report currencies with no FX rate and whether they would block the KPI refresh."""
    book = Book(spark, data_dir)
    return checks.unrated_currencies(book.deliveries, book.calendar, book.fx_rates)


def trade_sanity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean processing time by status, value-time correlation, failure and SLA rates, and regional shares."""
    return build_sanity_profile(Book(spark, data_dir).trades)
