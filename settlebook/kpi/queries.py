"""KPI reports over the book in ``data_dir``.

Trades are deduplicated by keeping the first delivery with a trade date in the calendar. Numeric nulls
are imputed with the column median, and amounts are converted to USD per trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.kpi import audit, estimates, tables
from settlebook.kpi.cleaning import CARRIED_COLUMNS, DERIVED_COLUMNS, clean_book
from settlebook.operators.joins import in_calendar, with_calendar


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with imputed values, USD amounts, profit, delay and flags. Fails on a missing FX rate."""
    book = Book(spark, data_dir)
    fiscal_columns = ("fiscal_quarter", "fiscal_year")
    trades = with_calendar(clean_book(book), book.calendar, *fiscal_columns)
    return trades.select(*CARRIED_COLUMNS, *fiscal_columns, *DERIVED_COLUMNS)


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, USD totals, mean times and rates per day and region. Fails on a missing FX rate."""
    return tables.compute_book_kpis(Book(spark, data_dir), tables.DAILY_GRAIN)


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, USD totals, mean times and rates per month. Fails on a missing FX rate."""
    return tables.compute_book_kpis(Book(spark, data_dir), ["year_month"])


def region_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs and the active counterparty count per region. Fails on a missing FX rate."""
    return tables.book_figures(Book(spark, data_dir)).tables()["region_kpi"]


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removed duplicates, and the null count and imputed median for each numeric column."""
    book = Book(spark, data_dir)
    return audit.repairs(in_calendar(book.deliveries, book.calendar), book.kpi_trades)


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered rows with KPI trades per month, and report how much revenue was imputed."""
    book = Book(spark, data_dir)
    return audit.reconcile_monthly_counts(
        book.deliveries, book.kpi_trades, book.calendar, book.fx_rates
    )


def late_trade_restatement(
    spark: SparkSession, data_dir: str, run_hour: int = audit.DAILY_RUN_HOUR_UTC
) -> DataFrame:
    """Compare initial and final daily metrics where the morning run missed late-arriving trades."""
    return audit.restatements(Book(spark, data_dir).kpi_trades, run_hour)


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four medians used for imputation in a single pass, without staging the data."""
    return estimates.approximate_medians(Book(spark, data_dir).kpi_trades)


def approx_active_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active counterparties per region and month, with subtotals and a grand total."""
    return estimates.active_counterparties(Book(spark, data_dir).kpi_trades)


def approx_processing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail processing times per region and asset class, including off-calendar trades."""
    return estimates.processing_percentiles(Book(spark, data_dir).trades)
