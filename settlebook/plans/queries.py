"""Batch job entry points, each returning its result as a DataFrame.

Jobs write under ``destination``. If it is omitted, they do a trial run in a scratch folder that is
removed when the application exits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.kpi.cleaning import CARRIED_COLUMNS
from settlebook.operators.joins import with_calendar
from settlebook.plans.bootstrap import bootstrap
from settlebook.plans.daily_run import run_daily
from settlebook.plans.export import export_star, reload_star
from settlebook.plans.load import load_star, read_quarantine
from settlebook.plans.snapshot import count_trades_by_month, take_snapshot
from settlebook.quality import records
from settlebook.schemas import TRADES
from settlebook.sources.csv_files import read_lines
from settlebook.sources.scratch import create_scratch_folder


def trade_csv_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the trade CSV files into typed rows. Malformed records are flagged, or fail the read if ``strict``."""
    return records.parse_records(
        read_lines(spark, data_dir, TRADES), TRADES, strict=strict
    )


def star_load(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV input into the star schema and count each table's records read, loaded and rejected by fault."""
    return load_star(
        spark,
        data_dir,
        destination or create_scratch_folder(spark, "star"),
        strict=strict,
    )


def star_load_quarantine(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load the CSV input and return each rejected line with its file, position and fault, to fix and resubmit."""
    destination = destination or create_scratch_folder(spark, "star")
    load_star(spark, data_dir, destination)
    return read_quarantine(spark, destination)


def star_csv_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the four star schema tables as CSV and return the trades as read back from the files."""
    return export_star(
        Book(spark, data_dir), destination or create_scratch_folder(spark, "export")
    )[TRADES.name]


def star_csv_reload(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export a book as CSV and reload it to report how many records a new warehouse would accept."""
    return reload_star(
        Book(spark, data_dir), destination or create_scratch_folder(spark, "star")
    )


def book_snapshot(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a deduplicated snapshot, so later reports can skip deduplication, and count its trades per month."""
    return count_trades_by_month(
        take_snapshot(
            spark, data_dir, destination or create_scratch_folder(spark, "snapshot")
        )
    )


def daily_briefing_run(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Refresh the KPI tables, then write and return the briefing: regional totals and the latest months."""
    run = run_daily(
        spark, data_dir, destination or create_scratch_folder(spark, "daily-run")
    )
    if not run.succeeded:
        raise run.error
    return run.briefing


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Build the star schema, views and KPI tables from CSV input, and return regional KPIs for acceptance checks."""
    warehouse = bootstrap(
        spark, data_dir, destination or create_scratch_folder(spark, "warehouse")
    )
    return warehouse.refresh.tables["region_kpi"]
