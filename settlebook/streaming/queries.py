"""Incremental jobs. Each processes all available data in ``data_dir`` and returns its output table.

Rerunning a job with the same ``destination`` resumes it: only new files are read, and a restart neither
loses nor double-counts rows. Each job has its own subfolder, so several can share a destination.
Without a destination, a job starts fresh in a scratch folder. Given a ``poll_interval`` such as
``1 hour``, it keeps polling for new files instead of returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.sources import files
from settlebook.sources.scratch import create_scratch_folder
from settlebook.streaming.csv_load import CsvLoad, stream_trade_lines
from settlebook.streaming.facts import CurrentTrades, FirstDeliveries
from settlebook.streaming.kpi_refresh import IncrementalKpis
from settlebook.streaming.monitors import CounterpartyScorecard, SettlementMonitor
from settlebook.streaming.runner import run_stream, stream_deliveries


def trade_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Merge streamed deliveries into a deduplicated fact table, keeping each trade's first delivery."""
    facts = FirstDeliveries(
        spark,
        files.join(
            destination or create_scratch_folder(spark, "ingest"), "first_deliveries"
        ),
    )
    run_stream(
        stream_deliveries(spark, data_dir, files_per_batch), facts, poll_interval
    )
    return facts.read()


def trade_corrections_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert all deliveries into a current-state table that flags trades amended since their first delivery."""
    current_trades = CurrentTrades(
        spark,
        files.join(
            destination or create_scratch_folder(spark, "corrections"), "current_trades"
        ),
    )
    current_trades.backfill(Book(spark, data_dir).deliveries, batches)
    return current_trades.read()


def kpi_refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally refresh the three KPI tables from new trade files and return the daily table."""
    book = Book(spark, data_dir)
    kpis = IncrementalKpis(
        book.calendar,
        book.fx_rates,
        destination or create_scratch_folder(spark, "incremental-kpi"),
    )
    run_stream(stream_deliveries(spark, data_dir, files_per_batch), kpis)
    return kpis.publish()["daily_kpi"]


def settlement_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of trades, failures and SLA breaches per region."""
    monitor = SettlementMonitor(
        spark, destination or create_scratch_folder(spark, "monitor")
    )
    run_stream(
        stream_deliveries(spark, data_dir, files_per_batch), monitor, poll_interval
    )
    return monitor.read()


def counterparty_scorecard_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain trade and failure counts, revenue and latest dates for each known counterparty."""
    scorecard = CounterpartyScorecard(
        spark, destination or create_scratch_folder(spark, "scorecard")
    )
    run_stream(
        stream_deliveries(spark, data_dir, files_per_batch), scorecard, poll_interval
    )
    return scorecard.read(Book(spark, data_dir).counterparties)


def trade_csv_stream_load(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Load trade CSV files as they land, quarantine invalid lines and reconcile each file's record count."""
    csv_load = CsvLoad(
        spark, data_dir, destination or create_scratch_folder(spark, "csv-load")
    )
    run_stream(
        stream_trade_lines(spark, data_dir, files_per_batch), csv_load, poll_interval
    )
    return csv_load.reconciliation()
