"""Models fitted to the book in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.models.failure import score_recent_trades
from settlebook.models.processing_time import fit_processing_time
from settlebook.models.segments import segment
from settlebook.rules.risk import with_risk_factors
from settlebook.views.definitions import counterparty_totals


def failure_model(
    spark: SparkSession, data_dir: str, scored_days: int = 180
) -> DataFrame:
    """Predict the failure probability of recent settled or failed trades with a model trained on earlier trades."""
    book = Book(spark, data_dir)
    return score_recent_trades(with_risk_factors(book.kpi_trades, book), scored_days)


def processing_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate base minutes and size and failure effects per asset class, to compare with the standard tariff."""
    return fit_processing_time(Book(spark, data_dir).trades)


def counterparty_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster the counterparties that have trades into segments by revenue and failure rate."""
    book = Book(spark, data_dir)
    return segment(counterparty_totals(book.trades, book.counterparties), segments)
