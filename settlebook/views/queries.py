"""Analytics views and trade-level queries over the book in ``data_dir``.

Trades are deduplicated to their first delivery. Amounts stay in their original currencies unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.schemas import TRADES
from settlebook.sources.scratch import checkpoint
from settlebook.views import catalog, definitions
from settlebook.views.enrichment import enrich_trades


def vw_daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade count and value by date and region, with the fiscal period and holiday flag."""
    book = Book(spark, data_dir)
    return definitions.daily_transaction_volume(book.trades, book.calendar)


def vw_settlement_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled and failed trade counts and the percentage settled by date and region."""
    return definitions.settlement_success_rate(Book(spark, data_dir).trades)


def vw_failed_trades_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed trade totals by region and reason, with each reason's share of the region's failures."""
    reason_totals = definitions.failure_reason_totals(
        Book(spark, data_dir).failed_trades
    )
    return definitions.with_share_of_region(checkpoint(reason_totals))


def vw_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and net profit by date, region and asset class."""
    book = Book(spark, data_dir)
    return definitions.revenue_trends(book.trades, book.calendar)


def revenue_trends_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue trends with amounts converted to USD, so totals can be compared and summed."""
    book = Book(spark, data_dir)
    return definitions.revenue_trends(
        definitions.convert_to_usd(book.trades, book.fx_rates), book.calendar
    )


def vw_top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, processing time and failures per trading counterparty, ranked by revenue."""
    book = Book(spark, data_dir)
    return definitions.with_revenue_rank(
        checkpoint(definitions.counterparty_totals(book.trades, book.counterparties))
    )


def vw_sla_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA adherence and mean processing time by date, region and asset class."""
    return definitions.sla_adherence(Book(spark, data_dir).trades)


def vw_operational_cost_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operational cost and its percentage of trade value by region, asset class and status."""
    return definitions.operational_cost_analysis(Book(spark, data_dir).trades)


def vw_employee_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades handled, processing time, failures and SLA adherence per employee."""
    book = Book(spark, data_dir)
    return definitions.employee_productivity(book.trades, book.employees)


def views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the base tables and the eight views in the session and return each view's row and trade counts."""
    catalog.publish(Book(spark, data_dir))
    return catalog.coverage(spark)


def failed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception list: every trade whose first delivery has status ``Failed``."""
    return Book(spark, data_dir).failed_trades.select(TRADES.columns)


def trade_star_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per trade with its calendar, counterparty and employee attributes."""
    book = Book(spark, data_dir)
    return enrich_trades(book.trades, book)
