"""Entry points for running ad hoc SQL and predefined analyses against the book in ``data_dir``.

If ``kpi_dir`` is set, KPI tables are read from it instead of being computed from the trades.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from settlebook.assistant import analyses, guard
from settlebook.assistant.answering import execute_replies
from settlebook.assistant.desk import SqlExecutor
from settlebook.assistant.language_model import (
    Model,
    with_model_replies,
    with_model_summaries,
)
from settlebook.book import Book
from settlebook.kpi.tables import DAILY_GRAIN, get_report_kpis
from settlebook.sources.scratch import temporary_stages
from settlebook.views.definitions import counterparty_totals

FAILURES_BY_NAME_AND_ASSET_CLASS = """
SELECT name, asset_class, sum(failures) AS failed_trades
FROM (SELECT counterparty_id, asset_class, count(*) AS failures FROM trades WHERE status = 'Failed' GROUP BY ALL)
JOIN counterparties USING (counterparty_id)
GROUP BY name, asset_class
ORDER BY failed_trades DESC, name, asset_class
"""


def assistant_sql_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted SQL and guard verdict for each logged reply, without running the SQL."""
    return guard.with_verdict(Book(spark, data_dir).assistant_replies).select(
        "reply_id", "sql_text", "verdict"
    )


def adhoc_sql_answer(
    spark: SparkSession,
    data_dir: str,
    statement: str = FAILURES_BY_NAME_AND_ASSET_CLASS,
    kpi_dir: str | None = None,
) -> DataFrame:
    """Return the header and first 30 rows of a validated SELECT as CSV lines. Use ``SqlExecutor.ask`` for all rows."""
    return SqlExecutor(Book(spark, data_dir, kpi_dir)).ask(statement).preview


def assistant_question_answering(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    model: Model | None = None,
    seconds_per_family: float | None = None,
) -> DataFrame:
    """Return each logged question's outcome, with a result preview and summary if its SQL ran.

    The SQL comes from the logged reply by default. If given, ``model`` regenerates it and adds commentary.
    """
    book = Book(spark, data_dir, kpi_dir)
    sql_executor = SqlExecutor(book, reuse=True)
    replies = (
        with_model_replies(book.assistant_replies, model, sql_executor.describe())
        if model
        else book.assistant_replies
    )
    with temporary_stages():
        answers = execute_replies(sql_executor, replies, seconds_per_family)
    return with_model_summaries(answers, model) if model else answers


def failure_change_drivers(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Break down the week-over-week change in failure rate by region and failure reason."""
    return analyses.failure_change_contributions(
        Book(spark, data_dir).kpi_trades, as_of
    )


def sla_change_drivers(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Decompose the week-over-week change in SLA adherence into mix and rate effects per region and asset class."""
    return analyses.decompose_sla_change(Book(spark, data_dir).kpi_trades, as_of)


def region_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    region: str = "APAC",
    months: int = 6,
    kpi_dir: str | None = None,
) -> DataFrame:
    """Return a region's monthly trade count and USD revenue for the book's most recent months."""
    daily_kpis = get_report_kpis(
        Book(spark, data_dir, kpi_dir),
        DAILY_GRAIN,
        ["transaction_count", "total_revenue_usd"],
    )
    return analyses.get_recent_revenue(daily_kpis, region, months)


def most_failing_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterparty with the most failed trades, including ties."""
    book = Book(spark, data_dir)
    return analyses.get_most_failing_counterparties(
        counterparty_totals(book.trades, book.counterparties)
    )


def day_over_day(
    spark: SparkSession, data_dir: str, kpi_dir: str | None = None
) -> DataFrame:
    """Compare each region's nine KPIs between its two most recent trade dates."""
    return analyses.compare_latest_days(
        get_report_kpis(Book(spark, data_dir, kpi_dir), DAILY_GRAIN)
    )


def region_rankings(
    spark: SparkSession, data_dir: str, kpi_dir: str | None = None
) -> DataFrame:
    """Rank regions by profit margin and by failure rate."""
    kpis = ["total_revenue_usd", "profit_usd", "failure_rate_pct"]
    return analyses.rank_regions(
        get_report_kpis(Book(spark, data_dir, kpi_dir), ["region"], kpis)
    )


def top_counterparties_usd(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each region's top counterparties by revenue, converted to USD to be comparable across currencies."""
    book = Book(spark, data_dir)
    counterparty_kpis = get_report_kpis(
        book, ["region", "counterparty_id"], ["transaction_count", "total_revenue_usd"]
    )
    return analyses.top_counterparties_by_region(
        counterparty_kpis, book.counterparties, count
    )


def kpi_risk_flags(
    spark: SparkSession, data_dir: str, months: int = 3, kpi_dir: str | None = None
) -> DataFrame:
    """Flag a rising failure rate, falling SLA adherence or falling profit in each of the latest months."""
    kpis = ["profit_usd", "failure_rate_pct", "sla_adherence_pct"]
    return analyses.compute_risk_flags(
        get_report_kpis(Book(spark, data_dir, kpi_dir), ["year_month"], kpis), months
    )
