"""Register the star schema tables and analytics views as Spark SQL temporary views."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from settlebook.book import Book
from settlebook.operators.reshape import union_all
from settlebook.schemas import CALENDAR, COUNTERPARTIES, EMPLOYEES, STAR, TRADES, Table
from settlebook.views import definitions


@dataclass(frozen=True)
class View:
    """A view's builder function, the dimensions passed to it after the trades, and its trade count column."""

    define: Callable[..., DataFrame]
    dimensions: tuple[Table, ...]
    trade_count: str


VIEWS = {
    "vw_daily_transaction_volume": View(
        definitions.daily_transaction_volume, (CALENDAR,), "transaction_count"
    ),
    "vw_settlement_success_rate": View(
        definitions.settlement_success_rate, (), "total_trades"
    ),
    "vw_failed_trades_by_region": View(
        definitions.failed_trades_by_region, (), "failed_trade_count"
    ),
    "vw_revenue_trends": View(
        definitions.revenue_trends, (CALENDAR,), "transaction_count"
    ),
    "vw_top_counterparties": View(
        definitions.top_counterparties, (COUNTERPARTIES,), "total_trades"
    ),
    "vw_sla_adherence": View(definitions.sla_adherence, (), "total_trades"),
    "vw_operational_cost_analysis": View(
        definitions.operational_cost_analysis, (), "trade_count"
    ),
    "vw_employee_productivity": View(
        definitions.employee_productivity, (EMPLOYEES,), "trades_handled"
    ),
}

BASE_TABLES = {name: table for table in STAR for name in table.names}


def publish(book: Book, trades: DataFrame | None = None) -> None:
    """Register the base tables and views in the session, replacing existing definitions.

    Views are not materialized: each read recomputes them from the tables. ``trades`` overrides the
    book's trades, for example to publish a stored fact table or amounts converted to USD.
    """
    trades = (book.trades if trades is None else trades).select(TRADES.columns)
    for name in (*BASE_TABLES, *VIEWS):
        build_relation(name, book, trades).createOrReplaceTempView(name)


def build_relation(name: str, book: Book, trades: DataFrame) -> DataFrame:
    """Build the named base table or view from ``trades`` and the book's dimensions."""
    if name in VIEWS:
        return VIEWS[name].define(trades, *map(book.dimension, VIEWS[name].dimensions))
    return trades if BASE_TABLES[name] is TRADES else book.dimension(BASE_TABLES[name])


def coverage(spark: SparkSession) -> DataFrame:
    """Query each published view by name and return its row count and the number of trades it covers."""
    return union_all(
        spark.table(name).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(view.trade_count), lit(0)).alias("trades_covered"),
        )
        for name, view in VIEWS.items()
    )
