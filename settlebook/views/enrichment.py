"""Enrich individual trades with dimension attributes for drill-through."""

from __future__ import annotations

from pyspark.sql import DataFrame

from settlebook.book import Book
from settlebook.operators.joins import lookup, with_calendar

_TRADE_COLUMNS = (
    "transaction_id",
    "trade_date",
    "region",
    "currency",
    "trade_value",
    "status",
)
_CALENDAR_COLUMNS = ("fiscal_quarter", "fiscal_year", "is_holiday")


def enrich_trades(trades: DataFrame, book: Book) -> DataFrame:
    """Join a book's ``trades`` to its calendar, counterparty and employee dimensions, dropping unmatched trades."""
    counterparty_dim = book.counterparties.selectExpr(
        "counterparty_id",
        "name AS counterparty_name",
        "region AS counterparty_region",
        "type AS counterparty_type",
        "risk_rating",
    )
    employee_dim = book.employees.selectExpr(
        "employee_id",
        "name AS employee_name",
        "region AS employee_region",
        "department",
    )

    enriched = with_calendar(trades, book.calendar, *_CALENDAR_COLUMNS)
    enriched = lookup(enriched, employee_dim, "employee_id", like=book.deliveries)
    enriched = lookup(
        enriched, counterparty_dim, "counterparty_id", like=book.deliveries
    )
    return enriched.select(
        *_TRADE_COLUMNS,
        *_CALENDAR_COLUMNS,
        *counterparty_dim.columns,
        *employee_dim.columns,
    )
