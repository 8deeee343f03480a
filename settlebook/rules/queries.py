"""Business rule queries for the book in ``data_dir``. Trades are deduplicated to their first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.book import Book
from settlebook.concurrency import map_concurrently
from settlebook.operators.reshape import union_all
from settlebook.rules import allocation, audits, economics, risk
from settlebook.rules.calendar import build_calendar, next_calendar_span


def calendar_dimension(spark: SparkSession, data_dir: str, years: int = 2) -> DataFrame:
    """Build a calendar for ``years`` years, from 1 January of the year in which the book's calendar ends."""
    return build_calendar(next_calendar_span(Book(spark, data_dir).calendar, years))


def settlement_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's booked settlement date with the expected date (T+2 business days)."""
    return audits.audit_settlement_dates(Book(spark, data_dir).trades)


def sla_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades whose SLA flag is null or inconsistent with the 30-minute threshold."""
    return audits.find_invalid_sla_flags(Book(spark, data_dir).trades)


def regional_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades booked outside their region's market hours or currencies, or in an unknown region."""
    return audits.find_market_violations(Book(spark, data_dir).trades)


def expected_trade_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's booked processing time, cost and revenue with the expected values."""
    return economics.compute_variances(Book(spark, data_dir).trades)


def failure_risk_score(
    spark: SparkSession, data_dir: str, rule: risk.RiskRule = risk.STANDARD_RISK_RULE
) -> DataFrame:
    """Score each trade's failure probability from counterparty tenure, risk rating and holiday proximity."""
    book = Book(spark, data_dir)
    factors = risk.with_risk_factors(book.trades, book, rule)
    return factors.select(
        "transaction_id",
        "counterparty_id",
        *risk.RISK_FACTORS,
        rule.score().alias("risk_score"),
    )


def failure_risk_calibration(
    spark: SparkSession, data_dir: str, rule: risk.RiskRule = risk.STANDARD_RISK_RULE
) -> DataFrame:
    """Compare the risk rule's expected failures with actual failures for each combination of risk factors."""
    book = Book(spark, data_dir)
    return risk.calibration(risk.with_risk_factors(book.trades, book, rule), rule)


def assign_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute trades evenly across their region's employees, or across all employees if the region has none."""
    book = Book(spark, data_dir)
    return allocation.assign(book.trades, book.employees, "employee_id")


def issue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from trade, counterparty and employee IDs to gapless surrogate keys in date order."""
    book = Book(spark, data_dir)
    entities = [
        (book.trades, allocation.TRADE_KEYS),
        (book.counterparties, allocation.COUNTERPARTY_KEYS),
        (book.employees, allocation.EMPLOYEE_KEYS),
    ]
    return union_all(
        map_concurrently(
            spark, lambda entity: allocation.generate_keys(*entity), entities
        )
    )
