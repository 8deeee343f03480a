"""Audit booked trades against the settlement, SLA and regional market rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when

from settlebook.functions.columns import lookup_value
from settlebook.functions.dates import add_business_days

SETTLEMENT_BUSINESS_DAYS = 2
SLA_MINUTES = 30


@dataclass(frozen=True)
class Market:
    """A region's trading hours (UTC, both bounds inclusive) and traded currencies."""

    first_hour: int
    last_hour: int
    currencies: tuple[str, ...]


# The market hours and currencies of the bank's three regions.
MARKETS = {
    "APAC": Market(0, 7, ("JPY", "AUD", "SGD", "HKD")),
    "EMEA": Market(7, 15, ("EUR", "GBP", "CHF")),
    "NA": Market(13, 20, ("USD", "CAD")),
}


def audit_settlement_dates(
    trades: DataFrame, business_days: int = SETTLEMENT_BUSINESS_DAYS
) -> DataFrame:
    """Compute each trade's expected settlement date and classify the booked date as early, on time, late or missing."""
    days_off = col("days_off")
    finding = (
        when(days_off < 0, "early")
        .when(days_off == 0, "on_time")
        .when(days_off > 0, "late")
        .otherwise("missing")
    )
    return (
        trades.select("transaction_id", "trade_date", "settlement_date")
        .withColumn(
            "expected_settlement_date", add_business_days("trade_date", business_days)
        )
        .withColumn("days_off", datediff("settlement_date", "expected_settlement_date"))
        .withColumn("finding", finding)
    )


def find_invalid_sla_flags(
    trades: DataFrame, sla_minutes: int = SLA_MINUTES
) -> DataFrame:
    """Return trades whose SLA flag is null or inconsistent with their processing time.

    Trades with no processing time cannot be checked and are skipped.
    """
    return (
        trades.select(
            "transaction_id", "region", "employee_id", "processing_time", "sla_met"
        )
        .withColumn("expected_sla_met", col("processing_time") <= sla_minutes)
        .where(
            "processing_time IS NOT NULL AND sla_met IS DISTINCT FROM expected_sla_met"
        )
    )


def find_market_violations(
    trades: DataFrame, markets: Mapping[str, Market] = MARKETS
) -> DataFrame:
    """Return trades outside their region's trading hours or currencies, or in an unknown region."""
    hour = col("trade_hour")
    currency = col("currency")
    off_hours = {
        region: ~hour.between(market.first_hour, market.last_hour)
        for region, market in markets.items()
    }
    off_currency = {
        region: ~currency.isin(*market.currencies) for region, market in markets.items()
    }
    flagged = trades.select(
        "transaction_id",
        "region",
        "trade_hour",
        "currency",
        lookup_value("region", off_hours).alias("off_hours"),
        lookup_value("region", off_currency).alias("off_currency"),
        (~col("region").isin(*markets)).alias("unknown_region"),
    )
    return flagged.where("off_hours OR off_currency OR unknown_region")
