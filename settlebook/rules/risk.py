"""Rule-based scoring of a trade's settlement failure probability."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from settlebook.book import Book
from settlebook.functions.columns import lookup_value
from settlebook.functions.numbers import clip, ratio
from settlebook.functions.outcomes import is_failed
from settlebook.operators.joins import broadcast_calendar, lookup
from settlebook.rules.calendar import days_near_holidays

RISK_FACTORS = ("risk_rating", "new_counterparty", "near_holiday")


@dataclass(frozen=True)
class RiskRule:
    """A base failure probability, the increment for each risk factor, and the thresholds that trigger them."""

    base: Decimal = Decimal("0.03")
    new_counterparty: Decimal = Decimal("0.15")
    near_holiday: Decimal = Decimal("0.10")
    by_rating: Mapping[str, Decimal] = field(
        default_factory=lambda: {"High": Decimal("0.08"), "Medium": Decimal("0.03")}
    )
    ceiling: Decimal = Decimal("0.85")
    new_for_days: int = 90
    holiday_reach_days: int = 1

    def score(self) -> Column:
        """Return the failure probability. Requires the :data:`RISK_FACTORS` columns."""
        increments = [
            when(col("new_counterparty"), self.new_counterparty),
            when(col("near_holiday"), self.near_holiday),
            lookup_value("risk_rating", self.by_rating),
        ]
        total = sum(map(zeroifnull, increments), lit(self.base))
        return clip(total, Decimal(0), self.ceiling).cast("decimal(3,2)")


STANDARD_RISK_RULE = RiskRule()


def with_risk_factors(
    trades: DataFrame, book: Book, rule: RiskRule = STANDARD_RISK_RULE
) -> DataFrame:
    """Add the :data:`RISK_FACTORS` columns to a book's ``trades``, dropping those with an unknown counterparty.

    A counterparty also counts as new for trades dated before its onboarding.
    """
    counterparties = book.counterparties.select(
        "counterparty_id", "risk_rating", "onboard_date"
    )
    nearby_dates = days_near_holidays(
        book.calendar, rule.holiday_reach_days
    ).withColumn("near_holiday", lit(True))
    joined = lookup(
        trades, counterparties, "counterparty_id", like=book.deliveries
    ).join(
        broadcast_calendar(nearby_dates, "settlement_date", "near_holiday"),
        "settlement_date",
        "left",
    )
    is_new = datediff("trade_date", "onboard_date") < rule.new_for_days
    return joined.withColumns(
        {"new_counterparty": is_new, "near_holiday": isnotnull("near_holiday")}
    )


def calibration(
    trades_with_factors: DataFrame, rule: RiskRule = STANDARD_RISK_RULE
) -> DataFrame:
    """Compare expected and actual failures for each combination of risk factors."""
    groups = trades_with_factors.groupBy(*RISK_FACTORS).agg(
        rule.score().alias("risk_score"),
        count("*").alias("total_trades"),
        count_if(is_failed()).alias("failed_trades"),
    )
    return groups.withColumns(
        {
            "expected_failures": (col("risk_score") * col("total_trades")).cast(
                "decimal(38,2)"
            ),
            "observed_rate": ratio("failed_trades", "total_trades"),
        }
    )
