"""Expected processing time, cost and revenue of a trade, based on its value and outcome."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, log1p, rint, when

from settlebook.functions.columns import lookup_value
from settlebook.functions.numbers import clip
from settlebook.functions.outcomes import is_failed

# Revenue per asset class, in basis points of trade value.
MARGIN_BASIS_POINTS = {
    "Equity": 8,
    "Fixed Income": 5,
    "FX": 3,
    "Derivatives": 12,
    "Commodities": 9,
}


@dataclass(frozen=True)
class Tariff:
    """Parameters for expected processing time, cost and revenue.

    Monetary amounts use exact decimal arithmetic and are rounded once, half-even.
    """

    base_minutes: float = 8.0
    minutes_per_log_value: float = 1.8
    failure_minutes: float = 30.0
    minutes_range: tuple[float, float] = (1.0, 240.0)
    base_cost: Decimal = Decimal(15)
    cost_per_unit_value: Decimal = Decimal("0.00008")
    failure_cost_factor: Decimal = Decimal(2)
    minimum_cost: Decimal = Decimal(5)
    margin_basis_points: Mapping[str, int] = field(
        default_factory=MARGIN_BASIS_POINTS.copy
    )
    failure_revenue_factor: Decimal = Decimal("0.5")

    def minutes(self, value: Column, failed: Column) -> Column:
        standard_minutes = self.base_minutes + self.minutes_per_log_value * log1p(
            when(value >= 0, value)
        )
        total = standard_minutes + when(failed, self.failure_minutes).otherwise(0.0)
        tenths = rint(clip(total, *self.minutes_range) * 10).cast("int")
        return (tenths * Decimal("0.1")).cast("decimal(6,1)")

    def cost(self, value: Column, failed: Column) -> Column:
        total = (value * self.cost_per_unit_value + self.base_cost) * _factor_when(
            failed, self.failure_cost_factor
        )
        return clip(bround(total, 2), self.minimum_cost).cast("decimal(18,2)")

    def revenue(self, value: Column, failed: Column, asset_class: Column) -> Column:
        margins = {
            name: Decimal(bps).scaleb(-4)
            for name, bps in self.margin_basis_points.items()
        }
        total = (
            value
            * lookup_value(asset_class, margins)
            * _factor_when(failed, self.failure_revenue_factor)
        )
        return bround(total, 2).cast("decimal(18,2)")


STANDARD_TARIFF = Tariff()


def compute_variances(trades: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute each trade's expected minutes, cost and revenue, and their variances (booked minus expected)."""
    value = col("trade_value")
    expected_cols = {
        "expected_minutes": tariff.minutes(value, is_failed()),
        "expected_cost": tariff.cost(value, is_failed()),
        "expected_revenue": tariff.revenue(value, is_failed(), col("asset_class")),
    }
    return trades.withColumns(expected_cols).selectExpr(
        "transaction_id",
        *expected_cols,
        "CAST(processing_time - expected_minutes AS decimal(7,1)) AS minutes_variance",
        "CAST(operational_cost - expected_cost AS decimal(20,2)) AS cost_variance",
        "CAST(revenue - expected_revenue AS decimal(20,2)) AS revenue_variance",
    )


def _factor_when(condition: Column, factor: Decimal) -> Column:
    return when(condition, factor).otherwise(Decimal(1))
