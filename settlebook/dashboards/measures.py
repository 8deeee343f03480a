"""Dashboard measures: named aggregations of daily KPI rows, valid for any grouping and filter.

Rates and means are always weighted by each row's trade count. They are derived from rounded
daily values, so they can differ slightly from rates computed directly from trades.
Rates are fractions from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from settlebook.functions.columns import as_column
from settlebook.functions.dates import is_within
from settlebook.functions.numbers import ratio
from settlebook.kpi.tables import USD_TOTALS
from settlebook.operators.joins import in_calendar, lookup


def _weighted_sum(kpi: Column | str) -> Column:
    """Sum a KPI weighted by trade count. Stored KPIs have at most two decimal places, so the decimal sum is exact."""
    return F.sum(col("transaction_count") * as_column(kpi).cast("decimal(12,2)"))


def _weighted_mean(kpi: Column | str) -> Column:
    return ratio(_weighted_sum(kpi), F.sum("transaction_count"))


def _weighted_fraction(pct_column: str) -> Column:
    return ratio(_weighted_sum(pct_column), F.sum("transaction_count") * 100)


MEASURES: dict[str, Callable[[], Column]] = {
    "transaction_count": lambda: zeroifnull(F.sum("transaction_count")),
    **{name: partial(F.sum, name) for name in USD_TOTALS},
    "profit_margin": lambda: ratio(F.sum("profit_usd"), F.sum("total_revenue_usd")),
    "failure_rate": lambda: _weighted_fraction("failure_rate_pct"),
    # Every status other than Failed counts as a success here.
    "settlement_success": lambda: 1 - _weighted_fraction("failure_rate_pct"),
    "sla_adherence": lambda: _weighted_fraction("sla_adherence_pct"),
    "avg_processing_time": lambda: _weighted_mean("avg_processing_time"),
    # Days with no settlement dates are included with a delay of zero.
    "avg_settlement_delay_days": lambda: _weighted_mean(
        zeroifnull("avg_settlement_delay_days")
    ),
    # Derived from rounded rates, so the count can be fractional.
    "implied_failed_trades": lambda: ratio(_weighted_sum("failure_rate_pct"), lit(100)),
}


def evaluate_measures(
    daily_df: DataFrame, by: Sequence[Column | str], *names: str, **aliases: str
) -> DataFrame:
    """Aggregate measures per group: ``names`` under their own names, then ``aliases`` given as ``alias=measure``."""
    measures = {**{name: name for name in names}, **aliases}
    return daily_df.groupBy(*by).agg(
        *[MEASURES[measure]().alias(alias) for alias, measure in measures.items()]
    )


@dataclass(frozen=True)
class Slicers:
    """Dashboard filters. Dates are inclusive, and a slicer left as ``None`` applies no filter.

    ``calendar_filter`` is a SQL predicate on the calendar, such as ``NOT is_holiday``.
    """

    start: date | None = None
    end: date | None = None
    regions: Sequence[str] | None = None
    calendar_filter: str | None = None

    def apply(self, df: DataFrame, calendar_df: DataFrame | None = None) -> DataFrame:
        """Apply the filters to a DataFrame with ``trade_date`` and ``region`` columns."""
        df = df.where(is_within("trade_date", self.start, self.end))
        if self.regions is not None:
            df = df.where(col("region").isin(list(self.regions)))
        if self.calendar_filter:
            df = in_calendar(df, calendar_df.where(self.calendar_filter))
        return df


NO_FILTERS = Slicers()


def cross_filter(
    df: DataFrame, dimension_df: DataFrame, join_key: str, condition: Column | str
) -> DataFrame:
    """Semi-join ``df`` to the dimension rows that match ``condition``, such as high-risk counterparties."""
    return lookup(
        df, dimension_df.where(condition).select(join_key), join_key, "left_semi"
    ).select(df.columns)
