"""The eight analytics views, defined as lazy transformations of already deduplicated trades.

Amounts are summed without currency conversion, so totals mix currencies and do not reconcile with
the KPI tables. Pass the trades through :func:`convert_to_usd` first for comparable figures. Means
and percentages use exact division with ties rounded away from zero.

Every view aggregates before joining to avoid skew: a counterparty with a third of all trades is
reduced to one row before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from settlebook.functions.numbers import (
    mean_half_up,
    money_sum,
    percentage,
    divide_half_up,
    to_usd,
)
from settlebook.functions.outcomes import is_failed, is_settled, is_sla_met
from settlebook.operators.joins import lookup, with_calendar
from settlebook.operators.ranking import with_descending_rank
from settlebook.schemas import AMOUNTS


def daily_transaction_volume(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate trade count and value by date and region, adding the fiscal period and holiday flag."""
    daily_totals = trades.groupBy("trade_date", "region").agg(
        count("*").alias("transaction_count"),
        money_sum("trade_value").alias("total_trade_value"),
        _mean_amount("trade_value").alias("avg_trade_value"),
    )
    return _with_calendar_attributes(
        daily_totals, calendar, "fiscal_quarter", "fiscal_year", "is_holiday"
    )


def settlement_success_rate(trades: DataFrame) -> DataFrame:
    """Compute the percentage of ``Settled`` trades by date and region. Pending and cancelled trades lower it."""
    return trades.groupBy("trade_date", "region").agg(
        count("*").alias("total_trades"),
        count_if(is_settled()).alias("settled_trades"),
        count_if(is_failed()).alias("failed_trades"),
        _percentage_where(is_settled()).alias("settlement_success_pct"),
    )


def failed_trades_by_region(trades: DataFrame) -> DataFrame:
    """Aggregate failed trades by region and reason, with each reason's share of the region's failures."""
    return with_share_of_region(failure_reason_totals(trades))


def failure_reason_totals(trades: DataFrame) -> DataFrame:
    """Aggregate failed trades by region and reason. Null reasons form their own group."""
    return (
        trades.where(is_failed())
        .groupBy("region", "failure_reason")
        .agg(
            count("*").alias("failed_trade_count"),
            _mean_amount("trade_value").alias("avg_failed_trade_value"),
            _mean_processing_time().alias("avg_processing_time"),
        )
    )


def with_share_of_region(reason_totals: DataFrame) -> DataFrame:
    """Add each reason's percentage of its region's failures.

    Reasons include free-text notes, so their cardinality grows with the book. Joining the regional
    totals back avoids a window that would hold all of a region's reasons in one task.
    """
    region_totals = reason_totals.groupBy("region").agg(
        F.sum("failed_trade_count").alias("region_failures")
    )
    share = percentage("failed_trade_count", "region_failures")
    return reason_totals.join(region_totals, "region").select(
        *reason_totals.columns, share.alias("pct_of_region_failures")
    )


def revenue_trends(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum revenue and cost by date, region and asset class. ``net_profit`` excludes trades where either is null."""
    daily_totals = trades.groupBy("trade_date", "region", "asset_class").agg(
        count("*").alias("transaction_count"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("operational_cost").alias("total_operational_cost"),
        money_sum(col("revenue") - col("operational_cost")).alias("net_profit"),
    )
    return _with_calendar_attributes(
        daily_totals, calendar, "fiscal_quarter", "fiscal_year"
    )


def top_counterparties(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Return totals for every known counterparty with trades, ranked by revenue. No top-N limit is applied."""
    return with_revenue_rank(counterparty_totals(trades, counterparties))


def counterparty_totals(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, processing time and failures for each known counterparty with trades."""
    totals = trades.groupBy("counterparty_id").agg(
        count("*").alias("total_trades"),
        money_sum("revenue").alias("total_revenue"),
        _mean_processing_time().alias("avg_processing_time"),
        count_if(is_failed()).alias("failed_trades"),
        _percentage_where(is_failed()).alias("failure_rate_pct"),
    )
    counterparty_dim = counterparties.select(
        "counterparty_id", "name", "region", "type", "risk_rating"
    )
    return counterparty_dim.join(totals, "counterparty_id")


def with_revenue_rank(totals: DataFrame) -> DataFrame:
    """Rank counterparties by revenue. Ties share a rank and leave a gap after it."""
    return with_descending_rank(totals, "total_revenue", "revenue_rank")


def sla_adherence(trades: DataFrame) -> DataFrame:
    """Compute SLA adherence and mean processing time by date, region and asset class."""
    return trades.groupBy("trade_date", "region", "asset_class").agg(
        count("*").alias("total_trades"),
        count_if(is_sla_met()).alias("sla_met_count"),
        _percentage_where(is_sla_met()).alias("sla_adherence_pct"),
        _mean_processing_time().alias("avg_processing_time"),
    )


def operational_cost_analysis(trades: DataFrame) -> DataFrame:
    """Aggregate cost by region, asset class and status. The cost percentage is null if trade values sum to zero."""
    return trades.groupBy("region", "asset_class", "status").agg(
        count("*").alias("trade_count"),
        money_sum("operational_cost").alias("total_operational_cost"),
        _mean_amount("operational_cost").alias("avg_operational_cost"),
        divide_half_up(F.sum("operational_cost") * 100, F.sum("trade_value"), 4).alias(
            "cost_pct_of_trade_value"
        ),
    )


def employee_productivity(trades: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute productivity metrics for each known employee with trades. ``region`` is the employee's region."""
    totals = trades.groupBy("employee_id").agg(
        count("*").alias("trades_handled"),
        _mean_processing_time().alias("avg_processing_time"),
        count_if(is_failed()).alias("failed_trades"),
        _percentage_where(is_sla_met()).alias("sla_adherence_pct"),
    )
    return employees.select("employee_id", "name", "region", "department").join(
        totals, "employee_id"
    )


def convert_to_usd(trades: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert trade amounts to USD, dropping trades without an FX rate. Null amounts stay null."""
    trades_with_rates = lookup(
        trades, fx_rates.select("currency", "fx_rate"), "currency"
    )
    usd_amounts = {name: to_usd(name, "fx_rate") for name in AMOUNTS}
    return trades_with_rates.withColumns(
        {**usd_amounts, "currency": lit("USD")}
    ).select(trades.columns)


def _with_calendar_attributes(
    daily_totals: DataFrame, calendar: DataFrame, *attributes: str
) -> DataFrame:
    return with_calendar(daily_totals, calendar, *attributes).select(
        "trade_date", *attributes, *daily_totals.columns[1:]
    )


def _mean_amount(amount_column: str) -> Column:
    return mean_half_up(F.sum(amount_column), count(amount_column), 2).cast(
        "decimal(18,2)"
    )


def _mean_processing_time() -> Column:
    return mean_half_up(F.sum("processing_time"), count("processing_time"), 1).cast(
        "decimal(6,1)"
    )


def _percentage_where(condition: Column) -> Column:
    return percentage(count_if(condition), count("*"))
