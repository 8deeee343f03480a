"""Datasets for dashboard visuals that need more than a single grouped measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, quarter, year, zeroifnull

from settlebook.functions.numbers import ratio
from settlebook.operators.medians import exact_medians
from settlebook.operators.reshape import aggregate_grouping_sets, overall
from settlebook.sources.scratch import checkpoint


def revenue_by_date_level(daily_df: DataFrame) -> DataFrame:
    """Aggregate revenue and profit overall and by year, quarter, month and day."""
    date_parts = {"trade_year": year, "trade_quarter": quarter, "trade_month": month}
    date_parts_df = daily_df.withColumns(
        {name: extract("trade_date") for name, extract in date_parts.items()}
    )
    hierarchy = [*date_parts, "trade_date"]
    grouping_sets = {
        name: hierarchy[:depth]
        for depth, name in enumerate(["total", "year", "quarter", "month", "day"])
    }
    aggregations = {
        "revenue_usd": F.sum("total_revenue_usd"),
        "profit_usd": F.sum("profit_usd"),
    }
    return aggregate_grouping_sets(date_parts_df, "level", grouping_sets, aggregations)


def regional_shares(regions_df: DataFrame) -> DataFrame:
    """Return each region's trade count, revenue and profit, with its share of each total."""

    def share_of_total(kpi: str) -> Column:
        return ratio(kpi, overall(regions_df, F.sum(kpi)))

    return regions_df.select(
        "region",
        "transaction_count",
        col("total_revenue_usd").alias("revenue_usd"),
        "profit_usd",
        share_of_total("transaction_count").alias("transaction_share"),
        share_of_total("total_revenue_usd").alias("revenue_share"),
        share_of_total("profit_usd").alias("profit_share"),
    )


def revenue_contribution(
    counterparty_totals_df: DataFrame, ratings: Sequence[str]
) -> DataFrame:
    """Return the revenue share of each counterparty with a selected rating. The denominator includes all ratings."""
    totals_df = checkpoint(
        counterparty_totals_df.select(
            "counterparty_id", "name", "risk_rating", "total_revenue"
        )
    )
    contribution = ratio("total_revenue", overall(totals_df, F.sum("total_revenue")))
    return totals_df.where(col("risk_rating").isin(list(ratings))).withColumn(
        "contribution", contribution
    )


def risk_matrix(counterparty_totals_df: DataFrame) -> DataFrame:
    """Flag the counterparties whose revenue and failure rate are both strictly above the median."""
    totals_df = checkpoint(
        counterparty_totals_df.select(
            "counterparty_id",
            "name",
            "type",
            "risk_rating",
            "total_trades",
            "total_revenue",
            "failure_rate_pct",
        )
    )
    medians = exact_medians(totals_df, ["total_revenue", "failure_rate_pct"])

    def is_above_median(column: str) -> Column:
        return (col(column) > lit(medians[column].value)).eqNullSafe(True)

    classified_df = totals_df.withColumns(
        {
            "high_revenue": is_above_median("total_revenue"),
            "high_failure": is_above_median("failure_rate_pct"),
        }
    )
    return classified_df.withColumn(
        "flagged", col("high_revenue") & col("high_failure")
    )


def mean_employee_sla(productivity_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return mean SLA adherence per group, weighting employees equally regardless of trade volume."""
    return productivity_df.groupBy(*by).agg(
        count("*").alias("employee_count"),
        ratio(F.sum("sla_adherence_pct"), count("*")).alias("employee_sla_pct"),
    )


def trades_by_department_level(df: DataFrame) -> DataFrame:
    """Sum trades handled overall, by department and by employee from the employee productivity view."""
    levels = {
        "total": [],
        "department": ["department"],
        "employee": ["department", "employee_id", "name"],
    }
    return aggregate_grouping_sets(
        df, "level", levels, {"trades_handled": zeroifnull(F.sum("trades_handled"))}
    )


def reason_shares(reason_totals_df: DataFrame) -> DataFrame:
    """Compute each failure reason's share of all failures from counts rather than regional percentages."""
    failed_trades = F.sum("failed_trade_count").alias("failed_trades")
    reasons_df = checkpoint(
        reason_totals_df.groupBy("failure_reason").agg(failed_trades)
    )
    return reasons_df.withColumn(
        "failure_share",
        ratio("failed_trades", overall(reasons_df, F.sum("failed_trades"))),
    )
