"""Predefined analyses for common questions. Lookback periods are relative to the book's latest trade date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    lit,
    struct,
    to_date,
    when,
)

from settlebook.functions.dates import month_label, month_number
from settlebook.functions.numbers import MONEY_TOTAL, money_sum, ratio
from settlebook.functions.outcomes import is_failed, is_sla_met
from settlebook.kpi.tables import STORED_KPIS
from settlebook.operators.ranking import get_top_n
from settlebook.operators.reshape import explode_variants, overall
from settlebook.sources.scratch import checkpoint


def failure_change_contributions(
    trades: DataFrame, as_of: date | None = None, days: int = 7
) -> DataFrame:
    """Break down the change in failure rate by region and failure reason. Contributions sum to the total change."""
    trades_with_reason = trades.withColumn(
        "failure_reason", when(is_failed(), col("failure_reason"))
    )
    segments = _aggregate_period_counts(
        trades_with_reason, ["region", "failure_reason"], is_failed(), as_of, days
    )
    return segments.where("hits_current + hits_previous > 0").select(
        "region",
        "failure_reason",
        "as_of",
        col("hits_current").alias("failed_current"),
        col("hits_previous").alias("failed_previous"),
        (
            ratio("hits_current", "all_current")
            - ratio("hits_previous", "all_previous")
        ).alias("contribution"),
    )


def decompose_sla_change(
    trades: DataFrame, as_of: date | None = None, days: int = 7
) -> DataFrame:
    """Decompose the change in SLA adherence into mix (volume shift) and rate effects per segment.

    A segment with no trades in one period uses its rate from the other. The effects sum to the total change.
    """
    segments = _aggregate_period_counts(
        trades, ["region", "asset_class"], is_sla_met(), as_of, days
    )
    prev_weight = ratio("trades_previous", "all_previous")
    curr_weight = ratio("trades_current", "all_current")
    raw_prev_rate = ratio("hits_previous", "trades_previous")
    raw_curr_rate = ratio("hits_current", "trades_current")
    prev_rate = coalesce(raw_prev_rate, raw_curr_rate)
    curr_rate = coalesce(raw_curr_rate, raw_prev_rate)
    return segments.select(
        "region",
        "asset_class",
        "as_of",
        "trades_current",
        "trades_previous",
        ((curr_weight - prev_weight) * prev_rate).alias("mix_effect"),
        when(prev_weight.isNotNull(), curr_weight * (curr_rate - prev_rate)).alias(
            "rate_effect"
        ),
    )


def get_recent_revenue(daily_kpis: DataFrame, region: str, months: int) -> DataFrame:
    """Return a region's monthly trade count and revenue for the book's last ``months`` calendar months."""
    monthly = daily_kpis.groupBy(
        "region", month_number("trade_date").alias("month")
    ).agg(
        F.sum("transaction_count").alias("transaction_count"),
        money_sum("total_revenue_usd").alias("revenue_usd"),
    )
    recent = monthly.where(
        (col("region") == region)
        & (col("month") > overall(monthly, F.max("month")) - months)
    )
    return recent.select(
        month_label("month").alias("year_month"),
        "region",
        "transaction_count",
        "revenue_usd",
    )


def get_most_failing_counterparties(counterparty_totals: DataFrame) -> DataFrame:
    """Return all counterparties tied for the most failed trades, or no rows if no trades failed."""
    with_failures = checkpoint(
        counterparty_totals.where("failed_trades > 0").select(
            "counterparty_id",
            "name",
            "risk_rating",
            "total_trades",
            "failed_trades",
            "failure_rate_pct",
        )
    )
    return with_failures.where(
        col("failed_trades") == overall(with_failures, F.max("failed_trades"))
    )


def compare_latest_days(
    daily_kpis: DataFrame, kpis: Sequence[str] = STORED_KPIS
) -> DataFrame:
    """Compare each region's KPIs between its two most recent trade dates."""

    def kpis_at_rank(rank: int) -> Column:
        return F.max(when(col("place") == rank, struct("trade_date", *kpis)))

    last_two_days = get_top_n(daily_kpis, 2, [desc("trade_date")], within="region")
    pivoted = last_two_days.groupBy("region").agg(
        kpis_at_rank(1).alias("latest"), kpis_at_rank(2).alias("previous")
    )
    kpi_values = {
        kpi: {
            f"{day}_value": col(f"{day}.{kpi}").cast(MONEY_TOTAL)
            for day in ("latest", "previous")
        }
        for kpi in kpis
    }
    return pivoted.select(
        "region", "latest", "previous", explode_variants("kpi", kpi_values)
    ).selectExpr(
        "region",
        "kpi",
        "latest.trade_date AS latest_date",
        "previous.trade_date AS previous_date",
        "latest_value",
        "previous_value",
        "latest_value - previous_value AS difference",
    )


def rank_regions(region_kpis: DataFrame) -> DataFrame:
    """Rank regional KPI rows by profit margin and by failure rate, highest first.

    The unpartitioned window is safe because there is only one row per region.
    """

    def rank_by(column: str) -> Column:
        return F.rank().over(Window.orderBy(desc_nulls_last(column))).cast("bigint")

    # Whole cents convert to doubles exactly, so equal margins stay tied.
    margin = ratio(col("profit_usd") * 100, col("total_revenue_usd") * 100)
    return region_kpis.select(
        "region", margin.alias("profit_margin"), "failure_rate_pct"
    ).withColumns(
        {
            "margin_rank": rank_by("profit_margin"),
            "failure_rank": rank_by("failure_rate_pct"),
        }
    )


def top_counterparties_by_region(
    counterparty_kpis: DataFrame, counterparties: DataFrame, count: int
) -> DataFrame:
    """Return each trading region's top known counterparties by revenue, given KPIs per region and counterparty."""
    enriched = counterparty_kpis.join(
        counterparties.select("counterparty_id", "name"), "counterparty_id"
    )
    return get_top_n(
        enriched, count, [desc("total_revenue_usd"), "counterparty_id"], within="region"
    ).selectExpr(
        "region",
        "place",
        "counterparty_id",
        "name",
        "transaction_count AS total_trades",
        "total_revenue_usd AS revenue_usd",
    )


def compute_risk_flags(monthly_kpis: DataFrame, months: int = 3) -> DataFrame:
    """Flag KPIs that worsened in each of the latest months. Flags are null if the prior month had no trades."""
    indexed = monthly_kpis.withColumn("month", month_number(to_date("year_month")))
    latest = indexed.orderBy(desc("month")).limit(months)
    previous = indexed.select(
        (col("month") + 1).alias("month"), struct(*monthly_kpis.columns).alias("before")
    )
    return latest.join(previous, "month", "left").selectExpr(
        "year_month",
        "profit_usd",
        "failure_rate_pct",
        "sla_adherence_pct",
        "failure_rate_pct > before.failure_rate_pct AS failure_rising",
        "sla_adherence_pct < before.sla_adherence_pct AS sla_falling",
        "profit_usd < before.profit_usd AS profit_shrinking",
    )


def _aggregate_period_counts(
    trades: DataFrame,
    segment_cols: list[str],
    condition: Column,
    as_of: date | None,
    days: int,
) -> DataFrame:
    """Count ``trades`` and ``hits`` (rows matching ``condition``) per segment in the current and previous periods.

    The ``all_*`` columns hold each period's trade count across all segments.
    """
    daily_counts = checkpoint(
        trades.groupBy("trade_date", *segment_cols).agg(
            F.count("*").alias("trades"), count_if(condition).alias("hits")
        )
    )
    with_as_of = daily_counts.withColumn(
        "as_of", lit(as_of) if as_of else overall(daily_counts, F.max("trade_date"))
    )
    age_days = datediff("as_of", "trade_date")
    recent = with_as_of.where(age_days.between(0, 2 * days - 1))
    periods = {"current": age_days < days, "previous": age_days >= days}

    def sum_period(period: str, metric: str) -> Column:
        return F.sum(when(periods[period], col(metric)).otherwise(0))

    segments = recent.groupBy(*segment_cols, "as_of").agg(
        *[
            sum_period(period, metric).alias(f"{metric}_{period}")
            for period in periods
            for metric in ("trades", "hits")
        ]
    )
    return segments.withColumns(
        {
            f"all_{period}": overall(recent, sum_period(period, "trades"))
            for period in periods
        }
    )
