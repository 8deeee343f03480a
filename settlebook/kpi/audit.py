"""KPI audit reports: rows removed or imputed during cleaning, and late-arriving trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from settlebook.functions.dates import year_month
from settlebook.functions.numbers import (
    MONEY_TOTAL,
    cents_to_dollars,
    ratio,
    usd_cents,
    overflow_safe_sum,
)
from settlebook.functions.outcomes import is_failed
from settlebook.kpi.cleaning import impute_nulls, with_fx_rate
from settlebook.operators.joins import with_in_calendar_flag
from settlebook.operators.medians import exact_medians
from settlebook.operators.reshape import explode_variants
from settlebook.schemas import NUMBERS
from settlebook.sources.scratch import checkpoint, stage, temporary_stages

DAILY_RUN_HOUR_UTC = 6


@temporary_stages()
def repairs(extracted: DataFrame, kept: DataFrame) -> DataFrame:
    """Report retained trades, removed duplicates, null count and imputed median for each numeric column."""
    medians = exact_medians(stage(kept.select(*NUMBERS)), NUMBERS)
    column_stats = {}
    for name, median in medians.items():
        retained_count = lit(median.present + median.missing).cast("bigint")
        column_stats[name] = {
            "kept_trades": retained_count,
            "removed_repeats": col("extracted") - retained_count,
            "missing_values": lit(median.missing).cast("bigint"),
            "fill_value": lit(median.value).cast("decimal(19,3)"),
        }
    return extracted.agg(count("*").alias("extracted")).select(
        explode_variants("column_name", column_stats)
    )


def reconcile_monthly_counts(
    deliveries: DataFrame, kept: DataFrame, calendar: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Break down monthly delivered rows into off-calendar rows, duplicates, trades with no FX rate and KPI trades."""
    delivery_counts = deliveries.groupBy("trade_date").agg(
        count("*").alias("delivered")
    )
    daily_totals = with_in_calendar_flag(delivery_counts, calendar).join(
        _aggregate_deduplicated_by_day(kept, fx_rates), "trade_date", "left"
    )

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    in_calendar_count = sum_or_zero(when(col("in_calendar"), col("delivered")))
    return daily_totals.groupBy(year_month("trade_date").alias("year_month")).agg(
        sum_or_zero("delivered").alias("delivered_rows"),
        (sum_or_zero("delivered") - in_calendar_count).alias("off_calendar_rows"),
        (in_calendar_count - sum_or_zero("kept")).alias("repeated_rows"),
        (sum_or_zero("kept") - sum_or_zero("rated")).alias("no_rate_trades"),
        sum_or_zero("rated").alias("kpi_trades"),
        sum_or_zero("filled").alias("filled_trades"),
        sum_or_zero("revenue_usd").cast(MONEY_TOTAL).alias("revenue_usd"),
        sum_or_zero("filled_revenue_usd").cast(MONEY_TOTAL).alias("filled_revenue_usd"),
    )


def restatements(trades: DataFrame, run_hour: int = DAILY_RUN_HOUR_UTC) -> DataFrame:
    """Return the dates and regions whose initial report (the next day's run) missed late-arriving trades.

    A run includes trades received at or before its start time, ``run_hour`` o'clock UTC.
    """
    first_run_date = expr(
        f"date_add(to_date(received_at - INTERVAL {run_hour:d} HOURS - INTERVAL 1 MICROSECOND), 1)"
    )
    late_run_date = when(first_run_date > date_add("trade_date", 1), first_run_date)
    counts_by_run = trades.groupBy(
        "trade_date", "region", late_run_date.alias("late_run")
    ).agg(count("*").alias("trades"), count_if(is_failed()).alias("failed"))

    def sum_on_time(count_column: str) -> Column:
        return F.sum(when(col("late_run").isNull(), col(count_column)).otherwise(0))

    daily_stats = counts_by_run.groupBy("trade_date", "region").agg(
        sum_on_time("trades").alias("first_count"),
        F.sum("trades").alias("final_count"),
        ratio(sum_on_time("failed"), sum_on_time("trades")).alias("first_failure_rate"),
        ratio(F.sum("failed"), F.sum("trades")).alias("final_failure_rate"),
        count("late_run").alias("restatements"),
        F.max("late_run").alias("complete_on"),
    )
    return daily_stats.where(col("restatements") > 0)


@temporary_stages()
def _aggregate_deduplicated_by_day(kept: DataFrame, fx_rates: DataFrame) -> DataFrame:
    has_nulls = greatest(*[col(name).isNull() for name in NUMBERS])
    null_flags = [has_nulls.alias("had_gap"), isnull("revenue").alias("no_revenue")]
    flagged = stage(kept.select("trade_date", "currency", "revenue", *null_flags))
    trades_with_rates = with_fx_rate(
        impute_nulls(flagged, exact_medians(flagged, ["revenue"])), fx_rates
    )
    return checkpoint(
        trades_with_rates.withColumn("cents", usd_cents("revenue", "fx_rate"))
        .groupBy("trade_date")
        .agg(
            count("*").alias("kept"),
            count("fx_rate").alias("rated"),
            count_if(col("had_gap") & col("fx_rate").isNotNull()).alias("filled"),
            cents_to_dollars(overflow_safe_sum("cents")).alias("revenue_usd"),
            cents_to_dollars(
                overflow_safe_sum(when(col("no_revenue"), col("cents")))
            ).alias("filled_revenue_usd"),
        )
    )
