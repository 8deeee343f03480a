"""Monthly history and forecast queries for the book in ``data_dir``.

Queries use KPI-eligible trades and exclude the last month if it is incomplete.
If ``kpi_dir`` is given, history is read from the subtotals stored there by a refresh, without scanning trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from settlebook.book import Book
from settlebook.forecasting import outlook, series
from settlebook.forecasting.backtest import backtest
from settlebook.forecasting.smoothing import DEFAULT_SMOOTHING, TOLERANCE
from settlebook.functions.dates import month_label
from settlebook.kpi.tables import DAILY_GRAIN, get_report_kpis
from settlebook.sources.scratch import checkpoint, create_scratch_folder
from settlebook.sources.tables import replace_table


def monthly_series(
    spark: SparkSession, data_dir: str, kpi_dir: str | None = None
) -> DataFrame:
    """Return the gap-filled monthly history of volume, USD revenue and failure rate, overall and per region."""
    history_df = _load_history(spark, data_dir, kpi_dir)
    return history_df.select(
        "series",
        month_label("month").alias("year_month"),
        *series.MEASURES,
        "is_filled",
    )


def forecast_kpis(
    spark: SparkSession,
    data_dir: str,
    months: int = 6,
    confidence: float = 0.95,
    kpi_dir: str | None = None,
) -> DataFrame:
    """Return Holt-Winters forecasts of monthly volume, revenue and failure rate, with prediction intervals."""
    return outlook.forecast_monthly_kpis(
        _load_history(spark, data_dir, kpi_dir), months, confidence
    )


def forecast_season_choice(
    spark: SparkSession, data_dir: str, kpi_dir: str | None = None
) -> DataFrame:
    """Select the more accurate model (yearly seasonality or none) for each series and forecast the next month."""
    selection_df = DEFAULT_SMOOTHING.choose_season(
        series.build_measure_series(_load_history(spark, data_dir, kpi_dir))
    )
    return outlook.clip_failure_rates(selection_df, "next_forecast")


def actuals_with_forecast(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    months: int = 6,
    kpi_dir: str | None = None,
) -> DataFrame:
    """Overwrite the ``revenue_forecast`` table with actual and forecast monthly revenue, flagged by ``is_forecast``."""
    revenue_df = outlook.revenue_with_forecast(
        _load_history(spark, data_dir, kpi_dir), months
    )
    return replace_table(
        revenue_df,
        destination or create_scratch_folder(spark, "forecast"),
        "revenue_forecast",
    )


def counterparty_volume_forecast(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Forecast the monthly trade count for each counterparty."""
    counts_df = series.build_trade_count_series(
        Book(spark, data_dir).kpi_trades, "counterparty_id"
    )
    forecast = when(F.abs("forecast") < TOLERANCE, 0.0).otherwise(col("forecast"))
    forecast_df = DEFAULT_SMOOTHING.forecast(counts_df, months)
    return forecast_df.select(
        "counterparty_id", "horizon", "year_month", forecast.alias("forecast")
    )


def revenue_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    holdout_months: int = 6,
    kpi_dir: str | None = None,
) -> DataFrame:
    """Backtest a trend and seasonality model on the last ``holdout_months`` of each revenue series."""
    return backtest(_load_history(spark, data_dir, kpi_dir), holdout_months)


def _load_history(spark: SparkSession, data_dir: str, kpi_dir: str | None) -> DataFrame:
    daily_df = get_report_kpis(
        Book(spark, data_dir, kpi_dir), DAILY_GRAIN, series.DAILY_INPUTS
    )
    return series.monthly_history(checkpoint(daily_df))
