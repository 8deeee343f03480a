"""Dashboard forecasts built from the output of :func:`series.monthly_history`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from settlebook.forecasting import series
from settlebook.forecasting.smoothing import DEFAULT_SMOOTHING
from settlebook.functions.dates import month_label
from settlebook.functions.numbers import clip
from settlebook.sources.scratch import checkpoint


def forecast_monthly_kpis(
    history_df: DataFrame, months: int = 6, confidence: float = 0.95
) -> DataFrame:
    """Forecast monthly volume, revenue and failure rate, with prediction intervals."""
    forecast_df = DEFAULT_SMOOTHING.forecast(
        series.build_measure_series(history_df), months, confidence
    )
    return clip_failure_rates(forecast_df, "forecast", "lower_bound", "upper_bound")


def revenue_with_forecast(history_df: DataFrame, months: int = 6) -> DataFrame:
    """Union actual and forecast monthly revenue, flagging forecast rows with ``is_forecast``."""
    history_df = checkpoint(history_df)
    actuals_df = history_df.select(
        "series",
        month_label("month").alias("year_month"),
        col("revenue_usd").cast("double"),
        lit(False).alias("is_forecast"),
    )
    forecast_df = DEFAULT_SMOOTHING.forecast(
        series.build_measure_series(history_df, ["revenue_usd"]), months
    )
    return actuals_df.union(
        forecast_df.select("series", "year_month", "forecast", lit(True))
    )


def clip_failure_rates(forecast_df: DataFrame, *columns: str) -> DataFrame:
    """Clip failure rate forecasts in ``columns`` to the range [0, 1]."""
    is_failure_rate = col("measure") == "failure_rate"
    return forecast_df.withColumns(
        {
            name: when(is_failure_rate, clip(col(name), 0.0, 1.0)).otherwise(col(name))
            for name in columns
        }
    )
