"""Holdout backtest of a revenue model with linear trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, last, when

from settlebook.functions.dates import month_label

SEASON_LENGTH = 12


def backtest(history_df: DataFrame, holdout_months: int = 6) -> DataFrame:
    """Return actuals, model forecasts and a naive baseline for the last ``holdout_months`` of each series.

    The model is a least-squares linear trend with an intercept for each calendar month. The slope is
    estimated from the same calendar month across years, so series with fewer than two full years of
    training data are excluded. The naive baseline repeats the last training month.
    """
    series_window = Window.partitionBy("series")
    calendar_month_window = Window.partitionBy("series", col("month") % SEASON_LENGTH)
    is_training = col("month") <= col("last_training_month")
    revenue = col("revenue_usd").cast("double")

    split_df = history_df.withColumns(
        {
            "last_training_month": F.max("month").over(series_window) - holdout_months,
            "months": count("*").over(series_window),
        }
    ).where(col("months") >= 2 * SEASON_LENGTH + holdout_months)
    centred_df = split_df.withColumns(
        {
            "usual_revenue": avg(when(is_training, col("revenue_usd")))
            .over(calendar_month_window)
            .cast("double"),
            "offset": col("month")
            - avg(when(is_training, col("month"))).over(calendar_month_window),
        }
    )

    ordered_window = series_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = when(is_training, col("offset"))
    slope = F.sum(offset * (revenue - col("usual_revenue"))).over(
        ordered_window
    ) / F.sum(offset * offset).over(ordered_window)
    fitted_df = centred_df.withColumns(
        {
            "naive_usd": last(
                when(is_training, col("revenue_usd")), ignorenulls=True
            ).over(ordered_window),
            "forecast_usd": col("usual_revenue") + slope * col("offset"),
        }
    )
    return fitted_df.where(~is_training).select(
        "series",
        month_label("month").alias("year_month"),
        col("revenue_usd").alias("actual_usd"),
        "naive_usd",
        "forecast_usd",
    )
