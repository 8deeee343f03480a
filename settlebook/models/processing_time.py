"""Linear regression of processing time on trade size and failure, per asset class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from settlebook.functions.outcomes import is_failed


def fit_processing_time(
    trades: DataFrame, by: str = "asset_class", min_trades: int = 30
) -> DataFrame:
    """Fit ``minutes = base + slope * ln(1 + value) + failure_minutes * failed`` per group by least squares.

    Failed and non-failed trades share a slope but have separate intercepts, so the closed-form solution
    needs only their means and centred moments. All groups are fitted in one aggregation. Estimates are
    null when there is no unique solution: either subset is empty, or trade size is constant within both.
    """
    valid_trades = trades.where(
        "processing_time IS NOT NULL AND trade_value >= 0"
    ).select(
        by,
        is_failed().alias("failed"),
        log1p("trade_value").alias("x"),
        col("processing_time").cast("double").alias("y"),
    )
    outcome_stats = valid_trades.groupBy(by, "failed").agg(
        count("*").alias("trades"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        regr_sxx("y", "x").alias("sxx"),
        regr_sxy("y", "x").alias("sxy"),
        regr_syy("y", "x").alias("syy"),
        (F.min("x") < F.max("x")).alias("size_varies"),
    )

    has_unique_solution = (count("*") == 2) & bool_or("size_varies")
    slope = when(has_unique_solution, try_divide(F.sum("sxy"), F.sum("sxx")))

    def intercept(condition: Column) -> Column:
        return F.max(when(condition, col("mean_y"))) - slope * F.max(
            when(condition, col("mean_x"))
        )

    # Floating-point error can make the residual sum of squares slightly negative for a perfect fit.
    squared_residuals = F.abs(F.sum("syy") - slope * F.sum("sxy"))
    estimates = outcome_stats.groupBy(by).agg(
        F.sum("trades").alias("training_trades"),
        intercept(~col("failed")).alias("base_minutes"),
        slope.alias("size_slope"),
        (intercept(col("failed")) - intercept(~col("failed"))).alias("failure_minutes"),
        sqrt(squared_residuals / F.sum("trades")).alias("rmse"),
    )
    return estimates.where(col("training_trades") >= min_trades)
