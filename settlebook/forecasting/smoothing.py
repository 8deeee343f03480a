"""Additive Holt-Winters smoothing in error-correction form for multiple time series.

See Winters (1960), Management Science 6(3), and for the prediction intervals Hyndman, Koehler, Snyder
and Grose (2002), International Journal of Forecasting 18(3).

Each series is one row with a ``values`` array and its ``last_month``. The recursion runs in the JVM as
an ``aggregate`` over that array, so series are fitted in parallel, each within a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from settlebook.functions.dates import month_label

# Differences smaller than this are floating-point noise.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class HoltWinters:
    """Holt-Winters model. Each gain is the fraction of the one-step error applied to that component."""

    level_gain: float = 0.3
    trend_gain: float = 0.05
    season_gain: float = 0.1
    season_length: int = 12

    def forecast(
        self, series_df: DataFrame, months: int, confidence: float = 0.95
    ) -> DataFrame:
        """Return one row per series and ``horizon``, with ``year_month``, ``forecast`` and its prediction interval.

        Series with at least two full seasons use a seasonal model, and shorter ones use a non-seasonal
        model. Series with fewer than two values are excluded.
        """
        eligible_df = series_df.where(size("values") >= 2)
        is_seasonal = size("values") >= 2 * self.season_length
        horizon = col("horizon")
        horizons_df = self._fit(eligible_df, is_seasonal, "fit").select(
            *series_df.drop("values").columns,
            "fit",
            is_seasonal.alias("seasonal"),
            explode(sequence(lit(1), lit(months))).alias("horizon"),
        )

        z_score = round(NormalDist().inv_cdf((1 + confidence) / 2), 6)
        variance_factors = when(
            col("seasonal"), lit(self._variance_growth(months, self.season_gain))
        ).otherwise(lit(self._variance_growth(months, 0.0)))
        half_width = z_score * sqrt(
            _mean_squared_error("fit") * variance_factors[horizon - 1]
        )
        point_forecast = _project("fit", horizon)
        return horizons_df.select(
            *series_df.drop("values", "last_month").columns,
            "horizon",
            month_label(col("last_month") + horizon).alias("year_month"),
            point_forecast.alias("forecast"),
            (point_forecast - half_width).alias("lower_bound"),
            (point_forecast + half_width).alias("upper_bound"),
        )

    def choose_season(self, series_df: DataFrame) -> DataFrame:
        """Select the better of a seasonal and a non-seasonal fit for each series with at least two seasons.

        Both models are scored by one-step RMSE over the same months, those after the first season.
        """
        fitted_df = series_df.where(size("values") >= 2 * self.season_length)
        for state_col, is_seasonal in (("seasonal", True), ("plain", False)):
            fitted_df = self._fit(
                fitted_df, lit(is_seasonal), state_col, scored_from=self.season_length
            )
            fitted_df = fitted_df.withColumn(
                f"{state_col}_rmse", sqrt(_mean_squared_error(state_col))
            )

        is_seasonal_better = col("plain_rmse") - col("seasonal_rmse") > TOLERANCE
        horizon = lit(1)
        return fitted_df.select(
            *series_df.drop("values", "last_month").columns,
            "seasonal_rmse",
            "plain_rmse",
            when(is_seasonal_better, self.season_length)
            .otherwise(1)
            .alias("chosen_season"),
            when(is_seasonal_better, _project("seasonal", horizon))
            .otherwise(_project("plain", horizon))
            .alias("next_forecast"),
        )

    def _fit(
        self,
        series_df: DataFrame,
        is_seasonal: Column,
        state_col: str,
        scored_from: int = 0,
    ) -> DataFrame:
        """Add the final model state as ``state_col``. Its ``season`` is a queue starting with next month's term."""
        period = col("_length")
        mean = col("_mean")
        trend = col("_trend")
        midpoint = (period - 1) / 2
        season_gain = when(is_seasonal, self.season_gain).otherwise(0.0)

        def season_mean(start: Column) -> Column:
            return (
                aggregate(
                    F.slice("values", start, period), lit(0.0), lambda acc, y: acc + y
                )
                / period
            )

        def update_state(state: Column, y: Column) -> Column:
            seasonal_term = state["season"][0]
            error = y - state["level"] - state["trend"] - seasonal_term
            is_scored = (state["month"] >= scored_from).cast("int")
            return _build_state(
                level=state["level"] + (state["trend"] + self.level_gain * error),
                trend=state["trend"] + self.trend_gain * error,
                season=concat(
                    F.slice(state["season"], 2, period),
                    array(seasonal_term + season_gain * error),
                ),
                month=state["month"] + 1,
                errors=state["errors"] + is_scored,
                squared_error=state["squared_error"] + is_scored * F.pow(error, 2),
            )

        initial_state = _build_state(
            level=mean + trend * midpoint,
            trend=trend,
            season=transform(
                F.slice("values", 1, period),
                lambda y, i: y - mean - trend * (i - midpoint),
            ),
            month=period,
            errors=lit(0),
            # A literal zero would make the field non-nullable, so a null error would be read as zero.
            squared_error=mean * 0.0,
        )
        return (
            series_df.withColumn(
                "_length", when(is_seasonal, self.season_length).otherwise(1)
            )
            .withColumn("_mean", season_mean(lit(1)))
            .withColumn("_trend", (season_mean(period + 1) - mean) / period)
            .withColumn(
                state_col,
                aggregate(
                    F.slice("values", period + 1, size("values")),
                    initial_state,
                    update_state,
                ),
            )
            .drop("_length", "_mean", "_trend")
        )

    def _variance_growth(self, months: int, season_gain: float) -> list[float]:
        """Return the forecast variance at each horizon as a multiple of the one-step variance."""
        variance_factors = [1.0]
        for step in range(1, months):
            error_weight = (
                self.level_gain
                + self.trend_gain * step
                + season_gain * (step % self.season_length == 0)
            )
            variance_factors.append(variance_factors[-1] + error_weight**2)
        return variance_factors


DEFAULT_SMOOTHING = HoltWinters()


def _build_state(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _project(state_col: str, horizon: Column) -> Column:
    state = col(state_col)
    return (
        state["level"]
        + horizon * state["trend"]
        + state["season"][(horizon - 1) % size(state["season"])]
    )


def _mean_squared_error(state_col: str) -> Column:
    return col(f"{state_col}.squared_error") / col(f"{state_col}.errors")
