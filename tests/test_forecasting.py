from decimal import Decimal

import numpy as np
import pytest

from settlebook.forecasting import queries
from settlebook.forecasting.backtest import backtest
from settlebook.forecasting.smoothing import DEFAULT_SMOOTHING, HoltWinters
from tests.compare import assert_same_rows, collect_by_key

SEASONAL_PATTERN = [5, -3, 8, 0, -6, 9, -4, -12, 7, 2, -1, -5]
DECEMBER_2022 = 2022 * 12 + 11


def pattern(month):
    return 100.0 + 2 * month + SEASONAL_PATTERN[month % 12]


def create_series_df(spark, **values_by_series):
    rows = [
        (name, [float(value) for value in values], DECEMBER_2022)
        for name, values in values_by_series.items()
    ]
    return spark.createDataFrame(
        rows, "series string, values array<double>, last_month int"
    )


def create_history_df(spark, revenues):
    rows = [
        ("s", month, Decimal(f"{revenue:.2f}"))
        for month, revenue in enumerate(revenues, 2019 * 12)
    ]
    return spark.createDataFrame(
        rows, "series string, month int, revenue_usd decimal(38,2)"
    )


def test_forecast_is_exact_for_noise_free_trend_and_seasonality(spark):
    rows = (
        DEFAULT_SMOOTHING.forecast(
            create_series_df(spark, s=map(pattern, range(31))), 14
        )
        .orderBy("horizon")
        .collect()
    )
    assert [row.forecast for row in rows] == pytest.approx(
        [pattern(month) for month in range(31, 45)]
    )
    assert [row.upper_bound - row.lower_bound for row in rows] == pytest.approx(
        [0] * 14, abs=1e-9
    )
    assert (rows[0].year_month, rows[-1].year_month) == ("2023-01", "2024-02")


def test_short_series_forecast_matches_manual_calculation(spark):
    series_df = create_series_df(spark, short=[10, 20, 40], single=[10])
    rows = collect_by_key(DEFAULT_SMOOTHING.forecast(series_df, 2), "series", "horizon")
    assert rows.keys() == {("short", 1), ("short", 2)}
    assert [rows["short", horizon].forecast for horizon in (1, 2)] == pytest.approx(
        [43.5, 54.0]
    )
    mean_squared_error = (0**2 + 10**2) / 2
    assert rows["short", 2].upper_bound == pytest.approx(
        54 + 1.959964 * (mean_squared_error * (1 + 0.35**2)) ** 0.5
    )


def test_all_null_series_has_null_error_metrics(spark):
    series_df = spark.createDataFrame(
        [([None] * 24, DECEMBER_2022)], "values array<double>, last_month int"
    )
    assert tuple(DEFAULT_SMOOTHING.choose_season(series_df).first()) == (
        None,
        None,
        1,
        None,
    )


def test_supports_custom_season_length(spark):
    forecast_df = (
        HoltWinters(season_length=3)
        .forecast(create_series_df(spark, s=[1, 5, 3] * 2), 3)
        .orderBy("horizon")
    )
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx([1, 5, 3])


def test_selects_seasonal_model_only_when_it_reduces_error(spark):
    series_df = create_series_df(
        spark, seasonal=map(pattern, range(30)), straight=range(30), too_short=range(23)
    )
    season_lengths = dict(
        DEFAULT_SMOOTHING.choose_season(series_df)
        .select("series", "chosen_season")
        .collect()
    )
    assert season_lengths == {"seasonal": 12, "straight": 1}


def test_backtest_fits_least_squares_on_training_months_only(spark):
    revenues = np.round(
        [pattern(month) for month in range(41)]
        + np.random.default_rng(1).normal(0, 5, 41),
        2,
    )
    design_matrix = np.column_stack([np.arange(41), np.eye(12)[np.arange(41) % 12]])
    coefficients = np.linalg.lstsq(design_matrix[:35], revenues[:35])[0]

    rows = (
        backtest(create_history_df(spark, [*revenues[:35], *[1e9] * 6]))
        .orderBy("year_month")
        .collect()
    )
    assert [row.forecast_usd for row in rows] == pytest.approx(
        design_matrix[35:] @ coefficients
    )
    assert {(float(row.naive_usd), float(row.actual_usd)) for row in rows} == {
        (revenues[34], 1e9)
    }


def test_backtest_requires_thirty_months(spark):
    assert [
        backtest(create_history_df(spark, range(months))).count() for months in (29, 30)
    ] == [0, 6]


def test_fitted_model_beats_naive_forecast_on_held_out_months(spark, large_book):
    rows = queries.revenue_forecast_backtest(spark, large_book).collect()
    for series in ("(all)", "APAC", "EMEA", "NA"):
        series_rows = [row for row in rows if row.series == series]
        model_error = sum(
            abs(row.forecast_usd - float(row.actual_usd)) for row in series_rows
        )
        assert len(series_rows) == 6 and model_error < sum(
            abs(row.naive_usd - row.actual_usd) for row in series_rows
        )


def test_forecast_table_is_overwritten(spark, small_book, worked_book, tmp_path):
    queries.actuals_with_forecast(spark, worked_book, str(tmp_path))
    rows = queries.actuals_with_forecast(spark, small_book, str(tmp_path)).collect()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/revenue_forecast.parquet").collect(), rows
    )
    assert max(row.year_month for row in rows) == "2023-06"
