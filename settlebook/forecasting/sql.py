"""DuckDB reference SQL that defines the expected results of the forecasting queries in tests."""

from settlebook.sql_fragments import CLEAN, FAILED, KPI_TRADES, safe_divide


def _last_complete_month_sql(trades_sql: str) -> str:
    return f"""(
    SELECT date_trunc('month', latest) - to_months((len(
        [d FOR d IN generate_series(latest + 1, last_day(latest), INTERVAL 1 DAY) IF isodow(d) <= 5]) > 0)::INT)
    FROM (SELECT max(trade_date) AS latest FROM {trades_sql}))"""


def _holt_winters_sql(series_sql: str) -> str:
    """Build SQL for the final model state from rows of ``id``, values ``y``, season length ``m`` and ``last_month``."""
    return f"""(
WITH RECURSIVE started AS (
    SELECT *, list_avg(y[1:m]) AS m1, (list_avg(y[m + 1:2 * m]) - m1) / m AS b FROM ({series_sql}) WHERE len(y) >= 2),
smoothing AS (
    SELECT id, y, m, last_month, m AS t, m1 + b * (m - 1) / 2 AS l, b,
        [y[i + 1] - m1 - b * (i - (m - 1) / 2) FOR i IN range(m)] AS s, []::DOUBLE[] AS squares
    FROM started
    UNION ALL
    SELECT id, y, m, last_month, t + 1, l + (b + 0.3 * e), b + 0.05 * e,
        [s[i + 1] + if(i = t % m AND m > 1, 0.1 * e, 0) FOR i IN range(m)], list_append(squares, e * e)
    FROM (SELECT *, y[t + 1] - l - b - s[t % m + 1] AS e FROM smoothing WHERE t < len(y)))
SELECT * FROM smoothing WHERE t = len(y))"""


_SEASON_LENGTH = "if(count(*) >= 24, 12, 1) AS m"
_PROJECTION = "l + h * b + s[(t - 1 + h) % m + 1]"
_FORECAST_MONTH = "strftime(last_month + to_months(h::INT), '%Y-%m') AS year_month"


def _clip_failure_rate_sql(value: str) -> str:
    return f"if(id.measure = 'failure_rate', least(greatest({value}, 0), 1), {value})"


MONTHLY_SERIES = f"""
WITH clean AS {CLEAN},
whole AS (SELECT *, date_trunc('month', trade_date) AS start FROM clean WHERE start <= {_last_complete_month_sql("clean")}),
months AS (
    SELECT series, start, count(*) AS transactions, sum(revenue_usd) AS revenue_usd,
        {safe_divide(FAILED, "count(*)")} AS failure_rate
    FROM (SELECT unnest([region, '(all)']) AS series, * FROM whole) GROUP BY 1, 2),
grid AS (
    SELECT series, unnest(generate_series(min(start), (SELECT max(start) FROM whole), INTERVAL 1 MONTH)) AS start
    FROM months GROUP BY 1)
SELECT series, strftime(start, '%Y-%m') AS year_month, coalesce(transactions, 0) AS transactions,
    if(months.transactions IS NULL, 0, revenue_usd) AS revenue_usd,
    last_value(failure_rate IGNORE NULLS) OVER (PARTITION BY series ORDER BY start) AS failure_rate,
    months.transactions IS NULL AS is_filled
FROM grid LEFT JOIN months USING (series, start)"""

_MEASURE_SERIES = f"""
SELECT struct_pack(series, measure) AS id, list(value ORDER BY year_month) AS y, {_SEASON_LENGTH},
    (max(year_month) || '-01')::DATE AS last_month
FROM (
    SELECT series, year_month, unnest(['transactions', 'revenue_usd', 'failure_rate']) AS measure,
        unnest([transactions::DOUBLE, revenue_usd::DOUBLE, failure_rate]) AS value
    FROM ({MONTHLY_SERIES}))
GROUP BY series, measure"""

FORECAST_KPIS = f"""
SELECT id.series, id.measure, h::INT AS horizon, {_FORECAST_MONTH}, {_clip_failure_rate_sql("middle")} AS forecast,
    {_clip_failure_rate_sql("middle - reach")} AS lower_bound, {_clip_failure_rate_sql("middle + reach")} AS upper_bound
FROM (
    SELECT *, {_PROJECTION} AS middle,
        1.959964 * sqrt(list_avg(squares) * list_sum([1] || [(0.3 + 0.05 * j) ** 2 FOR j IN range(1, h)])) AS reach
    FROM (SELECT *, unnest(generate_series(1, 6)) AS h FROM {_holt_winters_sql(_MEASURE_SERIES)}))"""

ACTUALS_WITH_FORECAST = f"""
SELECT series, year_month, revenue_usd::DOUBLE AS revenue_usd, false AS is_forecast FROM ({MONTHLY_SERIES})
UNION ALL
SELECT series, year_month, forecast, true FROM ({FORECAST_KPIS}) WHERE measure = 'revenue_usd'"""

_BOTH_SEASON_LENGTHS = f"SELECT id, y, unnest([12, 1]) AS m, last_month FROM ({_MEASURE_SERIES}) WHERE len(y) >= 24"

FORECAST_SEASON_CHOICE = f"""
SELECT id.series, id.measure, arg_max_null(rmse, m) AS seasonal_rmse, arg_min_null(rmse, m) AS plain_rmse,
    if(plain_rmse - seasonal_rmse > 1e-9, 12, 1) AS chosen_season,
    {_clip_failure_rate_sql("if(chosen_season = 12, arg_max_null(ahead, m), arg_min_null(ahead, m))")} AS next_forecast
FROM (
    SELECT id, m, sqrt(list_avg(squares[13 - m:])) AS rmse, l + b + s[t % m + 1] AS ahead
    FROM {_holt_winters_sql(_BOTH_SEASON_LENGTHS)})
GROUP BY id"""

_COUNTERPARTY_SERIES = f"""
WITH kept AS {KPI_TRADES},
months AS (
    SELECT counterparty_id, date_trunc('month', trade_date) AS start, count(*) AS n
    FROM kept WHERE counterparty_id IS NOT NULL GROUP BY 1, 2),
grid AS (
    SELECT counterparty_id, unnest(generate_series(min(start), {_last_complete_month_sql("kept")}, INTERVAL 1 MONTH)) AS start
    FROM months GROUP BY 1)
SELECT counterparty_id AS id, list(coalesce(n, 0)::DOUBLE ORDER BY start) AS y, {_SEASON_LENGTH},
    max(start) AS last_month
FROM grid LEFT JOIN months USING (counterparty_id, start) GROUP BY 1"""

COUNTERPARTY_VOLUME_FORECAST = f"""
SELECT id AS counterparty_id, h::INT AS horizon, {_FORECAST_MONTH},
    if(abs({_PROJECTION}) < 1e-9, 0, {_PROJECTION}) AS forecast
FROM (SELECT *, unnest(generate_series(1, 3)) AS h FROM {_holt_winters_sql(_COUNTERPARTY_SERIES)})"""
