"""DuckDB reference SQL for the KPI queries, used to compute expected results in tests."""

from settlebook.schemas import NUMBERS
from settlebook.sql_fragments import (
    CLEAN,
    FAILED,
    IN_CALENDAR,
    KPI_RATES,
    KPI_TOTALS_AND_MEANS,
    KPI_TRADES,
    count_where,
    safe_divide,
)


def region_kpis_sql(clean_relation: str) -> str:
    return f"""
SELECT region, {KPI_TOTALS_AND_MEANS}, count(DISTINCT counterparty_id) AS active_counterparties, {KPI_RATES}
FROM {clean_relation} GROUP BY region"""


CLEAN_TRADES = f"""
SELECT transaction_id, trade_date, settlement_date, asset_class, counterparty_id, region, currency,
    trade_value, revenue, operational_cost, processing_time, status,
    coalesce(failure_reason, 'N/A') AS failure_reason, sla_met, employee_id, fiscal_quarter, fiscal_year, fx_rate,
    trade_value_usd, revenue_usd, operational_cost_usd,
    (revenue_usd - operational_cost_usd)::DECIMAL(20,2) AS profit_usd,
    (settlement_date - trade_date)::INT AS settlement_delay_days,
    (status = 'Failed')::INT AS is_failed, (sla_met IS TRUE)::INT AS is_sla_met, year_month
FROM {CLEAN} JOIN trade_calendar ON cal_date = trade_date"""

DAILY_KPI = f"SELECT trade_date, region, {KPI_TOTALS_AND_MEANS}, {KPI_RATES} FROM {CLEAN} GROUP BY trade_date, region"

MONTHLY_KPI = f"SELECT year_month, {KPI_TOTALS_AND_MEANS}, {KPI_RATES} FROM {CLEAN} GROUP BY year_month"

REGION_KPI = region_kpis_sql(CLEAN)

MISSING_VALUE_REPORT = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS kept_trades,
    (SELECT count(*) FROM trades WHERE {IN_CALENDAR}) - count(*) AS removed_repeats,
    count(*) - count({name}) AS missing_values, median({name}::DECIMAL(19,3)) AS fill_value
FROM {KPI_TRADES}""" for name in NUMBERS)

KPI_RECONCILIATION = f"""
WITH delivered AS (
    SELECT strftime(trade_date, '%Y-%m') AS year_month, count(*) AS delivered_rows,
        count(*) - count(cal_date) AS off_calendar_rows
    FROM trades LEFT JOIN trade_calendar ON cal_date = trade_date GROUP BY 1),
kept AS (
    SELECT strftime(trade_date, '%Y-%m') AS year_month, count(*) AS kept, count(*) - count(fx_rate) AS unrated
    FROM {KPI_TRADES} LEFT JOIN fx_rates USING (currency) GROUP BY 1),
counted AS (
    SELECT year_month, count(*) AS counted, {count_where("any_filled")} AS filled, sum(revenue_usd) AS earned,
        sum(revenue_usd) FILTER (WHERE revenue_filled) AS assumed
    FROM {CLEAN} GROUP BY 1)
SELECT year_month, delivered_rows, off_calendar_rows,
    delivered_rows - off_calendar_rows - coalesce(kept, 0) AS repeated_rows, coalesce(unrated, 0) AS no_rate_trades,
    coalesce(counted, 0) AS kpi_trades, coalesce(filled, 0) AS filled_trades,
    coalesce(earned, 0) AS revenue_usd, coalesce(assumed, 0) AS filled_revenue_usd
FROM delivered LEFT JOIN kept USING (year_month) LEFT JOIN counted USING (year_month)"""

LATE_TRADE_RESTATEMENT = f"""
WITH seen AS (
    SELECT *, received_at::DATE + (received_at::TIME > TIME '06:00:00')::INT AS run_date,
        run_date > trade_date + 1 AS late
    FROM {KPI_TRADES})
SELECT trade_date, region, {count_where("NOT late")} AS first_count, count(*) AS final_count,
    {safe_divide(count_where("NOT late AND status = 'Failed'"), "first_count")} AS first_failure_rate,
    {safe_divide(FAILED, "count(*)")} AS final_failure_rate,
    count(DISTINCT run_date) FILTER (WHERE late) AS restatements, max(run_date) AS complete_on
FROM seen GROUP BY trade_date, region HAVING bool_or(late)"""
