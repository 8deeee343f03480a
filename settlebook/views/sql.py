"""DuckDB reference SQL for the views and trade-level queries, used by the tests."""

from settlebook.schemas import TRADES
from settlebook.sql_fragments import (
    FAILED,
    FIRST_DELIVERIES,
    SLA_MET,
    count_where,
    divide_half_up,
    usd,
)


def mean_amount(column: str) -> str:
    return divide_half_up(f"sum({column})", f"count({column})", 2) + "::DECIMAL(18,2)"


def percent(numerator: str, denominator: str = "count(*)") -> str:
    return divide_half_up(f"100 * {numerator}", denominator, 2) + "::DECIMAL(5,2)"


def _revenue_trends(trades_sql: str) -> str:
    return f"""
SELECT trade_date, fiscal_quarter, fiscal_year, region, asset_class, count(*) AS transaction_count,
    sum(revenue) AS total_revenue, sum(operational_cost) AS total_operational_cost,
    sum(revenue::DECIMAL(20,2) - operational_cost) AS net_profit
FROM {trades_sql} JOIN trade_calendar ON cal_date = trade_date GROUP BY ALL"""


_MEAN_PROCESSING_TIME = (
    divide_half_up("sum(processing_time)", "count(processing_time)", 1)
    + "::DECIMAL(6,1) AS avg_processing_time"
)
_SETTLED_COUNT = count_where("status = 'Settled'")

VW_DAILY_TRANSACTION_VOLUME = f"""
SELECT trade_date, fiscal_quarter, fiscal_year, is_holiday, region, count(*) AS transaction_count,
    sum(trade_value) AS total_trade_value, {mean_amount("trade_value")} AS avg_trade_value
FROM {FIRST_DELIVERIES} JOIN trade_calendar ON cal_date = trade_date GROUP BY ALL"""

VW_SETTLEMENT_SUCCESS_RATE = f"""
SELECT trade_date, region, count(*) AS total_trades, {_SETTLED_COUNT} AS settled_trades, {FAILED} AS failed_trades,
    {percent(_SETTLED_COUNT)} AS settlement_success_pct
FROM {FIRST_DELIVERIES} GROUP BY ALL"""

VW_FAILED_TRADES_BY_REGION = f"""
SELECT region, failure_reason, count(*) AS failed_trade_count,
    {mean_amount("trade_value")} AS avg_failed_trade_value, {_MEAN_PROCESSING_TIME},
    {percent("count(*)", "sum(count(*)) OVER (PARTITION BY region)")} AS pct_of_region_failures
FROM {FIRST_DELIVERIES} WHERE status = 'Failed' GROUP BY region, failure_reason"""

VW_REVENUE_TRENDS = _revenue_trends(FIRST_DELIVERIES)

REVENUE_TRENDS_USD = _revenue_trends(f"""(
SELECT * REPLACE ({usd("revenue")} AS revenue, {usd("operational_cost")} AS operational_cost)
FROM {FIRST_DELIVERIES} JOIN fx_rates USING (currency))""")

VW_TOP_COUNTERPARTIES = f"""
SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM (
    SELECT counterparty_id, name, c.region, type, risk_rating, count(*) AS total_trades,
        sum(revenue) AS total_revenue, {_MEAN_PROCESSING_TIME}, {FAILED} AS failed_trades,
        {percent(FAILED)} AS failure_rate_pct
    FROM {FIRST_DELIVERIES} JOIN counterparties c USING (counterparty_id) GROUP BY ALL)"""

VW_SLA_ADHERENCE = f"""
SELECT trade_date, region, asset_class, count(*) AS total_trades, {SLA_MET} AS sla_met_count,
    {percent(SLA_MET)} AS sla_adherence_pct, {_MEAN_PROCESSING_TIME}
FROM {FIRST_DELIVERIES} GROUP BY ALL"""

VW_OPERATIONAL_COST_ANALYSIS = f"""
SELECT region, asset_class, status, count(*) AS trade_count, sum(operational_cost) AS total_operational_cost,
    {mean_amount("operational_cost")} AS avg_operational_cost,
    {divide_half_up("100 * sum(operational_cost)", "sum(trade_value)", 4)} AS cost_pct_of_trade_value
FROM {FIRST_DELIVERIES} GROUP BY ALL"""

VW_EMPLOYEE_PRODUCTIVITY = f"""
SELECT employee_id, name, e.region, department, count(*) AS trades_handled, {_MEAN_PROCESSING_TIME},
    {FAILED} AS failed_trades, {percent(SLA_MET)} AS sla_adherence_pct
FROM {FIRST_DELIVERIES} JOIN employees e USING (employee_id) GROUP BY ALL"""

VIEWS_PUBLISH = " UNION ALL ".join(
    f"""
SELECT '{name}' AS view_name, count(*) AS row_count, coalesce(sum({count_column}), 0)::BIGINT AS trades_covered
FROM ({view_sql})"""
    for name, view_sql, count_column in [
        (
            "vw_daily_transaction_volume",
            VW_DAILY_TRANSACTION_VOLUME,
            "transaction_count",
        ),
        ("vw_settlement_success_rate", VW_SETTLEMENT_SUCCESS_RATE, "total_trades"),
        (
            "vw_failed_trades_by_region",
            VW_FAILED_TRADES_BY_REGION,
            "failed_trade_count",
        ),
        ("vw_revenue_trends", VW_REVENUE_TRENDS, "transaction_count"),
        ("vw_top_counterparties", VW_TOP_COUNTERPARTIES, "total_trades"),
        ("vw_sla_adherence", VW_SLA_ADHERENCE, "total_trades"),
        ("vw_operational_cost_analysis", VW_OPERATIONAL_COST_ANALYSIS, "trade_count"),
        ("vw_employee_productivity", VW_EMPLOYEE_PRODUCTIVITY, "trades_handled"),
    ]
)

FAILED_TRADES = f"SELECT {', '.join(TRADES.columns)} FROM {FIRST_DELIVERIES} WHERE status = 'Failed'"

TRADE_STAR_ENRICHMENT = f"""
SELECT transaction_id, trade_date, t.region, currency, trade_value, status, fiscal_quarter, fiscal_year, is_holiday,
    counterparty_id, c.name AS counterparty_name, c.region AS counterparty_region, type AS counterparty_type,
    risk_rating, employee_id, e.name AS employee_name, e.region AS employee_region, department
FROM {FIRST_DELIVERIES} t
JOIN trade_calendar ON cal_date = trade_date
JOIN counterparties c USING (counterparty_id)
JOIN employees e USING (employee_id)"""
