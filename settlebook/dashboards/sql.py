"""DuckDB reference SQL that defines the expected results of the dashboard queries in tests."""

from settlebook.forecasting.sql import ACTUALS_WITH_FORECAST
from settlebook.kpi.sql import DAILY_KPI, MONTHLY_KPI, REGION_KPI
from settlebook.sql_fragments import (
    CLEAN,
    FAILED,
    FIRST_DELIVERIES,
    KPI_RATES,
    KPI_TOTALS_AND_MEANS,
    KPI_TRADES,
    count_where,
    safe_divide,
)
from settlebook.views.sql import (
    VW_EMPLOYEE_PRODUCTIVITY,
    VW_FAILED_TRADES_BY_REGION,
    VW_TOP_COUNTERPARTIES,
)


def _weighted_kpi_sql(kpi: str, divisor: str = "sum(transaction_count)") -> str:
    return safe_divide(f"sum(transaction_count * {kpi}::DECIMAL(12,2))", divisor)


def _period_comparison_sql(group_by: str) -> str:
    join_condition = " AND ".join(
        f"earlier.{name} = later.{name}" for name in group_by.split(", ")
    )

    def revenue_sql(period: str) -> str:
        return f"(SELECT sum(earlier.revenue_usd) FROM months earlier WHERE {join_condition} AND earlier.start {period})"

    return f"""(
WITH months AS (
    SELECT {group_by}, year_month, date_trunc('month', trade_date) AS start, sum(revenue_usd) AS revenue_usd
    FROM {CLEAN} GROUP BY ALL),
compared AS (
    SELECT *, {revenue_sql("= later.start - INTERVAL 1 MONTH")} AS previous_revenue_usd,
        {revenue_sql("= later.start - INTERVAL 1 YEAR")} AS prior_year_revenue_usd,
        {revenue_sql("BETWEEN date_trunc('year', later.start) AND later.start")} AS revenue_ytd_usd
    FROM months later)
SELECT *, {safe_divide("revenue_usd - previous_revenue_usd", "previous_revenue_usd")} AS mom_change,
    {safe_divide("revenue_usd - prior_year_revenue_usd", "prior_year_revenue_usd")} AS yoy_change
FROM compared)"""


_DAILY_RATES = f"(SELECT trade_date, region, count(*) AS transaction_count, {KPI_RATES} FROM {KPI_TRADES} GROUP BY ALL)"
_FAILED_TRADES = _weighted_kpi_sql("failure_rate_pct", "100")
_FAILED_FRACTION = _weighted_kpi_sql("failure_rate_pct", "100 * sum(transaction_count)")
_SLA_FRACTION = _weighted_kpi_sql("sla_adherence_pct", "100 * sum(transaction_count)")

KPI_MEASURES = f"""
SELECT fiscal_year, fiscal_quarter, region, sum(transaction_count)::BIGINT AS transaction_count,
    sum(total_trade_value_usd) AS total_trade_value_usd, sum(total_revenue_usd) AS total_revenue_usd,
    sum(total_operational_cost_usd) AS total_operational_cost_usd, sum(profit_usd) AS profit_usd,
    {safe_divide("sum(profit_usd)", "sum(total_revenue_usd)")} AS profit_margin,
    1 - {_FAILED_FRACTION} AS settlement_success, {_SLA_FRACTION} AS sla_adherence,
    {_weighted_kpi_sql("avg_processing_time")} AS avg_processing_time,
    {_weighted_kpi_sql("coalesce(avg_settlement_delay_days, 0)")} AS avg_settlement_delay_days,
    {_FAILED_TRADES} AS implied_failed_trades
FROM ({DAILY_KPI}) JOIN trade_calendar ON cal_date = trade_date GROUP BY 1, 2, 3"""

EXECUTIVE_SCORECARD = f"""
SELECT coalesce(sum(transaction_count), 0)::BIGINT AS total_transactions, sum(total_revenue_usd) AS total_revenue_usd,
    sum(profit_usd) AS profit_usd, {_FAILED_TRADES} AS failed_trades,
    {_FAILED_FRACTION} AS failure_rate, 1 - {_FAILED_FRACTION} AS settlement_success,
    {_SLA_FRACTION} AS sla_adherence, {_weighted_kpi_sql("avg_processing_time")} AS avg_processing_time
FROM ({DAILY_KPI})"""

SLICED_SCORECARD = f"""
SELECT region, day_of_week, sum(transaction_count)::BIGINT AS total_transactions,
    sum(total_revenue_usd) AS total_revenue_usd, 1 - {_FAILED_FRACTION} AS settlement_success
FROM ({DAILY_KPI}) JOIN trade_calendar ON cal_date = trade_date
WHERE trade_date BETWEEN '2021-07-01' AND '2022-06-30' AND region IN ('APAC', 'NA') AND NOT is_holiday
GROUP BY 1, 2"""

RISK_RATING_TREND = f"""
SELECT year_month, {KPI_TOTALS_AND_MEANS}, {KPI_RATES}
FROM {CLEAN} JOIN counterparties USING (counterparty_id) WHERE risk_rating = 'High' GROUP BY year_month"""

REVENUE_MOM = f"""
SELECT region, year_month, revenue_usd, previous_revenue_usd, mom_change FROM {_period_comparison_sql("region")}"""

REVENUE_YTD = f"""
SELECT *, sum(revenue_usd) OVER (PARTITION BY region, year(trade_date) ORDER BY trade_date) AS revenue_ytd_usd
FROM (SELECT region, trade_date, sum(revenue_usd) AS revenue_usd FROM {CLEAN} GROUP BY ALL)"""

REVENUE_PRIOR_YEAR = f"""
SELECT region, asset_class, year_month, revenue_usd, prior_year_revenue_usd, yoy_change
FROM {_period_comparison_sql("region, asset_class")}"""

COUNTERPARTY_REVENUE_GROWTH = f"""
SELECT counterparty_id, year_month, revenue_usd, revenue_ytd_usd, prior_year_revenue_usd, mom_change
FROM {_period_comparison_sql("counterparty_id")} WHERE counterparty_id IS NOT NULL"""

REVENUE_DRILLDOWN = f"""
SELECT CASE WHEN trade_date IS NOT NULL THEN 'day' WHEN trade_month IS NOT NULL THEN 'month'
        WHEN trade_quarter IS NOT NULL THEN 'quarter' WHEN trade_year IS NOT NULL THEN 'year' ELSE 'total' END AS level,
    trade_year, trade_quarter, trade_month, trade_date,
    sum(revenue_usd) AS revenue_usd, sum(revenue_usd - operational_cost_usd) AS profit_usd
FROM (
    SELECT *, year(trade_date)::INT AS trade_year, quarter(trade_date)::INT AS trade_quarter,
        month(trade_date)::INT AS trade_month
    FROM {CLEAN})
GROUP BY ROLLUP (trade_year, trade_quarter, trade_month, trade_date)"""

REGION_MIX = f"""
SELECT *, {safe_divide("transaction_count", "sum(transaction_count) OVER ()")} AS transaction_share,
    {safe_divide("revenue_usd", "sum(revenue_usd) OVER ()")} AS revenue_share,
    {safe_divide("profit_usd", "sum(profit_usd) OVER ()")} AS profit_share
FROM (
    SELECT region, count(*) AS transaction_count, sum(revenue_usd) AS revenue_usd,
        sum(revenue_usd - operational_cost_usd) AS profit_usd
    FROM {CLEAN} GROUP BY region)"""

REVENUE_BY_ASSET_CLASS = f"""
SELECT asset_class, count(*) AS transaction_count, sum(revenue_usd) AS revenue_usd FROM {CLEAN} GROUP BY 1"""

COST_TREND = f"""
SELECT trade_date, count(*) AS transaction_count, sum(operational_cost_usd) AS operational_cost_usd
FROM {CLEAN} GROUP BY 1"""

SETTLEMENT_TREND = f"""
SELECT date_trunc('week', trade_date)::DATE AS week_start, sum(transaction_count)::BIGINT AS transaction_count,
    1 - {_FAILED_FRACTION} AS settlement_success
FROM {_DAILY_RATES} GROUP BY 1"""

REGIONAL_TREND = f"""
SELECT region, strftime(trade_date, '%Y-%m') AS year_month, sum(transaction_count)::BIGINT AS transaction_count,
    {_FAILED_FRACTION} AS failure_rate
FROM {_DAILY_RATES} GROUP BY 1, 2"""

REGIONAL_SCORECARD = f"""
SELECT region, count(*) AS total_trades, sum(revenue_usd) AS revenue_usd,
    sum(operational_cost_usd) AS operational_cost_usd, sum(revenue_usd - operational_cost_usd) AS profit_usd,
    {FAILED} AS failed_trades, {KPI_RATES}
FROM {CLEAN} GROUP BY region"""

COUNTERPARTY_CONTRIBUTION = f"""
SELECT counterparty_id, name, risk_rating, total_revenue,
    {safe_divide("total_revenue", "sum(total_revenue) OVER ()")} AS contribution
FROM ({VW_TOP_COUNTERPARTIES}) QUALIFY risk_rating IN ('High', 'Medium')"""

COUNTERPARTY_RISK_MATRIX = f"""
SELECT *, high_revenue AND high_failure AS flagged
FROM (
    SELECT counterparty_id, name, type, risk_rating, total_trades, total_revenue, failure_rate_pct,
        (total_revenue > median(total_revenue::DECIMAL(38,3)) OVER ()) IS TRUE AS high_revenue,
        failure_rate_pct > median(failure_rate_pct::DECIMAL(6,3)) OVER () AS high_failure
    FROM ({VW_TOP_COUNTERPARTIES}))"""

TOP_COUNTERPARTIES = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, counterparty_id)::INT AS place,
    counterparty_id, name, region, risk_rating, total_trades, total_revenue
FROM ({VW_TOP_COUNTERPARTIES}) QUALIFY place <= 15"""

EMPLOYEE_SLA = f"""
SELECT region, department, count(*) AS employee_count,
    {safe_divide("sum(sla_adherence_pct)", "count(*)")} AS employee_sla_pct
FROM ({VW_EMPLOYEE_PRODUCTIVITY}) GROUP BY ALL"""

DEPARTMENT_DRILLDOWN = f"""
WITH handled AS (SELECT department, employee_id, name FROM {FIRST_DELIVERIES} JOIN employees USING (employee_id))
SELECT 'employee' AS level, department, employee_id, name, count(*) AS trades_handled FROM handled GROUP BY 2, 3, 4
UNION ALL SELECT 'department', department, NULL, NULL, count(*) FROM handled GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*) FROM handled"""

FAILURE_REASON_SHARE = f"""
SELECT failure_reason, count(*) AS failed_trades, {safe_divide("count(*)", "sum(count(*)) OVER ()")} AS failure_share
FROM {FIRST_DELIVERIES} WHERE status = 'Failed' GROUP BY 1"""

_PUBLISHED = [
    ("daily_kpi", DAILY_KPI, "transaction_count", "total_revenue_usd", None),
    ("monthly_kpi", MONTHLY_KPI, "transaction_count", "total_revenue_usd", None),
    ("region_kpi", REGION_KPI, "transaction_count", "total_revenue_usd", None),
    (
        "vw_top_counterparties",
        VW_TOP_COUNTERPARTIES,
        "total_trades",
        "total_revenue",
        None,
    ),
    (
        "vw_failed_trades_by_region",
        VW_FAILED_TRADES_BY_REGION,
        "failed_trade_count",
        None,
        None,
    ),
    (
        "vw_employee_productivity",
        VW_EMPLOYEE_PRODUCTIVITY,
        "trades_handled",
        None,
        None,
    ),
    ("revenue_forecast", ACTUALS_WITH_FORECAST, None, None, None),
    (
        "calendar",
        "FROM trade_calendar",
        None,
        None,
        f"cal_date IN (SELECT trade_date FROM {KPI_TRADES})",
    ),
    *(
        (
            table,
            f"FROM {table}",
            None,
            None,
            f"{key} IN (SELECT {key} FROM {FIRST_DELIVERIES})",
        )
        for table, key in [
            ("counterparties", "counterparty_id"),
            ("employees", "employee_id"),
        ]
    ),
]

DASHBOARD_MODEL_PUBLISH = " UNION ALL ".join(
    f"""
SELECT '{table_name}' AS table_name, count(*) AS row_count,
    {f"coalesce(sum({trade_count_col}), 0)" if trade_count_col else "NULL"}::BIGINT AS trades_covered,
    {f"sum({revenue_col})" if revenue_col else "NULL"}::DECIMAL(38,2) AS revenue_total,
    ({count_where(related_condition) if related_condition else "NULL"})::BIGINT AS related_rows
FROM ({query})"""
    for table_name, query, trade_count_col, revenue_col, related_condition in _PUBLISHED
)

_IS_SELECTED = "trade_date BETWEEN '2020-02-15' AND '2022-11-15' AND region IN ('APAC', 'EMEA', 'NA')"

DASHBOARD_PAGES_REFRESH = f"""
SELECT grain, period_start, region, NULL::VARCHAR AS asset_class, sum(transaction_count)::BIGINT AS transaction_count,
    sum(total_revenue_usd) AS revenue_usd, sum(total_operational_cost_usd) AS operational_cost_usd,
    sum(profit_usd) AS profit_usd, {_FAILED_FRACTION} AS failure_rate, {_SLA_FRACTION} AS sla_adherence,
    {_weighted_kpi_sql("avg_processing_time")} AS avg_processing_time, 1 - {_FAILED_FRACTION} AS settlement_success,
    {_FAILED_TRADES} AS failed_trades
FROM (
    SELECT *, date_trunc(nullif(grain, 'total'), trade_date)::DATE AS period_start
    FROM (SELECT *, unnest(['total', 'year', 'quarter', 'month', 'day']) AS grain FROM ({DAILY_KPI}))
    WHERE {_IS_SELECTED})
GROUP BY grain, period_start, ROLLUP (region)
UNION ALL
SELECT 'total', NULL, NULL, asset_class, count(*), sum(revenue_usd), sum(operational_cost_usd),
    sum(revenue_usd - operational_cost_usd), NULL, NULL, NULL, NULL, NULL
FROM {CLEAN} WHERE {_IS_SELECTED} GROUP BY asset_class"""
