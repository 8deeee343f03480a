"""DuckDB reference SQL that the tests use to compute expected results for the assistant's queries."""

from settlebook.kpi.sql import DAILY_KPI, MONTHLY_KPI, REGION_KPI
from settlebook.kpi.tables import STORED_KPIS
from settlebook.sql_fragments import (
    CLEAN,
    FIRST_DELIVERIES,
    KPI_TRADES,
    count_where,
    safe_divide,
)
from settlebook.views.sql import VW_TOP_COUNTERPARTIES


def _trim_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def _csv_field_sql(expr: str) -> str:
    return rf"""if(regexp_matches({expr}, '[,"\r\n]'), '"' || replace({expr}, '"', '""') || '"', {expr})"""


ASSISTANT_SQL_GUARD = rf"""
WITH unfenced AS (SELECT reply_id, trim({_trim_sql("reply")}, '`') AS body FROM assistant_replies),
untagged AS (SELECT reply_id, if(body ILIKE 'sql%', {_trim_sql("body[4:]")}, body) AS body FROM unfenced),
tidied AS (SELECT reply_id, {_trim_sql("rtrim(body, ';')")} AS sql_text FROM untagged),
lowered AS (SELECT *, regexp_replace(lower(sql_text), ';$', '') AS body FROM tidied)
SELECT reply_id, sql_text, CASE
    WHEN body IS NULL OR body NOT LIKE 'select%' THEN 'not_select'
    WHEN contains(body, ';') THEN 'stacked'
    WHEN regexp_matches(body, 'insert|update|delete|drop|alter|truncate|grant|revoke|create|--|/\*|copy |call ')
        THEN 'banned'
    ELSE 'ok' END AS verdict
FROM lowered"""

ADHOC_SQL_ANSWER = f"""
SELECT 0 AS line_no, 'name,asset_class,failed_trades' AS csv_line
UNION ALL
SELECT row_number() OVER (ORDER BY count(*) DESC, name, asset_class)::INT AS line_no,
    concat_ws(',', {_csv_field_sql("name")}, {_csv_field_sql("asset_class")}, count(*))
FROM {FIRST_DELIVERIES} JOIN counterparties USING (counterparty_id)
WHERE status = 'Failed' GROUP BY name, asset_class QUALIFY line_no <= 30"""

_WITH_TWO_WEEKS = f"""
WITH dated AS (SELECT *, max(trade_date) OVER () AS as_of FROM {KPI_TRADES}),
two_weeks AS (
    SELECT *, as_of - trade_date < 7 AS this_week,
        count(*) FILTER (WHERE as_of - trade_date < 7) OVER () AS all_current,
        count(*) FILTER (WHERE as_of - trade_date >= 7) OVER () AS all_previous
    FROM dated WHERE as_of - trade_date < 14)"""

FAILURE_CHANGE_DRIVERS = f"""{_WITH_TWO_WEEKS}
SELECT region, failure_reason, as_of,
    {count_where("this_week")} AS failed_current, {count_where("NOT this_week")} AS failed_previous,
    {safe_divide("failed_current", "all_current")} - {safe_divide("failed_previous", "all_previous")} AS contribution
FROM two_weeks WHERE status = 'Failed' GROUP BY region, failure_reason, as_of, all_current, all_previous"""

SLA_CHANGE_DRIVERS = f"""{_WITH_TWO_WEEKS},
segments AS (
    SELECT region, asset_class, as_of,
        {count_where("this_week")} AS trades_current, {count_where("NOT this_week")} AS trades_previous,
        {safe_divide("trades_current", "all_current")} AS w1, {safe_divide("trades_previous", "all_previous")} AS w0,
        avg((sla_met IS TRUE)::INT) FILTER (WHERE this_week) AS r1,
        avg((sla_met IS TRUE)::INT) FILTER (WHERE NOT this_week) AS r0
    FROM two_weeks GROUP BY region, asset_class, as_of, all_current, all_previous)
SELECT region, asset_class, as_of, trades_current, trades_previous, (w1 - w0) * coalesce(r0, r1) AS mix_effect,
    CASE WHEN w0 IS NOT NULL THEN w1 * coalesce(r1 - r0, 0) END AS rate_effect
FROM segments"""

REGION_REVENUE_TREND = f"""
WITH clean AS {CLEAN}
SELECT year_month, region, count(*) AS transaction_count, sum(revenue_usd) AS revenue_usd
FROM clean
WHERE region = 'APAC' AND trade_date >= (SELECT date_trunc('month', max(trade_date)) - INTERVAL 5 MONTH FROM clean)
GROUP BY 1, 2"""

MOST_FAILING_COUNTERPARTIES = f"""
SELECT counterparty_id, name, risk_rating, total_trades, failed_trades, failure_rate_pct
FROM ({VW_TOP_COUNTERPARTIES}) WHERE failed_trades > 0 QUALIFY failed_trades = max(failed_trades) OVER ()"""

DAY_OVER_DAY = f"WITH daily AS ({DAILY_KPI})" + " UNION ALL ".join(f"""
SELECT *, latest_value - previous_value AS difference FROM (
    SELECT region, '{kpi}' AS kpi, trade_date AS latest_date, lead(trade_date) OVER newest_first AS previous_date,
        {kpi}::DECIMAL(38,2) AS latest_value, (lead({kpi}) OVER newest_first)::DECIMAL(38,2) AS previous_value
    FROM daily WINDOW newest_first AS (PARTITION BY region ORDER BY trade_date DESC)
    QUALIFY row_number() OVER newest_first = 1)""" for kpi in STORED_KPIS)

REGION_RANKINGS = f"""
SELECT *, rank() OVER (ORDER BY profit_margin DESC NULLS LAST) AS margin_rank,
    rank() OVER (ORDER BY failure_rate_pct DESC) AS failure_rank
FROM (
    SELECT region, {safe_divide("100 * profit_usd", "100 * total_revenue_usd")} AS profit_margin, failure_rate_pct
    FROM ({REGION_KPI}))"""

TOP_COUNTERPARTIES_USD = f"""
SELECT region, row_number() OVER (PARTITION BY region ORDER BY revenue_usd DESC, counterparty_id)::INT AS place,
    counterparty_id, name, total_trades, revenue_usd
FROM (
    SELECT t.region, counterparty_id, name, count(*) AS total_trades, sum(revenue_usd) AS revenue_usd
    FROM {CLEAN} t JOIN counterparties USING (counterparty_id) GROUP BY ALL)
QUALIFY place <= 5"""

KPI_RISK_FLAGS = f"""
WITH monthly AS (SELECT *, (year_month || '-01')::DATE AS start FROM ({MONTHLY_KPI}))
SELECT later.year_month, later.profit_usd, later.failure_rate_pct, later.sla_adherence_pct,
    later.failure_rate_pct > earlier.failure_rate_pct AS failure_rising,
    later.sla_adherence_pct < earlier.sla_adherence_pct AS sla_falling,
    later.profit_usd < earlier.profit_usd AS profit_shrinking
FROM monthly later LEFT JOIN monthly earlier ON earlier.start = later.start - INTERVAL 1 MONTH
ORDER BY later.year_month DESC LIMIT 3"""
