"""DuckDB reference queries that give the expected results of the batch jobs in tests."""

from settlebook.kpi.sql import DAILY_KPI, MONTHLY_KPI, REGION_KPI, region_kpis_sql
from settlebook.quality.sql import csv_records, misfit
from settlebook.schemas import FOREIGN_KEYS, STAR, TRADES, Table
from settlebook.sql_fragments import (
    FIRST_DELIVERIES,
    KPI_TRADES,
    clean_trades_sql,
    count_where,
)


def _outcomes(table: Table) -> str:
    orphan_conditions = [
        f"{name} NOT IN (SELECT {dimension.key} FROM {dimension.name}_outcomes WHERE outcome = 'loaded_rows')"
        for name, dimension in FOREIGN_KEYS.items()
    ]
    is_orphan = " OR ".join(orphan_conditions) if table is TRADES else "false"
    return f"""{table.name}_outcomes AS (
SELECT *, coalesce(refusal,
    if(row_number() OVER (PARTITION BY {table.key}, refusal ORDER BY line_id) = 1, 'loaded_rows', 'duplicate'))
    AS outcome
FROM (SELECT *, coalesce(fault, CASE WHEN {is_orphan} THEN 'orphan' END) AS refusal FROM {csv_records(table)}))"""


_WITH_OUTCOMES = "WITH " + ", ".join(map(_outcomes, STAR))
_OUTCOME_COUNTS = ", ".join(
    count_where(f"outcome = '{outcome}'") + f" AS {outcome}"
    for outcome in (
        "loaded_rows",
        "bad_shape",
        "bad_value",
        "missing_value",
        "orphan",
        "duplicate",
    )
)

STAR_LOAD = _WITH_OUTCOMES + " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, count(*) AS source_records, {_OUTCOME_COUNTS},
    if(loaded_rows = source_records, 'OK', 'MISMATCH') AS status
FROM {table.name}_outcomes""" for table in STAR)

STAR_LOAD_QUARANTINE = _WITH_OUTCOMES + " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, file_name, line_no, outcome AS fault, line
FROM {table.name}_outcomes WHERE outcome <> 'loaded_rows'""" for table in STAR)

TRADE_CSV_SCAN = f"""
SELECT line_id, malformed, {", ".join(f"if(malformed, NULL, {name}) AS {name}" for name in TRADES.columns)}
FROM (
    SELECT *, NOT well_shaped OR {" OR ".join(misfit(f) for f in TRADES.fields if f.type != "string")} AS malformed
    FROM {csv_records(TRADES)})"""

STAR_CSV_EXPORT = f"""
SELECT {", ".join(f"nullif({f.name}, '') AS {f.name}" if f.type == "string" else f.name for f in TRADES.fields)}
FROM {FIRST_DELIVERIES}"""

BOOK_SNAPSHOT = f"""
SELECT strftime(trade_date, '%Y-%m') AS year_month, count(in_views) AS view_trades, count(in_kpis) AS kpi_trades
FROM (
    SELECT trade_date, 1 AS in_views FROM {FIRST_DELIVERIES}
    UNION ALL BY NAME SELECT trade_date, 1 AS in_kpis FROM {KPI_TRADES})
GROUP BY 1"""

KPI_REFRESH = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS row_count, sum(transaction_count)::BIGINT AS transaction_count,
    sum(total_trade_value_usd) AS total_trade_value_usd, sum(total_revenue_usd) AS total_revenue_usd,
    sum(total_operational_cost_usd) AS total_operational_cost_usd, sum(profit_usd) AS profit_usd
FROM ({table})"""
    for name, table in [
        ("daily_kpi", DAILY_KPI),
        ("monthly_kpi", MONTHLY_KPI),
        ("region_kpi", REGION_KPI),
    ]
)

KPI_DATABASE_PUBLISH = MONTHLY_KPI

DAILY_BRIEFING_RUN = f"""
SELECT grain, region, year_month, * EXCLUDE (grain, region, year_month)
FROM (
    SELECT 'region_total' AS grain, * FROM ({REGION_KPI})
    UNION ALL BY NAME
    (SELECT 'last_3_months' AS grain, * FROM ({MONTHLY_KPI}) ORDER BY year_month DESC LIMIT 3))"""

WAREHOUSE_BOOTSTRAP = _WITH_OUTCOMES + region_kpis_sql(
    clean_trades_sql("(SELECT * FROM trades_outcomes WHERE outcome = 'loaded_rows')")
)
