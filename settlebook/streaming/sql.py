"""DuckDB reference SQL for the final output of the incremental jobs, used by the tests."""

from settlebook.kpi.sql import DAILY_KPI
from settlebook.quality.sql import csv_records
from settlebook.schemas import TRADES
from settlebook.sql_fragments import FAILED, FIRST_DELIVERIES, count_where, safe_divide
from settlebook.views.sql import percent

KPI_REFRESH_INCREMENTAL = DAILY_KPI

TRADE_INGEST_STREAM = f"SELECT * EXCLUDE (received_at) FROM {FIRST_DELIVERIES}"

TRADE_CORRECTIONS_UPSERT = f"""
SELECT newest.* EXCLUDE (received_at), oldest.ingest_seq AS first_ingest_seq, oldest.status AS first_status,
    {" OR ".join(f"newest.{name} IS DISTINCT FROM oldest.{name}" for name in TRADES.columns)} AS amended
FROM (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq DESC) = 1) newest
JOIN {FIRST_DELIVERIES} oldest ON oldest.transaction_id = newest.transaction_id"""

SETTLEMENT_MONITOR_STREAM = f"""
SELECT region, trade_date, trade_hour, count(*) AS total_trades, {FAILED} AS failed_trades,
    {count_where("sla_met IS NOT TRUE")} AS sla_breaches, {safe_divide(FAILED, "count(*)")} AS failure_rate,
    max(processing_time) AS max_processing_time
FROM {FIRST_DELIVERIES} WHERE trade_hour BETWEEN 0 AND 23 GROUP BY ALL"""

COUNTERPARTY_SCORECARD_STREAM = f"""
SELECT counterparty_id, risk_rating, count(*) AS total_trades, {FAILED} AS failed_trades,
    {percent(FAILED)} AS failure_rate_pct, sum(revenue) AS total_revenue, max(trade_date) AS last_trade_date,
    max(trade_date) FILTER (WHERE status = 'Failed') AS last_failed_date
FROM {FIRST_DELIVERIES} JOIN counterparties USING (counterparty_id) GROUP BY ALL"""

TRADE_CSV_STREAM_LOAD = f"""
SELECT file_name, count(line_id) AS source_records, count(line_id) - count(fault) AS accepted_rows,
    count(fault) AS quarantined_rows,
    min(trade_date) FILTER (WHERE fault IS NULL) AS first_trade_date,
    max(trade_date) FILTER (WHERE fault IS NULL) AS last_trade_date,
    sum(trade_value) FILTER (WHERE fault IS NULL) AS control_total,
    if(count(fault) = 0, 'OK', 'MISMATCH') AS status
FROM (SELECT DISTINCT file_name FROM trades_csv) LEFT JOIN {csv_records(TRADES)} USING (file_name)
GROUP BY file_name"""
