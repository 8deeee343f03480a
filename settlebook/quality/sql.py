"""DuckDB reference SQL that tests use to compute expected results for the data quality queries."""

from settlebook.schemas import FOREIGN_KEYS, STAR, TRADES, Field, Table
from settlebook.sql_fragments import (
    FAILED,
    FIRST_DELIVERIES,
    KPI_TRADES,
    SLA_MET,
    count_where,
    safe_divide,
)

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'


def _typed(field: Field, text: str) -> str:
    if field.type == "string":
        return text
    if field.type == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if field.type == "date":
        return f"CASE WHEN length({text}) = 10 AND try_cast({text} AS DATE)::VARCHAR = {text} THEN {text}::DATE END"
    if field.type == "smallint":
        return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS SMALLINT) END"
    truncated = rf"try_cast(regexp_extract({text}, '^-?[0-9]+(\.[0-9]{{1,3}})?') AS DECIMAL(38,3))"
    rounded = f"try_cast(round({truncated}, {field.type[-2]}) AS {field.type})"
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN {rounded} END"


def misfit(field: Field) -> str:
    if field.max_length:
        return f"coalesce(length({field.name}) > {field.max_length}, false)"
    return f"({field.name}_text IS NOT NULL AND {field.name} IS NULL)"


def csv_records(table: Table) -> str:
    """Build a subquery returning each record's raw and typed fields, ``well_shaped`` flag and row-level ``fault``."""
    text_cols = ", ".join(
        f"nullif(fields[{i}], '') AS {field.name}_text"
        for i, field in enumerate(table.fields, 1)
    )
    typed_cols = ", ".join(
        f"{_typed(field, f'{field.name}_text')} AS {field.name}"
        for field in table.fields
    )
    out_of_range = [
        f"{f.name} NOT BETWEEN {f.bounds[0]} AND {f.bounds[1]}"
        for f in table.fields
        if f.bounds
    ]
    return f"""(
SELECT *, CASE
    WHEN NOT well_shaped THEN 'bad_shape'
    WHEN {" OR ".join([*map(misfit, table.fields), *out_of_range])} THEN 'bad_value'
    WHEN {" OR ".join(f"{field.name} IS NULL" for field in table.fields if field.required)} THEN 'missing_value'
    END AS fault
FROM (SELECT *, {typed_cols} FROM (SELECT *, {text_cols} FROM (
    SELECT *,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1)]
            AS fields,
        regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD}){{{len(table.fields) - 1}}}') AS well_shaped
    FROM {table.name}_csv WHERE line_no > 1))))"""


CHECK_PRIMARY_KEY = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT ingest_seq) AS deliveries,
    count(DISTINCT struct_pack({", ".join(TRADES.columns)})) AS versions, min(ingest_seq) AS first_ingest_seq
FROM trades GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS checked_rows, count(*) - count({name}) AS null_rows,
    min(ingest_seq) FILTER (WHERE {name} IS NULL) AS first_ingest_seq
FROM trades""" for name in TRADES.columns if name != "failure_reason")

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {name}::VARCHAR AS missing_value, count(*) AS row_count,
    count(DISTINCT transaction_id) AS trade_count
FROM trades WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT {table.key} FROM {table.stored_as}) GROUP BY 2"""
    for name, table in FOREIGN_KEYS.items()
)

CHECK_RANGE_AND_LENGTH = """
SELECT ingest_seq, 'trade_hour' AS column_name, transaction_id, trade_hour::INT AS found
FROM trades WHERE trade_hour NOT BETWEEN 0 AND 23""" + "".join(
    f"""
UNION SELECT ingest_seq, '{field.name}', transaction_id, length({field.name})::INT
FROM trades WHERE length({field.name}) > {field.max_length}"""
    for field in TRADES.fields
    if field.max_length
)


def _field_profile(table: Table) -> str:
    profile_sql = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS checked_fields,
    count(*) - count({field.name}_text) AS empty_fields, {count_where(misfit(field))} AS misfit_fields,
    min(line_id) FILTER (WHERE {misfit(field)}) AS first_misfit_line_id,
    arg_min({field.name}_text, line_id) FILTER (WHERE {misfit(field)}) AS first_misfit_value
FROM shaped""" for field in table.fields)
    return f"SELECT * FROM (WITH shaped AS (SELECT * FROM {csv_records(table)} WHERE well_shaped) {profile_sql})"


CHECK_CSV_TYPES = " UNION ALL ".join(map(_field_profile, STAR))

UNKNOWN_CURRENCIES = f"""
SELECT currency, count(*) AS row_count, count(DISTINCT transaction_id) AS trade_count,
    min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
    (SELECT count(*) FROM {KPI_TRADES} kept WHERE kept.currency = t.currency) AS blocking_trades
FROM trades t WHERE currency NOT IN (SELECT currency FROM fx_rates) GROUP BY currency"""

TRADE_SANITY_PROFILE = f"""
WITH kept AS {FIRST_DELIVERIES}
SELECT 'mean_processing_time' AS metric, status AS label,
    {safe_divide("sum(processing_time)", "count(processing_time)")} AS value
FROM kept GROUP BY status
UNION ALL SELECT 'region_share', region, count(*) / (SELECT count(*) FROM kept) FROM kept GROUP BY region
UNION ALL SELECT 'failure_rate', 'all', {safe_divide(FAILED, "count(*)")} FROM kept
UNION ALL SELECT 'sla_rate', 'all', {safe_divide(SLA_MET, "count(*)")} FROM kept
UNION ALL SELECT 'value_time_correlation', 'all',
    CASE WHEN count(DISTINCT trade_value) > 1 AND count(DISTINCT processing_time) > 1
        THEN corr(trade_value, processing_time) END
FROM kept WHERE trade_value IS NOT NULL AND processing_time IS NOT NULL"""
