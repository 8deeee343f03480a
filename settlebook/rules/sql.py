"""DuckDB reference SQL that tests use to compute expected results for the business rule queries."""

from settlebook.sql_fragments import (
    FAILED,
    FIRST_DELIVERIES,
    safe_divide,
    divide_half_even,
)

CALENDAR_DIMENSION = """
WITH span AS (
    SELECT make_date(year(max(cal_date)), 1, 1) AS first_day, make_date(year(max(cal_date)) + 1, 12, 31) AS last_day
    FROM trade_calendar),
days AS (SELECT unnest(generate_series(first_day, last_day + 10, INTERVAL 1 DAY))::DATE AS cal_date, last_day FROM span)
SELECT cal_date, dayname(cal_date) AS day_of_week, isodow(cal_date) > 5 AS is_weekend,
    quarter(cal_date)::SMALLINT AS fiscal_quarter, year(cal_date)::SMALLINT AS fiscal_year,
    strftime(cal_date, '%m-%d') IN (
        '01-01', '01-15', '02-19', '05-27', '06-19', '07-04', '09-02', '11-11', '11-27', '12-25', '12-26'
    ) AS is_holiday,
    isodow(cal_date) <= 5 AND cal_date <= last_day AS is_trading_day
FROM days"""

SETTLEMENT_DATE_AUDIT = f"""
SELECT transaction_id, trade_date, settlement_date,
    trade_date + [2, 2, 2, 4, 4, 4, 3][isodow(trade_date)] AS expected_settlement_date,
    (settlement_date - expected_settlement_date)::INT AS days_off,
    CASE sign(days_off) WHEN -1 THEN 'early' WHEN 0 THEN 'on_time' WHEN 1 THEN 'late' ELSE 'missing' END AS finding
FROM {FIRST_DELIVERIES}"""

SLA_FLAG_AUDIT = f"""
SELECT transaction_id, region, employee_id, processing_time, sla_met, processing_time <= 30 AS expected_sla_met
FROM {FIRST_DELIVERIES} WHERE processing_time IS NOT NULL AND (sla_met IS NULL OR sla_met <> expected_sla_met)"""

REGIONAL_CONFORMANCE = f"""
SELECT transaction_id, region, trade_hour, currency, trade_hour NOT BETWEEN opens AND closes AS off_hours,
    NOT list_contains(currencies, currency) AS off_currency, opens IS NULL AS unknown_region
FROM {FIRST_DELIVERIES}
LEFT JOIN (
    VALUES ('APAC', 0, 7, ['JPY', 'AUD', 'SGD', 'HKD']), ('EMEA', 7, 15, ['EUR', 'GBP', 'CHF']),
        ('NA', 13, 20, ['USD', 'CAD'])
) markets (region, opens, closes, currencies) USING (region)
WHERE off_hours OR off_currency OR unknown_region"""

EXPECTED_TRADE_ECONOMICS = f"""
WITH priced AS (
    SELECT *, trade_value::DECIMAL(30,2) AS v, (status = 'Failed')::INT AS failed, CASE asset_class
        WHEN 'Equity' THEN 8 WHEN 'Fixed Income' THEN 5 WHEN 'FX' THEN 3 WHEN 'Derivatives' THEN 12
        WHEN 'Commodities' THEN 9 END AS points
    FROM {FIRST_DELIVERIES}),
expected AS (
    SELECT *,
        CASE WHEN v >= 0 THEN least(greatest(round_even(8 + 1.8 * ln(1 + v) + 30 * failed, 1), 1), 240) END
            ::DECIMAL(6,1) AS expected_minutes,
        CASE WHEN v IS NOT NULL THEN greatest({divide_half_even("(1500000 + 8 * v) * (1 + failed)", "100000", 2)}, 5) END
            ::DECIMAL(18,2) AS expected_cost,
        {divide_half_even("v * points", "10000 * (1 + failed)", 2)}::DECIMAL(18,2) AS expected_revenue
    FROM priced)
SELECT transaction_id, expected_minutes, expected_cost, expected_revenue,
    (processing_time - expected_minutes)::DECIMAL(7,1) AS minutes_variance,
    (operational_cost::DECIMAL(20,2) - expected_cost)::DECIMAL(20,2) AS cost_variance,
    (revenue::DECIMAL(20,2) - expected_revenue)::DECIMAL(20,2) AS revenue_variance
FROM expected"""

_SCORED = f"""(
SELECT transaction_id, status, counterparty_id, risk_rating, trade_date - onboard_date < 90 AS new_counterparty,
    near_holiday,
    (0.03 + if(new_counterparty, 0.15, 0) + if(near_holiday, 0.10, 0)
        + CASE risk_rating WHEN 'High' THEN 0.08 WHEN 'Medium' THEN 0.03 ELSE 0 END)::DECIMAL(3,2) AS risk_score
FROM (
    SELECT *, EXISTS (FROM trade_calendar WHERE is_holiday AND abs(cal_date - settlement_date) <= 1) AS near_holiday
    FROM {FIRST_DELIVERIES})
JOIN counterparties USING (counterparty_id))"""

FAILURE_RISK_SCORE = f"SELECT * EXCLUDE (status) FROM {_SCORED}"

FAILURE_RISK_CALIBRATION = f"""
SELECT risk_rating, new_counterparty, near_holiday, risk_score, count(*) AS total_trades, {FAILED} AS failed_trades,
    sum(risk_score) AS expected_failures, {safe_divide(FAILED, "count(*)")} AS observed_rate
FROM {_SCORED} GROUP BY ALL"""

ISSUE_KEYS = " UNION ALL ".join(
    f"""
SELECT *, printf('{key_format}', key_number) AS issued_id FROM (
    SELECT '{entity}' AS entity, {key} AS source_id, row_number() OVER (ORDER BY {sort_cols}, {key}) AS key_number
    FROM {table})"""
    for entity, table, key, sort_cols, key_format in [
        (
            "trade",
            FIRST_DELIVERIES,
            "transaction_id",
            "trade_date, trade_hour",
            "TXN%08d",
        ),
        ("counterparty", "counterparties", "counterparty_id", "onboard_date", "CP%05d"),
        ("employee", "employees", "employee_id", "hire_date", "EMP%05d"),
    ]
)
