"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries favor clarity over scalability, and the tests compare the Spark jobs against
them. They expect each table of a book to be registered as a view with the same name.
"""


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for exact division, rounding ties away from zero."""
    return _rounded_quotient(numerator, denominator, scale, "2 * ({a} % {b}) >= {b}")


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for exact division, rounding ties to even."""
    return _rounded_quotient(
        numerator, denominator, scale, "2 * ({a} % {b}) + ({a} // {b}) % 2 > {b}"
    )


def _rounded_quotient(
    numerator: str, denominator: str, scale: int, round_up_condition: str
) -> str:
    a = f"(abs(({numerator})::DECIMAL(38,3) * 1000)::HUGEINT * {10**scale})"
    b = f"nullif(abs(({denominator})::DECIMAL(38,3) * 1000)::HUGEINT, 0)"
    unscaled = f"sign({numerator}) * sign({denominator}) * ({a} // {b} + ({round_up_condition.format(a=a, b=b)})::INT)"
    return (
        f"(({unscaled})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL(38,{scale})"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def usd(amount: str) -> str:
    return f"(round_even({amount}::VARCHAR::DOUBLE * fx_rate * 100, 0)::HUGEINT::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)"


FAILED = count_where("status = 'Failed'")
SLA_MET = count_where("sla_met")

_FIRST_DELIVERY = (
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1"
)

FIRST_DELIVERIES = f"(SELECT * FROM trades {_FIRST_DELIVERY})"

IN_CALENDAR = "trade_date IN (SELECT cal_date FROM trade_calendar)"

KPI_TRADES = f"(SELECT * FROM trades WHERE {IN_CALENDAR} {_FIRST_DELIVERY})"


def clean_trades_sql(trades: str) -> str:
    """Return SQL that imputes nulls with medians, then converts to USD and drops trades without an FX rate."""
    return f"""(
SELECT *, {usd("trade_value")} AS trade_value_usd, {usd("revenue")} AS revenue_usd,
    {usd("operational_cost")} AS operational_cost_usd, strftime(trade_date, '%Y-%m') AS year_month
FROM (
    SELECT * REPLACE (
        coalesce(trade_value, median(trade_value::DECIMAL(19,3)) OVER ()) AS trade_value,
        coalesce(revenue, median(revenue::DECIMAL(19,3)) OVER ()) AS revenue,
        coalesce(operational_cost, median(operational_cost::DECIMAL(19,3)) OVER ()) AS operational_cost,
        coalesce(processing_time, median(processing_time::DECIMAL(7,2)) OVER ()) AS processing_time),
        revenue IS NULL AS revenue_filled,
        trade_value IS NULL OR revenue IS NULL OR operational_cost IS NULL OR processing_time IS NULL AS any_filled
    FROM {trades})
JOIN fx_rates USING (currency))"""


CLEAN = clean_trades_sql(KPI_TRADES)

KPI_TOTALS_AND_MEANS = f"""count(*) AS transaction_count,
    sum(trade_value_usd) AS total_trade_value_usd,
    sum(revenue_usd) AS total_revenue_usd,
    sum(operational_cost_usd) AS total_operational_cost_usd,
    sum(revenue_usd - operational_cost_usd) AS profit_usd,
    {divide_half_even("sum(processing_time)", "count(processing_time)", 1)}::DOUBLE AS avg_processing_time,
    {divide_half_even("sum(settlement_date - trade_date)", "count(settlement_date)", 2)}::DOUBLE
        AS avg_settlement_delay_days"""

KPI_RATES = f"""{divide_half_even(f"100 * {FAILED}", "count(*)", 2)}::DOUBLE AS failure_rate_pct,
    {divide_half_even(f"100 * {SLA_MET}", "count(*)", 2)}::DOUBLE AS sla_adherence_pct"""
