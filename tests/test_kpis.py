from datetime import datetime
from decimal import Decimal

import pytest

from settlebook.kpi import queries
from settlebook.kpi.cleaning import MissingRateError
from settlebook.schemas import NUMBERS
from settlebook.sql_fragments import FIRST_DELIVERIES, KPI_TRADES
from tests import books
from tests.books import trade
from tests.compare import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    collect_by_key,
    run_sql,
)


def test_region_kpi_matches_hand_calculated_values(spark, worked_book):
    rows = sorted(
        ",".join(map(str, row))
        for row in queries.region_kpi(spark, worked_book).collect()
    )
    assert rows == [
        "APAC,1,6700.00,8.04,0.64,7.40,28.0,4.0,1,0.0,100.0",
        "EMEA,2,133375.00,133.70,45.92,87.78,30.1,3.0,1,0.0,50.0",
        "NA,2,246000.00,101.90,68.26,33.64,45.0,2.0,1,50.0,50.0",
    ]


def test_medians_are_computed_after_deduplication(spark, worked_book):
    trades_by_id = collect_by_key(
        queries.clean_trades(spark, worked_book), "transaction_id"
    )
    assert trades_by_id["TX1"].revenue == 80
    assert trades_by_id["TX3"].revenue == 65
    assert (trades_by_id["TX5"].processing_time, trades_by_id["TX5"].is_sla_met) == (
        Decimal("30.05"),
        1,
    )
    assert trades_by_id["TX1"].failure_reason == "N/A"


def test_clean_trades_uses_correction_when_first_delivery_is_outside_calendar(
    spark, tmp_path
):
    misdated_trade = trade("T1", 1, trade_date="2031-07-01", revenue=1)
    book = books.write_book(
        tmp_path, trades=[misdated_trade, trade("T1", 2, revenue=2)]
    )
    assert queries.clean_trades(spark, book).first().revenue == 2


def test_totals_exceeding_int64_cents_are_exact(spark, tmp_path):
    book = books.write_book(
        tmp_path, trades=[trade(f"T{i}", i, trade_value=8 * 10**15) for i in range(40)]
    )
    assert queries.monthly_kpi(spark, book).first().total_trade_value_usd == 32 * 10**16


@pytest.fixture(scope="module")
def unrated_book(tmp_path_factory):
    trades = [
        trade("T1", 1, revenue=10),
        trade("T2", 2, revenue=None),
        trade(
            "T3",
            3,
            revenue=30,
            currency="SEK",
            trade_date="2021-12-31",
            status="Failed",
        ),
        trade("T4", 4, revenue=50, currency="usd", region="APAC"),
        trade("T5", 5, revenue=70, trade_date="2021-08-31", region="APAC"),
    ]
    return books.write_book(tmp_path_factory.mktemp("unrated"), trades=trades)


@pytest.mark.parametrize(
    "name", ["clean_trades", "daily_kpi", "monthly_kpi", "region_kpi"]
)
def test_stored_kpis_raise_missing_rate_error_listing_currencies(
    spark, unrated_book, name
):
    with pytest.raises(MissingRateError, match="'SEK', 'usd'"):
        QUERIES[name](spark, unrated_book)


@pytest.mark.parametrize("count", [130, 1200])
def test_missing_rate_error_reports_all_currencies(spark, tmp_path, count):
    currencies = [f"X{i:04}" for i in range(count)]
    book = books.write_book(
        tmp_path,
        trades=[trade(code, i, currency=code) for i, code in enumerate(currencies)],
    )
    with pytest.raises(MissingRateError, match="X0129") as exc_info:
        queries.daily_kpi(spark, book)
    error = exc_info.value
    listed_codes = (
        [code for (code,) in spark.read.csv(error.listing, header=True).collect()]
        if error.listing
        else None
    )
    assert (error.count, sorted(listed_codes or error.currencies)) == (
        count,
        currencies,
    )


@pytest.mark.parametrize(
    "name",
    [
        "kpi_reconciliation",
        "unknown_currencies",
        "kpi_measures",
        "region_revenue_trend",
        "monthly_series",
        "regional_trend",
    ],
)
def test_reports_tolerate_missing_fx_rates(spark, unrated_book, name):
    assert_matches_sql(
        QUERIES[name](spark, unrated_book), unrated_book, REFERENCE_SQL[name]
    )


def test_median_includes_trades_with_missing_fx_rates(spark, unrated_book):
    assert (
        collect_by_key(queries.kpi_reconciliation(spark, unrated_book), "year_month")[
            "2021-07"
        ].filled_revenue_usd
        == 40
    )


def test_trade_received_exactly_at_cutoff_is_not_late(spark, tmp_path):
    cutoff = datetime(2021, 7, 2, 6)
    arrival_times = [
        cutoff,
        cutoff.replace(microsecond=1),
        cutoff.replace(day=3),
        cutoff.replace(day=9, hour=7),
    ]
    book = books.write_book(
        tmp_path,
        trades=[
            trade(f"T{i}", i, received_at=ts) for i, ts in enumerate(arrival_times)
        ],
    )
    [row] = queries.late_trade_restatement(spark, book).collect()
    assert (row.first_count, row.final_count, row.restatements, row.complete_on) == (
        1,
        4,
        2,
        books.day("2021-07-10"),
    )


@pytest.fixture(params=["large_book", "awkward_book"])
def any_book(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, tolerance):
    assert sum(value < estimate for value in values) <= (quantile + tolerance) * len(
        values
    )
    assert sum(value > estimate for value in values) <= (
        1 - quantile + tolerance
    ) * len(values)


def test_approximate_medians_are_within_rank_tolerance(spark, any_book):
    estimates = collect_by_key(
        queries.approx_fill_medians(spark, any_book), "column_name"
    )
    for name in NUMBERS:
        values = [
            value for (value,) in run_sql(any_book, f"SELECT {name} FROM {KPI_TRADES}")
        ]
        non_null = [value for value in values if value is not None]
        assert (estimates[name].present_values, estimates[name].missing_values) == (
            len(non_null),
            values.count(None),
        )
        assert_near_quantile(estimates[name].approx_median, non_null, 0.5, 0.001)


def test_approximate_percentiles_are_within_rank_tolerance(spark, any_book):
    estimates = collect_by_key(
        queries.approx_processing_percentiles(spark, any_book), "region", "asset_class"
    )
    from_clause = f"FROM {FIRST_DELIVERIES} WHERE processing_time IS NOT NULL"
    groups = run_sql(
        any_book,
        f"SELECT region, asset_class, list(processing_time) {from_clause} GROUP BY ALL",
    )
    assert len(estimates) == len(groups)
    for region, asset_class, processing_times in groups:
        row = estimates[region, asset_class]
        assert row.timed_trades == len(processing_times)
        for percentile in (50, 90, 99):
            assert_near_quantile(
                row[f"p{percentile}_minutes"], processing_times, percentile / 100, 0.005
            )


def test_approximate_counterparty_counts_are_within_five_percent(spark, any_book):
    estimates = collect_by_key(
        queries.approx_active_counterparties(spark, any_book), "region", "year_month"
    )
    subquery = f"(SELECT *, strftime(trade_date, '%Y-%m') AS ym FROM {KPI_TRADES})"
    count_exprs = "count(*), count(DISTINCT counterparty_id)"
    exact_counts = run_sql(
        any_book,
        f"SELECT region, ym, {count_exprs} FROM {subquery} GROUP BY CUBE (region, ym)",
    )
    grains = {
        (False, False): "region_month",
        (False, True): "region",
        (True, False): "month",
        (True, True): "total",
    }
    assert len(estimates) == len(exact_counts)
    for region, month, trade_count, counterparty_count in exact_counts:
        row = estimates[region, month]
        assert (row.grain, row.transaction_count) == (
            grains[region is None, month is None],
            trade_count,
        )
        assert abs(row.approx_counterparties - counterparty_count) <= max(
            2, 0.05 * counterparty_count
        )
