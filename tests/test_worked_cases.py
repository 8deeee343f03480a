"""Test queries against hand-calculated results, mostly for ties, gaps and boundary conditions."""

import pytest

from tests import books
from tests.books import trade
from tests.compare import QUERIES


def lines(df, *columns):
    """Return the selected columns as sorted strings, one per row, with floats formatted to three decimals."""
    return sorted(
        " ".join(
            f"{value:.3f}" if isinstance(value, float) else str(value) for value in row
        )
        for row in df.select(*columns or "*").collect()
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on trades T0, T1, etc., each given as overrides of a valid default trade."""

    def run_query(name, *trade_overrides, **tables):
        trades = [
            trade(f"T{seq}", seq, **overrides)
            for seq, overrides in enumerate(trade_overrides)
        ]
        return QUERIES[name](spark, books.write_book(tmp_path, trades=trades, **tables))

    return run_query


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("revenue_by_asset_class", [], ["Equity 5 243.64"]),
        (
            "cost_trend",
            [],
            [
                "2024-07-01 2 68.26",
                "2024-07-02 1 20.52",
                "2024-07-05 1 0.64",
                "2024-09-05 1 25.40",
            ],
        ),
        (
            "region_mix",
            ["region", "revenue_share"],
            ["APAC 0.033", "EMEA 0.549", "NA 0.418"],
        ),
        (
            "regional_scorecard",
            ["region", "failed_trades", "profit_usd"],
            ["APAC 0 7.40", "EMEA 0 87.78", "NA 1 33.64"],
        ),
        (
            "risk_rating_trend",
            ["year_month", "total_revenue_usd"],
            ["2024-07 70.20", "2024-09 63.50"],
        ),
        (
            "vw_revenue_trends",
            ["region", "net_profit"],
            ["APAC 1105.00", "EMEA 30.00", "EMEA None", "NA 25.00"],
        ),
        (
            "revenue_trends_usd",
            ["region", "net_profit"],
            ["APAC 7.40", "EMEA 38.10", "EMEA None", "NA 33.64"],
        ),
        (
            "vw_daily_transaction_volume",
            ["avg_trade_value"],
            ["1000000.00", "150000.00", "50000.00", "62500.00"],
        ),
        (
            "missing_value_report",
            ["missing_values", "fill_value"],
            ["0 100000.000", "0 23.000", "1 30.050", "1 65.000"],
        ),
        (
            "top_counterparties_usd",
            ["region", "counterparty_id"],
            ["APAC CP3", "EMEA CP2", "NA CP1"],
        ),
        (
            "department_drilldown",
            ["level", "trades_handled"],
            ["department 5", "employee 5", "total 5"],
        ),
    ],
)
def test_worked_book_matches_expected_results(
    spark, worked_book, name, columns, expected
):
    assert lines(QUERIES[name](spark, worked_book), *columns) == expected


def test_counterparty_at_median_is_not_classified_as_high(run):
    cases = [
        (10, "Failed"),
        (20, "Settled"),
        (30, "Failed"),
        (20, "Settled"),
        (None, "Settled"),
    ]
    trades = [
        {"counterparty_id": f"C{i}", "revenue": r, "status": s}
        for i, (r, s) in enumerate(cases)
    ]
    df = run(
        "counterparty_risk_matrix",
        *trades,
        counterparties=[books.counterparty(f"C{i}") for i in range(6)],
    )
    assert lines(
        df.where("high_revenue OR high_failure"), "counterparty_id", "flagged"
    ) == ["C0 False", "C2 True"]


def test_day_over_day_skips_dates_without_trades(run):
    df = run(
        "day_over_day",
        {},
        {"trade_date": "2021-07-06"},
        {"trade_date": "2021-07-06"},
        {"region": "EMEA"},
    )
    counts_df = df.where("kpi = 'transaction_count'")
    assert lines(counts_df, "region", "previous_date", "difference") == [
        "EMEA None None",
        "NA 2021-07-01 1.00",
    ]


def test_risk_flags_require_strict_change_from_previous_calendar_month(run):
    degraded_trade = {
        "trade_date": "2021-05-03",
        "status": "Failed",
        "sla_met": None,
        "revenue": 79.99,
    }
    df = run(
        "kpi_risk_flags",
        *({"trade_date": f"2021-0{month}-01"} for month in (1, 3, 4)),
        degraded_trade,
    )
    assert lines(
        df, "year_month", "failure_rising", "sla_falling", "profit_shrinking"
    ) == [
        "2021-03 None None None",
        "2021-04 False False False",
        "2021-05 True True True",
    ]


def test_tied_regions_share_rank_and_null_margin_ranks_last(run):
    df = run(
        "region_rankings",
        {},
        {"region": "EMEA"},
        {"region": "APAC", "revenue": 0, "status": "Failed"},
    )
    assert lines(df, "region", "margin_rank", "failure_rank") == [
        "APAC 3 1",
        "EMEA 1 2",
        "NA 1 2",
    ]


def test_prior_year_revenue_uses_exact_twelve_month_lag_and_preserves_sign(run):
    revenues = {
        "2020-01": -40,
        "2020-02": 0,
        "2021-01": 80,
        "2021-02": 80,
        "2021-03": 80,
    }
    trades = [
        {"trade_date": f"{month}-15", "revenue": revenue}
        for month, revenue in revenues.items()
    ]
    df = run("revenue_prior_year", *trades).where("year_month > '2021'")
    assert lines(df, "prior_year_revenue_usd", "yoy_change") == [
        "-40.00 -3.000",
        "0.00 None",
        "None None",
    ]
    df = run("counterparty_revenue_growth", *trades).where("year_month > '2021'")
    assert lines(df, "revenue_ytd_usd", "mom_change") == [
        "160.00 0.000",
        "240.00 0.000",
        "80.00 None",
    ]


def test_surrogate_keys_are_ordered_by_date_hour_and_id(run):
    df = run(
        "issue_keys",
        {"trade_date": "2021-07-02", "trade_hour": 0},
        {},
        {"trade_hour": 9},
        {},
    )
    assert lines(df, "issued_id", "source_id") == [
        *("CP00001 C1", "EMP00001 E1"),
        *("TXN00000001 T2", "TXN00000002 T1", "TXN00000003 T3", "TXN00000004 T0"),
    ]


def test_market_hour_bounds_are_inclusive(run):
    trades = [{"trade_hour": hour} for hour in (12, 13, 20, 21)]
    df = run("regional_conformance", *trades, {"currency": "EUR"}, {"region": "na"})
    assert lines(
        df, "transaction_id", "off_hours", "off_currency", "unknown_region"
    ) == [
        "T0 True False False",
        "T3 True False False",
        "T4 False True False",
        "T5 None None True",
    ]


def test_sla_threshold_is_thirty_minutes_inclusive(run):
    cases = [
        (30.0, True),
        (30.1, True),
        (30.0, False),
        (30.1, False),
        (5, None),
        (None, None),
    ]
    df = run(
        "sla_flag_audit",
        *({"processing_time": minutes, "sla_met": flag} for minutes, flag in cases),
    )
    assert lines(df, "transaction_id", "expected_sla_met") == [
        "T1 False",
        "T2 True",
        "T4 True",
    ]


def test_employee_sla_average_is_not_weighted_by_trade_count(run):
    employees = [books.employee("E1"), books.employee("E2")]
    df = run(
        "employee_sla",
        {},
        {},
        {},
        {"employee_id": "E2", "sla_met": False},
        employees=employees,
    )
    assert lines(df) == ["NA Settlements 2 50.000"]


def test_failure_reports_include_null_reasons_and_ties(run):
    failures = [
        {"status": "Failed", "failure_reason": "Late"},
        {"status": "Failed", "counterparty_id": "C2"},
    ]
    trades = [*failures, {"failure_reason": "Late"}]
    parties = [books.counterparty("C1"), books.counterparty("C2")]
    assert lines(run("failure_reason_share", *trades)) == [
        "Late 1 0.500",
        "None 1 0.500",
    ]
    assert lines(
        run("most_failing_counterparties", *trades, counterparties=parties),
        "counterparty_id",
    ) == ["C1", "C2"]


def test_forecast_extrapolates_linear_trend_with_zero_width_interval(run):
    trades = [
        {"trade_date": day}
        for day in ["2021-03-31", *["2021-04-30"] * 2, *["2021-05-31"] * 3]
    ]
    volume_df = run("forecast_kpis", *trades).where(
        "series = 'NA' AND measure = 'transactions' AND horizon = 2"
    )
    assert lines(volume_df, "year_month", "forecast", "lower_bound", "upper_bound") == [
        "2021-07 5.000 5.000 5.000"
    ]
    assert lines(run("counterparty_volume_forecast", *trades), "forecast") == [
        "4.000",
        "5.000",
        "6.000",
    ]
