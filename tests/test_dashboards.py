from inspect import signature

import pytest

from settlebook.concurrency import map_concurrently
from settlebook.dashboards import page_refresh, queries
from settlebook.dashboards.measures import Slicers
from tests import books
from tests.books import day, trade
from tests.compare import QUERIES, REFERENCE_SQL, assert_matches_sql, collect_by_key


def test_scorecard_weights_rounded_daily_rates_by_volume(spark, tmp_path):
    first_day_trades = [
        trade(f"T{i}", i, status="Failed" if i == 0 else "Pending") for i in range(3)
    ]
    book = books.write_book(
        tmp_path,
        trades=[
            *first_day_trades,
            trade("T9", 9, trade_date="2021-07-02", status="Failed"),
        ],
    )
    [scorecard] = queries.executive_scorecard(spark, book).collect()
    assert scorecard.failed_trades == pytest.approx(1.9999)
    assert scorecard.settlement_success == pytest.approx(1 - 1.9999 / 4)


KPI_BACKED_QUERIES = [
    name
    for name in REFERENCE_SQL
    if "kpi_dir" in signature(QUERIES[name]).parameters
    and name not in ("adhoc_sql_answer", "dashboard_pages_refresh")
]


def test_mom_change_is_null_after_empty_month(spark, worked_book):
    september = collect_by_key(
        queries.revenue_mom(spark, worked_book), "region", "year_month"
    )["EMEA", "2024-09"]
    assert (september.previous_revenue_usd, september.mom_change) == (None, None)


def test_year_to_date_restarts_in_january(spark, tmp_path):
    revenues = {"2021-12-30": 5, "2021-12-31": -2, "2022-01-01": 7}
    trades = [
        trade(day, i, trade_date=day, revenue=revenue)
        for i, (day, revenue) in enumerate(revenues.items())
    ]
    rows = (
        queries.revenue_ytd(spark, books.write_book(tmp_path, trades=trades))
        .orderBy("trade_date")
        .collect()
    )
    assert [row.revenue_ytd_usd for row in rows] == [5, 3, 7]


def test_filters_do_not_change_imputed_median(spark, worked_book):
    day = books.day("2024-07-02")
    [row] = queries.sliced_scorecard(
        spark, worked_book, day, day, ["EMEA"], "day_of_week = 'Tuesday'"
    ).collect()
    assert str(row.total_revenue_usd) == "70.20"
    assert (
        queries.sliced_scorecard(spark, worked_book, None, None, None, None).count()
        == 4
    )


def test_rating_filter_does_not_change_contribution(spark, worked_book):
    [high_risk_row] = queries.counterparty_contribution(
        spark, worked_book, ["High"]
    ).collect()
    all_ratings = ["High", "Medium", "Low"]
    rows_by_id = collect_by_key(
        queries.counterparty_contribution(spark, worked_book, all_ratings),
        "counterparty_id",
    )
    assert high_risk_row == rows_by_id["CP2"]
    assert sum(row.contribution for row in rows_by_id.values()) == pytest.approx(1)


def test_settlement_trend_supports_quarterly_grain(spark, worked_book):
    [quarter] = queries.settlement_trend(spark, worked_book, grain="quarter").collect()
    assert tuple(quarter) == (books.day("2024-07-01"), 5, 0.8)


def test_slicers_filter_without_changing_imputed_medians(spark, worked_book):
    """The only selected trade has null revenue, which is imputed with the unfiltered book's median of EUR 65."""
    july_emea_slicers = Slicers(day("2024-07-02"), day("2024-07-31"), ["EMEA"])
    [scorecard] = queries.executive_scorecard(
        spark, worked_book, slicers=july_emea_slicers
    ).collect()
    assert list(map(str, scorecard[:3])) == ["1", "70.20", "49.68"]
    levels = queries.revenue_drilldown(
        spark, worked_book, slicers=july_emea_slicers
    ).collect()
    assert [str(row.revenue_usd) for row in levels] == ["70.20"] * 5


def test_sliced_queries_match_reference_sql_on_prefiltered_book(spark, tmp_path):
    selected = [
        trade("T1", 1, status="Failed"),
        trade("T2", 2, trade_date="2021-08-02"),
    ]
    overrides = [
        {"region": "EMEA"},
        *({"trade_date": date} for date in ("2021-06-30", "2021-08-03", "2021-07-04")),
    ]
    excluded = [
        trade(f"X{i}", 10 + i, status="Failed", **override)
        for i, override in enumerate(overrides)
    ]
    counterparties = [books.counterparty("C1", "High")]
    full_book = books.write_book(
        tmp_path / "whole", trades=selected + excluded, counterparties=counterparties
    )
    filtered_book = books.write_book(
        tmp_path / "part", trades=selected, counterparties=counterparties
    )
    slicers = Slicers(day("2021-07-01"), day("2021-08-02"), ["NA"], "NOT is_holiday")

    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, full_book, slicers=slicers),
            filtered_book,
            REFERENCE_SQL[name],
        )

    sliceable_queries = [
        name
        for name, query in QUERIES.items()
        if "slicers" in signature(query).parameters
    ]
    assert len(map_concurrently(spark, check_query, sliceable_queries, threads=4)) == 20


def test_trends_support_daily_grain_and_reject_unknown_grain(spark, worked_book):
    assert collect_by_key(
        queries.settlement_trend(spark, worked_book, "day"), "day_start"
    )[day("2024-07-01")][1:] == (2, 0.5)
    assert queries.regional_trend(spark, worked_book, grain="day").count() == 4
    with pytest.raises(ValueError, match="Unknown grain"):
        queries.settlement_trend(spark, worked_book, "dya")


def test_refresh_reuses_stored_aggregates_across_filters_until_source_changes(
    spark, tmp_path, monkeypatch
):
    trade_dates = [
        f"2021-{month:02}-{day_of_month}"
        for month in range(1, 8)
        for day_of_month in (10, 28)
    ] + ["2021-05-31"]
    trades = [trade(f"T{i}", i, trade_date=date) for i, date in enumerate(trade_dates)]
    book = books.write_book(tmp_path / "in", trades=trades)
    output_dir = str(tmp_path / "out")

    def refresh_and_count_trades(**filters):
        df = queries.dashboard_pages_refresh(spark, book, output_dir, **filters)
        return collect_by_key(df, "grain", "region", "asset_class")[
            "total", None, None
        ].transaction_count

    assert refresh_and_count_trades() == 15
    with monkeypatch.context() as patch:
        patch.setattr(page_refresh, "book_figures", None)
        assert (
            refresh_and_count_trades(start=day("2021-02-15"), end=day("2021-06-15"))
            == 9
        )
    assert (
        spark.read.parquet(f"{output_dir}/vw_top_counterparties.parquet")
        .first()
        .total_trades
        == 9
    )
    forecasts = spark.read.parquet(f"{output_dir}/page_forecasts.parquet").collect()
    assert (
        len(forecasts) == 2 * 3 * 6
        and min(row.year_month for row in forecasts) == "2021-06"
    )

    books.write_book(book, trades=trades[:4])
    assert refresh_and_count_trades() == 4
