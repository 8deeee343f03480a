from settlebook.quality import queries
from tests import books
from tests.books import trade, make_trade_line
from tests.compare import assert_same_rows, collect_by_key


def test_primary_key_check_distinguishes_exact_duplicates_redeliveries_and_conflicts(
    spark, tmp_path
):
    original = trade("T1", 5, failure_reason=None)
    trades = [
        original,
        original,
        {**original, "ingest_seq": 6},
        trade("T1", 7, failure_reason=""),
        trade("once", 1),
    ]
    duplicates_df = queries.check_primary_key(
        spark, books.write_book(tmp_path, trades=trades)
    )
    assert_same_rows(duplicates_df.collect(), [("T1", 4, 3, 2, 5)])


def test_not_null_check_accepts_empty_and_na_strings(spark, tmp_path):
    trades = [
        trade("T1", 1, counterparty_id="", employee_id="N/A"),
        trade("T2", 9, revenue=None),
    ]
    null_counts_df = queries.check_not_null(
        spark, books.write_book(tmp_path, trades=trades)
    )
    assert null_counts_df.count() == 15
    assert_same_rows(
        null_counts_df.where("null_rows > 0").collect(), [("revenue", 2, 1, 9)]
    )


def test_foreign_key_check_ignores_nulls_and_is_case_sensitive(spark, tmp_path):
    trades = [
        trade("T1", 1, counterparty_id="c1", employee_id=None),
        trade("T1", 2, counterparty_id="c1"),
    ]
    trades.append(trade("T2", 3, settlement_date="2030-01-02"))
    orphans_df = queries.check_foreign_keys(
        spark, books.write_book(tmp_path, trades=trades)
    )
    assert_same_rows(
        orphans_df.collect(),
        [("counterparty_id", "c1", 2, 1), ("settlement_date", "2030-01-02", 1, 1)],
    )


def test_length_check_counts_code_points_and_hour_range_is_inclusive(spark, tmp_path):
    trades = [
        trade("T1", 1, currency="😀" * 5, trade_hour=0),
        trade("T2", 2, currency="USD   ", trade_hour=23),
    ]
    trades += [trade("T3", 3, trade_hour=24)] * 2
    violations_df = queries.check_range_and_length(
        spark, books.write_book(tmp_path, trades=trades)
    )
    assert_same_rows(
        violations_df.collect(), [(2, "currency", "T2", 6), (3, "trade_hour", "T3", 24)]
    )


def test_unknown_currency_is_blocking_only_for_deliveries_used_in_kpis(spark, tmp_path):
    trades = [
        trade("off the calendar", 1, currency="SEK", trade_date="2018-01-01"),
        trade("later delivery", 2),
        trade("later delivery", 3, currency="SEK"),
        trade("blocking", 4, trade_date="2018-01-01"),
        trade("blocking", 5, currency="SEK"),
    ]
    [sek_row] = queries.unknown_currencies(
        spark, books.write_book(tmp_path, trades=trades)
    ).collect()
    assert (sek_row.trade_count, sek_row.blocking_trades) == (3, 1)


def test_csv_fields_are_profiled_independently(spark, tmp_path):
    records = [
        make_trade_line(revenue="x") + ",extra",
        make_trade_line(revenue='"1,5"', status=""),
        make_trade_line(revenue="y"),
    ]
    empty_tables = dict.fromkeys(
        ["calendar_csv", "employees_csv", "counterparties_csv"], []
    )
    book = books.write_book(
        tmp_path, trades_csv=books.make_csv_lines({"a.csv": records}), **empty_tables
    )
    profile = collect_by_key(
        queries.check_csv_types(spark, book), "table_name", "column_name"
    )
    assert len(profile) == 33
    assert profile["trades", "revenue"][2:] == (2, 0, 2, 3, "1,5")
    assert profile["trades", "status"][2:] == (2, 1, 0, None, None)


def test_correlation_is_null_for_constant_column(spark, tmp_path):
    trades = [trade(f"T{i}", i, trade_value=0.1, processing_time=i) for i in range(7)]
    trades.append(trade("untimed", 9, trade_value=5, processing_time=None))
    profile = collect_by_key(
        queries.trade_sanity_profile(spark, books.write_book(tmp_path, trades=trades)),
        "metric",
    )
    assert profile["value_time_correlation"].value is None
