from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import col, desc

from settlebook import Book
from settlebook.rules import allocation, queries
from settlebook.rules.risk import RiskRule
from tests import books
from tests.books import trade
from tests.compare import assert_same_rows, collect_by_key
from tests.sessions import LARGE_DATA_SETTINGS, with_settings


def test_calendar_dimension_day_counts_over_two_years(spark, tmp_path):
    book = books.write_book(
        tmp_path, trade_calendar=books.calendar("2022-12-01", "2023-01-10")
    )
    days = queries.calendar_dimension(spark, book).collect()
    assert (
        len(days),
        sum(day.is_holiday for day in days),
        sum(day.is_trading_day for day in days),
    ) == (741, 23, 522)


def collect_risk_scores(df):
    return [str(row.risk_score) for row in df.orderBy("transaction_id").collect()]


def test_risk_scores_match_hand_calculated_values(spark, worked_book):
    assert collect_risk_scores(queries.failure_risk_score(spark, worked_book)) == [
        "0.13",
        "0.13",
        "0.36",
        "0.21",
        "0.11",
    ]


def test_custom_risk_rule_scores_are_capped(spark, worked_book):
    rule = RiskRule(
        new_counterparty=Decimal("0.70"), new_for_days=91, holiday_reach_days=0
    )
    assert collect_risk_scores(
        queries.failure_risk_score(spark, worked_book, rule)
    ) == ["0.73", "0.73", "0.85", "0.76", "0.11"]


def test_trade_near_two_holidays_gets_one_row_and_one_risk_adjustment(spark, tmp_path):
    book = books.write_book(
        tmp_path, trades=[trade("T1", 1, settlement_date="2021-12-25")]
    )
    assert collect_risk_scores(queries.failure_risk_score(spark, book)) == ["0.13"]


def test_expected_economics_match_hand_calculated_values(spark, tmp_path):
    trades = [
        trade("settled", 1),
        trade("failed", 2, status="Failed"),
        trade("tie", 3, trade_value="62.50"),
        trade("negative", 4, trade_value=-1000000, asset_class="equity"),
    ]
    rows = collect_by_key(
        queries.expected_trade_economics(
            spark, books.write_book(tmp_path, trades=trades)
        ),
        "transaction_id",
    )
    assert {
        trade_id: " ".join(map(str, row[1:4])) for trade_id, row in rows.items()
    } == {
        "settled": "28.7 23.00 80.00",
        "failed": "58.7 46.00 40.00",
        "tie": "15.5 15.00 0.05",
        "negative": "None 5.00 None",
    }


def test_trades_are_assigned_evenly_within_region(spark, medium_book):
    book = Book(spark, medium_book)
    employee_regions = dict(book.employees.select("employee_id", "region").collect())
    headcounts = Counter(employee_regions.values())
    assignments = queries.assign_within_region(spark, medium_book).collect()

    assert (
        len({row.transaction_id for row in assignments})
        == len(assignments)
        == book.trades.count()
    )
    for row in assignments:
        assert row.used_fallback == (row.region not in headcounts)
        assert row.pool_size == headcounts.get(row.region, len(employee_regions))
        assert row.assigned_employee_id in employee_regions and (
            row.used_fallback
            or employee_regions[row.assigned_employee_id] == row.region
        )

    trade_counts = Counter(row.region for row in assignments)
    workloads = Counter(
        row.assigned_employee_id for row in assignments if not row.used_fallback
    )
    assert all(
        0.5 < workloads[employee] / (trade_counts[region] / headcounts[region]) < 1.5
        for employee, region in employee_regions.items()
    )


def test_assignment_is_independent_of_row_order_and_partitioning(spark, awkward_book):
    book = Book(spark, awkward_book)
    expected = allocation.assign(
        book.trades, book.counterparties, "counterparty_id"
    ).collect()
    with with_settings(spark, LARGE_DATA_SETTINGS):
        shuffled_df = book.counterparties.repartition(5).sortWithinPartitions(
            desc("name")
        )
        assert_same_rows(
            allocation.assign(
                book.trades.repartition(3), shuffled_df, "counterparty_id"
            ).collect(),
            expected,
        )


def test_assigned_employee_is_null_when_employees_table_is_empty(spark, tmp_path):
    book = books.write_book(tmp_path, trades=[trade("T1", 1)], employees=[])
    assert_same_rows(
        queries.assign_within_region(spark, book).collect(),
        [("T1", "NA", None, 0, True)],
    )


def test_format_key_zero_pads_without_truncating(spark):
    keys_df = (
        spark.range(99_999, 100_001)
        .union(spark.range(7, 8))
        .select(allocation.format_key("CP", col("id"), 5))
    )
    assert [key for (key,) in keys_df.collect()] == ["CP99999", "CP100000", "CP00007"]
