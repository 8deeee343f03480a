from settlebook import Book
from settlebook.views import catalog, queries
from tests import books
from tests.books import trade
from tests.compare import REFERENCE_SQL, assert_matches_sql, collect_by_key
from tests.sessions import get_executed_plan, with_settings


def test_republishing_replaces_all_views(spark, worked_book, awkward_book):
    catalog.publish(Book(spark, worked_book))
    assert spark.table("transactions").count() == 5
    catalog.publish(Book(spark, awkward_book))
    for name in catalog.VIEWS:
        assert_matches_sql(
            spark.sql(f"SELECT * FROM {name}"), awkward_book, REFERENCE_SQL[name]
        )


def test_published_views_read_only_source_files(spark, worked_book):
    queries.views_publish(spark, worked_book)
    for view in map(spark.table, catalog.VIEWS):
        assert view.inputFiles() and all(
            worked_book in path for path in view.inputFiles()
        )
        assert "ExistingRDD" not in get_executed_plan(view)


def test_view_prunes_unused_columns(spark, small_book):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(queries.vw_settlement_success_rate(spark, small_book))
    assert (
        "struct<transaction_id:string,trade_date:date,region:string,status:string,ingest_seq:bigint>"
        in plan
    )


def test_tied_revenues_share_rank_and_null_revenue_ranks_last(spark, tmp_path):
    revenues = {"C1": 10, "C2": 10, "C3": -5, "C4": None}
    book = books.write_book(
        tmp_path,
        trades=[
            trade(cp_id, i, counterparty_id=cp_id, revenue=revenues[cp_id])
            for i, cp_id in enumerate(revenues)
        ],
        counterparties=map(books.counterparty, [*revenues, "IDLE"]),
    )
    ranks = dict(
        queries.vw_top_counterparties(spark, book)
        .select("counterparty_id", "revenue_rank")
        .collect()
    )
    assert ranks == {"C1": 1, "C2": 1, "C3": 3, "C4": 4}


def test_cost_percentage_is_null_when_trade_values_sum_to_zero(spark, tmp_path):
    book = books.write_book(
        tmp_path, trades=[trade("T1", 1, trade_value=5), trade("T2", 2, trade_value=-5)]
    )
    assert (
        queries.vw_operational_cost_analysis(spark, book)
        .first()
        .cost_pct_of_trade_value
        is None
    )


def test_failed_trades_uses_status_of_first_delivery(spark, tmp_path):
    statuses = [
        ("T1", "Pending"),
        ("T1", "Failed"),
        ("T2", "Failed"),
        ("T2", "Settled"),
        ("T3", "FAILED"),
    ]
    trades = [
        trade(txn_id, i, status=status) for i, (txn_id, status) in enumerate(statuses)
    ]
    book = books.write_book(tmp_path, trades=trades)
    assert collect_by_key(
        queries.failed_trades(spark, book), "transaction_id"
    ).keys() == {"T2"}
