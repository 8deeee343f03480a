"""Test that incremental jobs match a full refresh regardless of input order, batching or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from settlebook import Book
from settlebook.kpi.cleaning import MissingRateError
from settlebook.kpi.tables import read_kpi_tables
from settlebook.sources import files
from settlebook.streaming import csv_load, queries, totals
from settlebook.streaming.facts import CurrentTrades
from settlebook.streaming.keyed_table import KeyedTable, WhenMatched
from settlebook.streaming.kpi_refresh import IncrementalKpis
from settlebook.streaming.runner import run_stream, stream_deliveries
from tests import awkward, books
from tests.books import trade, make_trade_line
from tests.compare import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
)
from tests.sessions import LARGE_DATA_SETTINGS, recorded_traffic, with_settings


def write_landing_file(base_dir, name, rows, table="trades"):
    books.write_rows(f"{base_dir}/{table}.parquet/{name}.parquet", table, rows)


def assert_kpis_match_full_refresh(spark, book, destination):
    for name, df in read_kpi_tables(spark, destination).items():
        assert_matches_sql(df, book, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    ("name", "stop_before_committing"),
    [
        ("trade_ingest_stream", "trades"),
        ("settlement_monitor_stream", "hours"),
        ("counterparty_scorecard_stream", "scorecard"),
        ("kpi_refresh_incremental", "histogram"),
    ],
)
def test_recovers_with_out_of_order_and_duplicate_input(
    spark, tmp_path, monkeypatch, name, stop_before_committing
):
    book = books.write_book(
        tmp_path / "in", counterparties=[books.counterparty(f"C{i}") for i in range(35)]
    )
    deliveries = awkward.deliveries(random.Random(7))
    out = str(tmp_path / "out")
    commit = files.touch

    def failing_commit(session, path):
        if f"/{stop_before_committing}/batch=1/" in path:
            raise OSError("lost the storage")
        commit(session, path)

    monkeypatch.setattr(totals, "_COMPACT_EVERY", 2)
    monkeypatch.setattr("settlebook.streaming.facts._FIRST_COMPACTION", 2)
    write_landing_file(book, "a", deliveries[:200])
    write_landing_file(book, "b", deliveries[200:400])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the storage"
    ):
        patch.setattr(files, "touch", failing_commit)
        QUERIES[name](spark, book, out, files_per_batch=1)

    write_landing_file(book, "c", deliveries[350:])
    assert_matches_sql(QUERIES[name](spark, book, out), book, REFERENCE_SQL[name])
    assert_matches_sql(QUERIES[name](spark, book, out), book, REFERENCE_SQL[name])
    assert len(list((tmp_path / "out").glob("*/checkpoint/commits/[0-9]"))) == 3
    if name == "kpi_refresh_incremental":
        assert_kpis_match_full_refresh(spark, book, out)


def test_new_trades_restate_imputed_values_for_earlier_days(spark, tmp_path):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    write_landing_file(
        book,
        "a",
        [
            trade("T1", 1, revenue=None),
            trade("T2", 2, trade_date="2021-07-02", revenue=10),
        ],
    )
    assert (
        queries.kpi_refresh_incremental(spark, book, out)
        .orderBy("trade_date")
        .first()
        .total_revenue_usd
        == 10
    )
    write_landing_file(book, "b", [trade("T3", 3, trade_date="2022-01-03", revenue=30)])
    assert (
        queries.kpi_refresh_incremental(spark, book, out)
        .orderBy("trade_date")
        .first()
        .total_revenue_usd
        == 20
    )


def test_refresh_picks_up_new_fx_rates_and_extended_calendar(spark, tmp_path):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    out_of_range_trade = trade("T3", 3, trade_date="2025-01-02")
    write_landing_file(
        book,
        "a",
        [
            trade("T1", 1, currency="SEK"),
            trade("T2", 2, currency="EUR"),
            out_of_range_trade,
        ],
    )
    with pytest.raises(MissingRateError, match="SEK"):
        queries.kpi_refresh_incremental(spark, book, out)
    assert not (tmp_path / "out" / "daily_kpi.parquet").exists()

    rates = books.make_fx_rate_rows({**books.FX_RATES, "SEK": 0.1, "EUR": 0.5})
    books.write_book(book, fx_rates=rates)
    queries.kpi_refresh_incremental(spark, book, out)
    assert_kpis_match_full_refresh(spark, book, out)

    books.write_book(
        book, fx_rates=rates, trade_calendar=books.calendar(last="2025-12-31")
    )
    assert queries.kpi_refresh_incremental(spark, book, out).count() == 2
    write_landing_file(book, "b", [trade("T4", 4, currency="EUR")])
    assert queries.kpi_refresh_incremental(spark, book, out).count() == 2
    assert_kpis_match_full_refresh(spark, book, out)


def test_deferring_deliveries_adds_no_extra_scan(spark, tmp_path):
    trades = [trade(f"T{seq % 990}", seq) for seq in range(999)] + [
        trade("early", 999, trade_date="2031-01-01")
    ]
    one_day_calendar = books.calendar("2021-07-01", "2021-07-01")
    book = Book(
        spark,
        books.write_book(
            tmp_path / "in", trades=trades, trade_calendar=one_day_calendar
        ),
    )
    kpis = IncrementalKpis(book.calendar, book.fx_rates, str(tmp_path / "out"))
    with recorded_traffic(spark) as metrics:
        kpis.apply(book.deliveries)
    # Expect three scans of the batch, plus one scan of its facts for each of the three running totals.
    assert 0 < metrics["rows_read"] < 6.5 * len(trades)


def test_deferred_edge_case_deliveries_are_counted_once_calendar_covers_their_date(
    spark, tmp_path
):
    duplicate_days = books.calendar("2021-07-01", "2021-07-01") * 2
    book = books.write_book(tmp_path / "in", trade_calendar=duplicate_days)
    out = str(tmp_path / "out")
    deferred = trade("moved", 1, trade_date="2021-07-02", revenue=1)
    null_id_trades = [
        {**trade(None, 3, revenue=4), "trade_date": None},
        trade(None, 4, revenue=8),
        trade(None, 5),
    ]
    unique_trades = [
        trade("outside", 6, trade_date="2021-07-02", revenue=16),
        trade("plain", 7, revenue=32),
    ]
    write_landing_file(
        book,
        "a",
        [
            deferred,
            deferred,
            trade("moved", 2, revenue=2),
            *null_id_trades,
            *unique_trades,
        ],
    )

    def refresh_daily_totals():
        daily_rows = (
            queries.kpi_refresh_incremental(spark, book, out)
            .orderBy("trade_date")
            .collect()
        )
        return [(row.transaction_count, row.total_revenue_usd) for row in daily_rows]

    assert refresh_daily_totals() == [(3, 2 + 8 + 32)]
    books.write_book(book)
    assert refresh_daily_totals() == [(2, 8 + 32), (2, 1 + 16)]


def test_fx_rate_change_after_failure_also_reprices_earlier_trades(
    spark, tmp_path, monkeypatch
):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    write_landing_file(book, "a", [trade("T1", 1, currency="EUR")])
    queries.kpi_refresh_incremental(spark, book, out)
    write_landing_file(book, "b", [trade("T2", 2, currency="EUR")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            totals.RunningTotals,
            "_advance",
            Mock(side_effect=OSError("lost the storage")),
        )
        queries.kpi_refresh_incremental(spark, book, out)
    books.write_book(book, fx_rates=books.make_fx_rate_rows({"EUR": 2.0}))
    assert (
        queries.kpi_refresh_incremental(spark, book, out).first().total_revenue_usd
        == 320
    )


def test_hourly_group_is_removed_when_its_only_trade_changes_hour(spark, tmp_path):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    write_landing_file(
        book,
        "a",
        [
            trade("T1", 5, trade_hour=9),
            trade("T2", 6, processing_time=90),
            trade("T3", 7),
        ],
    )
    assert queries.settlement_monitor_stream(spark, book, out).count() == 2
    write_landing_file(
        book, "b", [trade("T1", 1, trade_hour=24), trade("T2", 2, processing_time=10)]
    )
    [row] = queries.settlement_monitor_stream(spark, book, out).collect()
    assert (row.trade_hour, row.total_trades, row.max_processing_time) == (14, 2, 25)


@pytest.mark.parametrize(
    "name",
    [
        "settlement_monitor_stream",
        "counterparty_scorecard_stream",
        "kpi_refresh_incremental",
    ],
)
def test_replacing_trade_updates_totals_without_scanning_fact_table(
    spark, tmp_path, monkeypatch, name
):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    advance = totals.RunningTotals._advance
    other_trades = [
        trade("T2", 6, processing_time=90),
        trade("T3", 7, trade_date="2021-09-01"),
    ]
    write_landing_file(
        book, "a", [trade("T1", 5, status="Pending", revenue=7), *other_trades]
    )
    QUERIES[name](spark, book, out)

    def advance_without_full_scan(self, *args):
        self._facts = Mock(
            wraps=self._facts,
            **{"read.side_effect": AssertionError("read the history")},
        )
        advance(self, *args)

    monkeypatch.setattr(totals.RunningTotals, "_advance", advance_without_full_scan)
    write_landing_file(
        book,
        "b",
        [trade("T1", 1, trade_date="2021-08-02", status="Failed", revenue=None)],
    )
    assert_matches_sql(QUERIES[name](spark, book, out), book, REFERENCE_SQL[name])


def test_median_is_exact_after_bucket_boundary_values_are_retracted(spark, tmp_path):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    values = {"T1": 100_000, "T2": 100_001, "T3": 900_000, "T4": None}
    write_landing_file(
        book,
        "a",
        [
            trade(txn_id, 10 + i, trade_value=v)
            for i, (txn_id, v) in enumerate(values.items())
        ],
    )
    queries.kpi_refresh_incremental(spark, book, out)
    write_landing_file(book, "b", [trade("T2", 1, trade_value=None)])
    assert (
        queries.kpi_refresh_incremental(spark, book, out).first().total_trade_value_usd
        == 2_000_000
    )


def test_run_without_new_input_writes_no_tables(spark, tmp_path):
    book = books.write_book(tmp_path / "in")
    out = tmp_path / "out"
    write_landing_file(
        book, "a", [trade("T1", 1), trade("T2", 2, trade_date="2031-01-01")]
    )
    queries.kpi_refresh_incremental(spark, book, str(out))
    files_before = set(out.glob("**/part-*"))
    assert queries.kpi_refresh_incremental(spark, book, str(out)).count() == 1
    assert set(out.glob("**/part-*")) == files_before


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    write_landing_file(book, "recent", [trade("T1", 2)])
    queries.trade_ingest_stream(spark, book, out)
    write_landing_file(book, "archived", [trade("T2", 1)])
    os.utime(f"{book}/trades.parquet/archived.parquet", (1, 1))
    assert queries.trade_ingest_stream(spark, book, out).count() == 2


def test_jobs_can_share_a_destination(spark, worked_book, tmp_path):
    for name in (
        "settlement_monitor_stream",
        "trade_ingest_stream",
        "trade_corrections_upsert",
    ):
        assert_matches_sql(
            QUERIES[name](spark, worked_book, str(tmp_path)),
            worked_book,
            REFERENCE_SQL[name],
        )


def test_corrections_are_order_independent_and_idempotent(
    spark, awkward_book, tmp_path
):
    deliveries_df = Book(spark, awkward_book).deliveries
    current_trades = CurrentTrades(spark, str(tmp_path))
    for predicate in ("sla_met", "sla_met IS NULL", "NOT sla_met", "sla_met IS NULL"):
        current_trades.apply(deliveries_df.where(predicate))
    assert current_trades.table.written_in(3).count() == 0
    assert_matches_sql(
        current_trades.read(), awkward_book, REFERENCE_SQL["trade_corrections_upsert"]
    )

    rerun_df = queries.trade_corrections_upsert(
        spark, awkward_book, str(tmp_path), batches=1
    )
    assert_matches_sql(
        rerun_df, awkward_book, REFERENCE_SQL["trade_corrections_upsert"]
    )


def test_corrections_shuffle_unamended_trades_once_without_broadcast(spark, wordy_book):
    with with_settings(spark, LARGE_DATA_SETTINGS), recorded_traffic(spark) as metrics:
        current_df = queries.trade_corrections_upsert(spark, wordy_book)
        assert_matches_sql(
            current_df, wordy_book, REFERENCE_SQL["trade_corrections_upsert"]
        )
    assert 0 < metrics["shuffled"] < 1_500_000


def test_backfill_scans_for_duplicates_once_across_batches(spark, wordy_book):
    with recorded_traffic(spark) as metrics:
        queries.trade_corrections_upsert(spark, wordy_book)
    assert 0 < metrics["rows_read"] < 8 * 1000


def test_backfill_stores_each_trade_once_when_duplicate_filter_is_saturated(
    spark, tmp_path
):
    book = books.write_book(
        tmp_path,
        trades=[trade(f"T{seq % 3000}", seq, revenue=seq) for seq in range(4500)],
    )
    with with_settings(spark, LARGE_DATA_SETTINGS):
        current_df = queries.trade_corrections_upsert(spark, book, batches=2)
    assert_matches_sql(current_df, book, REFERENCE_SQL["trade_corrections_upsert"])


def test_backfill_merges_null_ids_per_batch_and_skips_null_ingest_seq(spark, tmp_path):
    ids = [
        None,
        None,
        "copied",
        "moved",
        "once",
        None,
        "moved",
        None,
        "half numbered",
        "last",
    ]
    edge_cases = [
        trade("copied", 2),
        trade("half numbered", None),
        trade("unnumbered", None),
    ]
    book = books.write_book(
        tmp_path,
        trades=[*(trade(txn_id, seq) for seq, txn_id in enumerate(ids)), *edge_cases],
    )
    current_df = queries.trade_corrections_upsert(spark, book, batches=2)
    expected_with_id = [
        ("copied", 2, 2),
        ("moved", 3, 6),
        ("once", 4, 4),
        ("half numbered", 8, 8),
        ("last", 9, 9),
    ]
    seq_ranges = current_df.select(
        "transaction_id", "first_ingest_seq", "ingest_seq"
    ).collect()
    assert_same_rows(seq_ranges, [(None, 0, 1), (None, 5, 7), *expected_with_id])


def test_corrections_accept_streaming_input(spark, worked_book, tmp_path):
    current_trades = CurrentTrades(spark, str(tmp_path))
    run_stream(stream_deliveries(spark, worked_book), current_trades)
    assert_matches_sql(
        current_trades.read(), worked_book, REFERENCE_SQL["trade_corrections_upsert"]
    )


def test_polling_job_ingests_files_until_stopped(spark, tmp_path):
    book = books.write_book(tmp_path / "in")
    out = str(tmp_path / "out")
    session = spark.newSession()
    write_landing_file(book, "a", [trade("T1", 1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.trade_ingest_stream,
            session,
            book,
            out,
            poll_interval="100 milliseconds",
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.05)
        [stream] = session.streams.active
        try:
            stream.processAllAvailable()
            write_landing_file(book, "_b", [trade("T2", 2)])
            Path(book, "trades.parquet", "_b.parquet").rename(
                Path(book, "trades.parquet", "b.parquet")
            )
            # Wait twice: the first call may return after a file listing that started before this file arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
        finally:
            stream.stop()
    assert future.result().count() == 2


def test_unchanged_redelivery_is_not_marked_amended(spark, tmp_path):
    first = trade("same", 1, revenue=None)
    dup = {**first, "ingest_seq": 4, "received_at": first["received_at"] + timedelta(1)}
    book = books.write_book(
        tmp_path,
        trades=[
            first,
            trade("blanked", 2),
            trade("blanked", 3, failure_reason=""),
            dup,
        ],
    )
    amended = dict(
        queries.trade_corrections_upsert(spark, book)
        .select("transaction_id", "amended")
        .collect()
    )
    assert amended == {"same": False, "blanked": True}


def test_batches_write_only_changed_rows_and_reads_start_at_last_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, total bigint")
    sum_on_match = WhenMatched(lit(True), {"total": expr("old.total + new.total")})
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("total", lit(1)),
            sum_on_match,
        )
        if batch_id == 2:
            table.compact()

    assert_same_rows(
        table.read().collect(), [(0, 1), (1, 2), (2, 2), (3, 2), (4, 2), (5, 1)]
    )
    assert [table.written_in(batch_id).count() for batch_id in table.batches()] == [
        2
    ] * 5
    assert [tuple(table.replaced_in(batch_id).first()) for batch_id in (2, 3)] == [
        (2, 1),
        (3, 1),
    ]
    assert not any(
        f"batch={batch_id}/" in path
        for path in table.read().inputFiles()
        for batch_id in (0, 1)
    )


@pytest.mark.parametrize("by_month_of", [None, "day"])
def test_data_files_are_sorted_by_key_for_page_skipping(spark, tmp_path, by_month_of):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, day date", by_month_of)
    for num_rows in (300, 400):
        df = spark.range(num_rows).selectExpr(
            "xxhash64(id) AS id", "DATE '2021-01-01' + int(id % 90) AS day"
        )
        table.upsert(df, WhenMatched())
    table.compact()

    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)
    if by_month_of:
        assert len(list(tmp_path.glob("batch=0/**/*.parquet"))) == 3


def test_lagging_totals_catch_up_without_double_counting(spark, tmp_path):
    facts = KeyedTable(spark, str(tmp_path / "facts"), ["id"], "id int, desk string")
    desk_totals = totals.RunningTotals(
        facts, str(tmp_path / "desks"), ["desk"], lambda df: df, {}
    )
    for row in ["1, 'a'", "1, 'b'", "2, 'a'"]:
        facts.upsert(
            spark.sql(f"VALUES ({row}) AS t (id, desk)"), WhenMatched(lit(True))
        )
    desk_totals.catch_up()
    desk_totals.catch_up()
    assert_same_rows(desk_totals.read().collect(), [("a", 1), ("b", 1)])


def test_csv_load_handles_out_of_order_lines_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    records = awkward.generate_trade_lines(rng)
    lines = books.make_csv_lines(
        {"a.csv": records[:40], "b.csv": records[40:], "empty.csv": []}
    )
    rng.shuffle(lines)
    book = str(tmp_path / "in")
    out = str(tmp_path / "out")
    original_apply = csv_load.CsvLoad.apply
    write_landing_file(book, "a", lines[:50], "trades_csv")
    write_landing_file(book, "b", lines[50:], "trades_csv")

    def apply_then_fail(*args):
        original_apply(*args)
        raise OSError("lost the storage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(csv_load.CsvLoad, "apply", apply_then_fail)
        queries.trade_csv_stream_load(spark, book, out, files_per_batch=1)
    assert_matches_sql(
        queries.trade_csv_stream_load(spark, book, out),
        book,
        REFERENCE_SQL["trade_csv_stream_load"],
    )


def test_each_run_loads_only_new_csv_files(spark, tmp_path):
    landing = tmp_path / "in" / "trades"
    out = str(tmp_path / "out")
    landing.mkdir(parents=True)
    (landing / "monday.csv").write_text(
        "\n".join(["header", make_trade_line(), make_trade_line()])
    )
    queries.trade_csv_stream_load(spark, str(landing.parent), out)
    (landing / "tuesday.csv").write_text(
        "\n".join(["header", make_trade_line(), "", make_trade_line(trade_hour="24")])
    )
    report = collect_by_key(
        queries.trade_csv_stream_load(spark, str(landing.parent), out), "file_name"
    )

    assert {name: (*row[1:4], row.status) for name, row in report.items()} == {
        "monday.csv": (2, 2, 0, "OK"),
        "tuesday.csv": (3, 1, 2, "MISMATCH"),
    }
    quarantined_rows = (
        csv_load.CsvLoad(spark, str(landing.parent), out)
        .read("quarantine")
        .drop("line")
        .collect()
    )
    assert_same_rows(
        quarantined_rows,
        [("tuesday.csv", 3, "bad_shape"), ("tuesday.csv", 4, "bad_value")],
    )
