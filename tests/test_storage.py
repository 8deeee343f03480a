from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from settlebook import Book
from settlebook.kpi import queries
from settlebook.plans.bootstrap import bootstrap
from settlebook.plans.snapshot import take_snapshot
from settlebook.sources import scratch
from settlebook.streaming.queries import kpi_refresh_incremental
from tests import books
from tests.books import trade, make_trade_line
from tests.compare import QUERIES
from tests.sessions import get_executed_plan, recorded_traffic
from tests.test_loading import write_csv_source


@pytest.fixture
def shared_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


def test_staged_data_is_written_under_checkpoint_dir(spark):
    [path] = scratch.stage(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_root = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parent
    assert checkpoint_root in Path(urlparse(path).path).parents


def mock_unconfigured_session(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": None})


def test_temporary_stages_cleans_up_only_its_own_data(spark, shared_folder):
    outer_df = scratch.stage(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch.temporary_stages():
        scratch.stage(spark.range(5)).count() / 0
    assert len(list(shared_folder.glob("stage-*"))) == 1
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "name", ["region_kpi", "revenue_mom", "star_load", "trade_corrections_upsert"]
)
def test_job_leaves_no_staged_or_cached_data(spark, awkward_book, shared_folder, name):
    result_df = QUERIES[name](spark, awkward_book)
    assert not list(shared_folder.glob("stage-*"))
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert result_df.count() > 0


def test_snapshot_keeps_first_and_kpi_deliveries_and_reads_without_shuffle(
    spark, tmp_path
):
    dates = ["2031-07-01", "2021-07-01", "2021-07-02", "2031-07-02"]
    source = books.write_book(
        tmp_path / "in",
        trades=[trade("T1", i, trade_date=day) for i, day in enumerate(dates)],
    )
    snapshot = take_snapshot(spark, source, str(tmp_path / "snapshot"))

    assert snapshot.deliveries.count() == 2
    assert [
        row.ingest_seq
        for row in snapshot.trades.collect() + snapshot.kpi_trades.collect()
    ] == [0, 1]
    clean_df = queries.clean_trades(spark, snapshot.path)
    assert all(snapshot.path in path for path in clean_df.inputFiles())
    assert "hashpartitioning" not in get_executed_plan(clean_df) + get_executed_plan(
        snapshot.trades
    )


def test_snapshot_shuffles_unique_trades_only_for_month_partitioning(
    spark, wordy_book, tmp_path
):
    with recorded_traffic(spark) as io_metrics:
        snapshot = take_snapshot(spark, wordy_book, str(tmp_path))
    assert 0 < io_metrics["shuffled"] < 1_300_000
    assert sorted(row.ingest_seq for row in snapshot.trades.collect()) == list(
        range(990)
    )


def test_snapshot_rejects_overwriting_its_source(spark, worked_book):
    with pytest.raises(ValueError, match="cannot replace"):
        take_snapshot(spark, worked_book, f"file://{worked_book}/")


def test_file_added_to_loaded_book_is_deduplicated_and_imputed(spark, tmp_path):
    book = bootstrap(
        spark,
        write_csv_source(tmp_path / "in", [make_trade_line()]),
        str(tmp_path / "book"),
    ).book.path
    new_trades = [trade("T1", 10, revenue=999), trade("T2", 11, revenue=None)]
    books.write_rows(f"{book}/trades.parquet/landed.parquet", "trades", new_trades)

    [row] = queries.daily_kpi(spark, book).collect()
    assert (
        row.transaction_count,
        row.total_trade_value_usd,
        row.total_revenue_usd,
    ) == (2, 200_000, 160)
    assert kpi_refresh_incremental(spark, book).collect() == [row]


def test_snapshot_remains_correct_after_calendar_extension_or_new_trade_file(
    spark, tmp_path
):
    dates = ["2031-07-01", "2025-07-01", "2021-07-01"]
    source = books.write_book(
        tmp_path / "in",
        trades=[trade("T1", i, trade_date=day) for i, day in enumerate(dates)],
    )
    extended_book, appended_book = (
        take_snapshot(spark, source, str(tmp_path / name)).path
        for name in ("longer", "landed")
    )

    calendar_2025 = books.calendar("2025-01-01", "2025-12-31")
    books.write_rows(
        f"{extended_book}/trade_calendar.parquet/2025.parquet",
        "trade_calendar",
        calendar_2025,
    )
    assert [
        str(row.trade_date)
        for row in queries.clean_trades(spark, extended_book).collect()
    ] == ["2025-07-01"]

    books.write_rows(
        f"{appended_book}/trades.parquet/new.parquet",
        "trades",
        [trade("T1", 8), trade("T2", 9)],
    )
    assert sorted(
        row.ingest_seq for row in Book(spark, appended_book).trades.collect()
    ) == [0, 9]


def test_book_reads_trades_partitioned_by_schema_column(spark, worked_book, tmp_path):
    book = books.write_book(tmp_path)
    Book(spark, worked_book).deliveries.write.partitionBy("region").parquet(
        f"{book}/trades.parquet"
    )
    assert {row.region for row in Book(spark, book).trades.collect()} == {
        "APAC",
        "EMEA",
        "NA",
    }
