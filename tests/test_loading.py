import csv
import random
import re
from itertools import product
from pathlib import Path

import pytest

from settlebook import Book
from settlebook.kpi.cleaning import MissingRateError
from settlebook.operators.joins import BROADCAST_LIMIT_SETTING
from settlebook.plans import queries
from settlebook.plans.bootstrap import bootstrap
from settlebook.plans.load import load_star, read_quarantine
from settlebook.quality.records import BadRecordError, validate_records
from settlebook.schemas import DIMENSIONS, STAR, TRADES
from settlebook.sources.csv_files import read_csv, read_lines, write_csv
from settlebook.streaming.queries import trade_csv_stream_load
from settlebook.views.catalog import VIEWS
from tests import books
from tests.books import trade, make_trade_line
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    run_sql,
)
from tests.sessions import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    recorded_traffic,
    with_settings,
)

VALID_DIMENSIONS = {
    "calendar": [
        "2021-07-01,Thursday,False,3,2021,False",
        "2021-07-05,Monday,False,3,2021,False",
    ],
    "employees": ["E1,Clerk,NA,Risk,2016-01-01"],
    "counterparties": ["C1,Firm,NA,Bank,Low,2015-01-01"],
}


def write_csv_file(path, records, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in ["header", *records]).encode())


def write_csv_source(source_dir, trade_lines):
    for table, records in {**VALID_DIMENSIONS, "trades": trade_lines}.items():
        write_csv_file(source_dir / table / f"{table}.csv", records)
    books.write_rows(
        source_dir / "fx_rates.parquet",
        "fx_rates",
        books.make_fx_rate_rows(books.FX_RATES),
    )
    return str(source_dir)


def test_rejected_lines_are_quarantined_with_first_validation_error(spark, tmp_path):
    errors_by_line = {
        make_trade_line(trade_hour="24") + ",extra": "bad_shape",
        make_trade_line(trade_hour="24", status=""): "bad_value",
        make_trade_line(status="", employee_id="E9"): "missing_value",
        make_trade_line(employee_id="E9"): "orphan",
        make_trade_line(revenue="1"): None,
        make_trade_line(revenue="2"): "duplicate",
        make_trade_line(settlement_date="2021-07-06"): "orphan",
    }
    star_dir = str(tmp_path / "star")
    quarantine_df = queries.star_load_quarantine(
        spark, write_csv_source(tmp_path / "in", errors_by_line), star_dir
    )

    numbered_lines = enumerate(errors_by_line.items(), 2)
    expected = [
        ("trades", "trades.csv", line_no, error, line)
        for line_no, (line, error) in numbered_lines
        if error
    ]
    assert_same_rows(quarantine_df.collect(), expected)
    assert [row.revenue for row in Book(spark, star_dir).trades.collect()] == [1]


def test_load_is_idempotent_across_csv_files_and_landed_lines(
    spark, awkward_book, tmp_path
):
    for table in STAR:
        landed_sql = f"SELECT min(line_id), list(line ORDER BY line_no)[2:] FROM {table.name}_csv GROUP BY file_name"
        for first_line_id, records in run_sql(awkward_book, landed_sql):
            write_csv_file(
                tmp_path / "in" / table.name / f"{first_line_id:05}.csv",
                records,
                "\r\n",
            )

    star_dir = str(tmp_path / "star")
    rows_per_load = []
    for source in (str(tmp_path / "in"), awkward_book):
        assert_matches_sql(
            load_star(spark, source, star_dir), awkward_book, REFERENCE_SQL["star_load"]
        )
        rows_per_load.append(run_sql(star_dir, "SELECT * FROM trades"))
    assert rows_per_load[0]
    assert_same_rows(*rows_per_load)


def test_line_numbers_preserve_order_across_input_splits(spark, tmp_path):
    for name in ("b 50%+é.csv", "a.csv"):
        write_csv_file(
            tmp_path / "trades" / name,
            [f"{name}:{line_no}" for line_no in range(2, 3001)],
        )
    with with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = sorted(read_lines(spark, str(tmp_path), TRADES).collect())
    assert [line.line_id for line in lines] == list(range(1, 6001))
    assert [line.file_name for line in lines] == ["a.csv"] * 3000 + [
        "b 50%+é.csv"
    ] * 3000
    assert all(
        line.line
        == ("header" if line.line_no == 1 else f"{line.file_name}:{line.line_no}")
        for line in lines
    )


def test_parser_codegen_stays_below_jit_method_size_limit(spark, small_book, capsys):
    validate_records(read_lines(spark, small_book, TRADES), TRADES).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7800
    )


def test_strict_load_fails_on_bad_record_before_writing_tables(
    spark, small_book, tmp_path
):
    source = write_csv_source(
        tmp_path / "in",
        [
            make_trade_line(),
            make_trade_line(transaction_id="T2", trade_date="2021-02-30"),
        ],
    )
    star_dir = tmp_path / "star"
    with pytest.raises(BadRecordError, match=r"line 3 of trades.csv .*bad_value"):
        load_star(spark, source, str(star_dir), strict=True)
    assert not list(star_dir.glob("*.parquet"))
    assert read_quarantine(spark, str(star_dir)).count() == 1

    load_star(spark, small_book, str(star_dir))
    existing_files = set(star_dir.glob("*.parquet/**/part-*"))
    with pytest.raises(BadRecordError):
        load_star(spark, source, str(star_dir), strict=True)
    assert set(star_dir.glob("*.parquet/**/part-*")) == existing_files


def test_batch_and_stream_distinguish_files_with_same_basename(spark, tmp_path):
    for day in (1, 2):
        write_csv_file(
            tmp_path / "trades" / f"day={day}" / "t.csv",
            [make_trade_line(transaction_id=f"T{day}")],
        )
    batch_rows = queries.trade_csv_scan(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in batch_rows) == [(2, False, "T1"), (4, False, "T2")]
    stream_rows = trade_csv_stream_load(spark, str(tmp_path)).collect()
    assert sorted(row[:4] for row in stream_rows) == [
        ("day=1/t.csv", 1, 1, 0),
        ("day=2/t.csv", 1, 1, 0),
    ]


def test_strict_scan_fails_only_on_malformed_records(spark, tmp_path):
    parsable_source = write_csv_source(
        tmp_path / "readable", [make_trade_line(trade_hour="99", status="")]
    )
    assert (
        queries.trade_csv_scan(spark, parsable_source, strict=True).first().trade_hour
        == 99
    )
    with pytest.raises(BadRecordError, match="line 2"):
        queries.trade_csv_scan(
            spark,
            write_csv_source(tmp_path / "broken", [make_trade_line(revenue="1e3")]),
            strict=True,
        )


def test_bootstrap_creates_views_and_deduplicated_book(spark, tmp_path):
    source = write_csv_source(
        tmp_path / "in",
        [make_trade_line(), make_trade_line(transaction_id="T2", status="Failed")],
    )
    warehouse = bootstrap(spark, source, str(tmp_path / "star"), strict=True)

    assert {row.status for row in warehouse.load_report.collect()} == {"OK"}
    assert all(spark.table(view).count() > 0 for view in VIEWS)
    assert warehouse.refresh.regions().first().failure_rate_pct == 50
    assert "Exchange" not in get_executed_plan(warehouse.book.trades)


def test_bootstrap_requires_only_four_csv_files(spark, tmp_path):
    for table, records in {
        **VALID_DIMENSIONS,
        "transactions": [make_trade_line(currency="SGD")],
    }.items():
        write_csv_file(tmp_path / f"{table.title()}.csv", records)
    for _ in range(2):
        [region] = queries.warehouse_bootstrap(
            spark, str(tmp_path), str(tmp_path)
        ).collect()
        assert region.total_trade_value_usd == 74000


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV input for trades"):
        queries.trade_csv_scan(spark, str(tmp_path))


def test_date_range_filter_prunes_month_partitions(spark, small_book, tmp_path):
    load_star(spark, small_book, str(tmp_path))
    book = Book(spark, str(tmp_path))
    start = books.day("2021-03-15")
    end = books.day("2021-04-02")
    filtered_df = book.trades_between(start, end)
    all_trades = book.trades.collect()
    # Truncate the files in partitions that should be pruned so they are unreadable.
    for path in tmp_path.glob("trades.parquet/*/part-*"):
        if not path.parent.name.endswith(("2021-03-01", "2021-04-01")):
            path.write_bytes(b"")
    assert_same_rows(
        filtered_df.collect(),
        [row for row in all_trades if start <= row.trade_date <= end],
    )


def test_bootstrap_failure_skips_downstream_stages(spark, tmp_path):
    with pytest.raises(BadRecordError):
        bootstrap(
            spark,
            write_csv_source(tmp_path / "bad", ["x"]),
            str(tmp_path / "star"),
            strict=True,
        )
    with pytest.raises(MissingRateError):
        bootstrap(
            spark,
            write_csv_source(tmp_path / "unrated", [make_trade_line(currency="SEK")]),
            str(tmp_path / "star"),
        )
    assert not list((tmp_path / "star").glob("*_kpi.parquet"))


def read_exported_records(export_dir):
    records = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, strict=True)
    return records


def test_export_writes_standard_csv_and_overwrites_previous_output(
    spark, awkward_book, tmp_path
):
    output_dir = str(tmp_path / "out")
    exported_by_id = collect_by_key(
        queries.star_csv_export(spark, awkward_book, output_dir), "transaction_id"
    )
    reasons = {
        row["transaction_id"]: row["failure_reason"] or None
        for row in read_exported_records(f"{output_dir}/trades")
    }
    assert reasons == {
        trade_id: row.failure_reason for trade_id, row in exported_by_id.items()
    }

    queries.star_csv_export(
        spark, books.write_book(tmp_path / "book", trades=[trade("T1", 1)]), output_dir
    )
    [trades_file] = Path(output_dir, "trades").glob("*.csv")
    assert (
        trades_file.read_text()
        == ",".join(TRADES.columns) + "\n" + make_trade_line() + "\n"
    )
    assert [
        len(read_exported_records(f"{output_dir}/{table.name}")) for table in STAR
    ] == [1827, 1, 1, 1]


def test_export_shuffles_only_duplicate_trades(spark, wordy_book):
    with recorded_traffic(spark) as io_metrics:
        exported_df = queries.star_csv_export(spark, wordy_book)
    assert 0 < io_metrics["shuffled"] < 100_000
    assert_matches_sql(exported_df, wordy_book, REFERENCE_SQL["star_csv_export"])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = 'a ,"\\\r\n\t#\x00\x1a\ufeff\u2028'
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(special_chars, repeat=length)
    ]
    schema = "first string, id int, last string"
    rows = [(text, i, text) for i, text in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema).collect(), rows)
    assert_same_rows(
        [
            (row["first"], int(row["id"]), row["last"])
            for row in read_exported_records(tmp_path)
        ],
        rows,
    )


def test_reload_keeps_exactly_the_trades_that_satisfy_constraints(
    spark, small_book, tmp_path
):
    report = collect_by_key(
        queries.star_csv_reload(spark, small_book, str(tmp_path)), "table_name"
    )
    assert [report[table.name].status for table in STAR] == [
        "OK",
        "OK",
        "OK",
        "MISMATCH",
    ]
    assert (
        report["trades"].source_records
        == sum(report["trades"][2:-1])
        == Book(spark, small_book).trades.count()
    )

    conditions = [
        f"{field.name} IS NOT NULL" for field in TRADES.fields if field.required
    ]
    conditions += [
        f"coalesce(length({f.name}), 0) <= {f.max_length}"
        for f in TRADES.fields
        if f.max_length
    ]
    valid_trades_sql = f"""
        SELECT * FROM ({REFERENCE_SQL["star_csv_export"]})
        SEMI JOIN counterparties USING (counterparty_id) SEMI JOIN employees USING (employee_id)
        SEMI JOIN trade_calendar traded ON traded.cal_date = trade_date
        SEMI JOIN trade_calendar settled ON settled.cal_date = settlement_date
        WHERE trade_hour BETWEEN 0 AND 23 AND {" AND ".join(conditions)}
            AND NOT regexp_matches(coalesce(failure_reason, ''), '[\\r\\n]')"""
    assert_same_rows(
        run_sql(tmp_path, "SELECT * EXCLUDE (ingest_seq) FROM trades"),
        run_sql(small_book, valid_trades_sql),
    )


def test_reload_counts_multiline_record_once(spark, tmp_path):
    book = books.write_book(
        tmp_path, trades=[trade("T1", 1), trade("T2", 2, failure_reason="a\nb\r\nc")]
    )
    assert collect_by_key(queries.star_csv_reload(spark, book), "table_name")["trades"][
        1:4
    ] == (2, 1, 1)


def test_reload_writes_fewer_bytes_than_raw_text_size(spark, tmp_path):
    trades = [
        trade(f"T{seq}", seq, failure_reason="note " * 200) for seq in range(1000)
    ]
    with recorded_traffic(spark) as io_metrics:
        report_df = queries.star_csv_reload(
            spark, books.write_book(tmp_path, trades=trades)
        )
    assert 0 < io_metrics["written"] < 500_000
    assert collect_by_key(report_df, "table_name")["trades"].bad_value == 1000


def test_reload_handles_empty_book(spark, empty_book):
    report = queries.star_csv_reload(spark, empty_book).collect()
    assert [(row.source_records, row.status) for row in report] == [(0, "OK")] * len(
        STAR
    )


def test_valid_lines_are_not_shuffled_when_rejects_exceed_broadcast_limit(
    spark, tmp_path
):
    # Artificially long decimals inflate the raw CSV line without increasing the size of the loaded record.
    rng = random.Random(0)
    valid_lines = [
        make_trade_line(transaction_id=f"T{n}", revenue=f"1.{rng.getrandbits(3300)}")
        for n in range(1000)
    ]
    orphan_lines = [
        make_trade_line(transaction_id=f"O{n}", employee_id="E9") for n in range(30)
    ]
    source = write_csv_source(tmp_path / "in", valid_lines + orphan_lines)
    with with_settings(
        spark, {**LARGE_DATA_SETTINGS, BROADCAST_LIMIT_SETTING: "1000"}
    ), recorded_traffic(spark) as io_metrics:
        report_df = load_star(spark, source, str(tmp_path / "star"))
    assert 0 < io_metrics["shuffled"] < 500_000
    trades_report = collect_by_key(report_df, "table_name")["trades"]
    assert (trades_report.loaded_rows, trades_report.orphan) == (1000, 30)
