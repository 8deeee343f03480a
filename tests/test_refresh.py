import csv
import logging
from settlebook.kpi.tables import KPI_TABLE_DDL, read_kpi_tables
from settlebook.plans import daily_run
from tests import books
from tests.books import trade
from tests.compare import REFERENCE_SQL, assert_matches_sql


def assert_tables_match_sql(book, tables):
    assert tables.keys() == KPI_TABLE_DDL.keys()
    for name, df in tables.items():
        assert_matches_sql(df, book, REFERENCE_SQL[name])


def test_briefing_failure_preserves_refreshed_tables(
    spark, worked_book, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(daily_run, "write_csv", raise_disk_full)
    run = daily_run.run_daily(spark, worked_book, str(tmp_path))
    assert not run.succeeded and run.refresh is not None and run.briefing is None
    assert_tables_match_sql(worked_book, read_kpi_tables(spark, str(tmp_path)))


def test_briefing_lists_regions_then_latest_months(spark, small_book, tmp_path):
    assert daily_run.run_daily(spark, small_book, str(tmp_path)).succeeded
    [path] = (tmp_path / "briefing").glob("*.csv")
    *region_rows, latest, second_latest, third_latest = csv.DictReader(
        path.read_text().splitlines()
    )
    regions = [row["region"] for row in region_rows]
    assert regions == sorted(regions) and {"APAC", "EMEA", "NA"} <= set(regions)
    assert [row["year_month"] for row in (latest, second_latest, third_latest)] == [
        "2022-12",
        "2022-11",
        "2022-10",
    ]


def test_commentary_prompt_includes_all_briefing_rows_in_order(
    spark, worked_book, tmp_path
):
    run = daily_run.run_daily(
        spark, worked_book, str(tmp_path), model=lambda prompt: prompt
    )
    labels = [
        "".join(line.split(",")[1:3]) for line in run.commentary.splitlines()[-5:]
    ]
    assert labels == ["APAC", "EMEA", "NA", "2024-09", "2024-07"]


def test_commentary_prompt_includes_months_regardless_of_region_count(spark, tmp_path):
    book = books.write_book(
        tmp_path / "in", trades=[trade(f"T{i}", i, region=f"R{i}") for i in range(40)]
    )
    run = daily_run.run_daily(
        spark, book, str(tmp_path / "out"), model=lambda prompt: prompt
    )
    assert run.commentary.count("region_total") == 40 and "2021-07" in run.commentary
