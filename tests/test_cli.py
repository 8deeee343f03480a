import re
from pathlib import Path

import pytest

from settlebook.cli import main
from tests import books
from tests.books import trade
from tests.compare import QUERIES


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_query_parameters_are_exposed_as_cli_options(spark, worked_book, capsys):
    assert (
        main(
            [
                "sliced_scorecard",
                worked_book,
                "--end",
                "2024-12-31",
                "--regions",
                "EMEA",
                "LATAM",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Tuesday" in stdout and "APAC" not in stdout


def test_result_is_written_only_to_new_directory(spark, worked_book, tmp_path):
    command = [
        "top_counterparties",
        worked_book,
        "--count",
        "1",
        "--csv",
        "--out",
        str(tmp_path / "top"),
    ]
    assert [main(command), main(command)] == [0, 1]
    [output_file] = (tmp_path / "top").glob("*.csv")
    assert output_file.read_text().splitlines()[1:] == [
        "1,CP3,Firm CP3,NA,Medium,1,1200.00"
    ]


def test_daily_run_returns_nonzero_exit_code_on_failure(spark, tmp_path):
    book = books.write_book(tmp_path / "in", trades=[trade("T1", 1, currency="SEK")])
    assert (
        main(["daily_briefing_run", book, "--destination", str(tmp_path / "out")]) == 1
    )


@pytest.mark.parametrize("name", ["daily_briefing_run"])
def test_job_requires_destination(worked_book, capsys, name):
    with pytest.raises(SystemExit, match="2"):
        main([name, worked_book])
    assert "is required" in capsys.readouterr().err


def test_slicers_are_exposed_as_cli_options(spark, worked_book, capsys):
    assert main(["region_mix", worked_book, "--start", "2024-07-03"]) == 0
    stdout = capsys.readouterr().out
    assert "APAC" in stdout and "NA" not in stdout
