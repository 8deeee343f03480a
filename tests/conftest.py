import os
import random

import pytest

from settlebook import get_session
from settlebook.plans.snapshot import take_snapshot
from settlebook.schemas import NUMBERS
from tests import awkward, books

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {"spark.driver.memory": "4g", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_book(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_book(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_book(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def snapshot_of_awkward_book(spark, awkward_book, tmp_path_factory):
    return take_snapshot(
        spark, awkward_book, str(tmp_path_factory.mktemp("snapshot"))
    ).path


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return books.write_book(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(books.TABLES, [])
    )


@pytest.fixture(scope="session")
def wordy_book(tmp_path_factory):
    """Write 1,000 trade records (10 duplicate IDs) with 1 MB of random text that resists shuffle compression."""
    rng = random.Random(0)
    trades = [
        books.trade(f"T{seq % 990}", seq, failure_reason=rng.randbytes(500).hex())
        for seq in range(1000)
    ]
    return books.write_book(tmp_path_factory.mktemp("wordy"), trades=trades)


@pytest.fixture(scope="session")
def worked_book(tmp_path_factory):
    """Write six trade records whose metrics are easy to verify by hand. The last duplicates the first trade ID."""
    columns = (
        "trade_date",
        "settlement_date",
        "counterparty_id",
        "region",
        "currency",
        *NUMBERS,
        "status",
        "sla_met",
    )
    trade_rows = [
        (
            "TX1",
            "2024-07-01",
            "2024-07-03",
            "CP1",
            "NA",
            "USD",
            100000,
            80,
            23,
            30.0,
            "Settled",
            True,
        ),
        (
            "TX2",
            "2024-07-01",
            "2024-07-03",
            "CP1",
            "NA",
            "CAD",
            200000,
            30,
            62,
            60.0,
            "Failed",
            False,
        ),
        (
            "TX3",
            "2024-07-02",
            "2024-07-04",
            "CP2",
            "EMEA",
            "EUR",
            50000,
            None,
            19,
            30.1,
            "Settled",
            False,
        ),
        (
            "TX4",
            "2024-07-05",
            "2024-07-09",
            "CP3",
            "APAC",
            "JPY",
            1000000,
            1200,
            95,
            28.0,
            "Settled",
            True,
        ),
        (
            "TX5",
            "2024-09-05",
            "2024-09-09",
            "CP2",
            "EMEA",
            "GBP",
            62500,
            50,
            20,
            None,
            "Settled",
            True,
        ),
        (
            "TX1",
            "2024-07-01",
            "2024-07-03",
            "CP1",
            "NA",
            "USD",
            100000,
            999,
            23,
            30.0,
            "Settled",
            True,
        ),
    ]
    return books.write_book(
        tmp_path_factory.mktemp("worked"),
        trades=[
            books.trade(trade_id, seq, **dict(zip(columns, row)))
            for seq, (trade_id, *row) in enumerate(trade_rows)
        ],
        counterparties=[
            books.counterparty("CP1", "Low", "2024-04-02"),
            books.counterparty("CP2", "High", "2024-04-04"),
            books.counterparty("CP3", "Medium", "2024-08-01"),
        ],
    )
