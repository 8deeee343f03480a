from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from settlebook.models import queries
from settlebook.sql_fragments import FIRST_DELIVERIES, KPI_TRADES
from tests import books
from tests.books import trade
from tests.compare import REFERENCE_SQL, assert_same_rows, collect_by_key, run_sql

RECENT_DECIDED_TRADES = f"""
    SELECT transaction_id, trade_date, status = 'Failed', list_position(['Medium', 'High'], risk_rating)
    FROM {KPI_TRADES} JOIN counterparties USING (counterparty_id)
    WHERE status IN ('Settled', 'Failed') QUALIFY max(trade_date) OVER () - trade_date < 180"""


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@pytest.mark.parametrize("book", ["medium_book", "large_book"])
def test_failure_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, request, book
):
    book_dir = request.getfixturevalue(book)
    predictions = collect_by_key(
        queries.failure_model(spark, book_dir), "transaction_id"
    )
    trade_ids, _, labels, ratings = zip(*run_sql(book_dir, RECENT_DECIDED_TRADES))
    probabilities = [
        predictions[trade_id].failure_probability for trade_id in trade_ids
    ]

    assert len(predictions) == len(trade_ids)
    auc, baseline_auc = (
        area_under_roc(scores, labels)
        for scores in (probabilities, [r or 0 for r in ratings])
    )
    assert auc >= 0.6 and auc > baseline_auc
    if sum(labels) >= 2000:
        assert auc >= baseline_auc + 0.03
    assert 0.7 <= np.mean(probabilities) / np.mean(labels) <= 1.3


@pytest.mark.parametrize("book", ["awkward_book", "worked_book", "empty_book"])
def test_failure_model_scores_all_recent_settled_or_failed_trades(spark, request, book):
    book_dir = request.getfixturevalue(book)
    predictions = queries.failure_model(spark, book_dir).collect()
    assert_same_rows(
        [row[:3] for row in predictions],
        [row[:3] for row in run_sql(book_dir, RECENT_DECIDED_TRADES)],
    )
    assert all(0 <= row.failure_probability <= 1 for row in predictions)


@pytest.mark.parametrize(
    "past_statuses", [["Settled"] * 9 + ["Failed"], ["Settled"] * 10]
)
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, past_statuses):
    max_date = books.day("2022-06-30")
    training = [
        trade(f"P{i}", i, trade_date=max_date - timedelta(180), status=s)
        for i, s in enumerate(past_statuses)
    ]
    holdout = [
        trade(
            f"R{age}", 100 + age, trade_date=max_date - timedelta(age), status="Failed"
        )
        for age in (0, 179)
    ]
    predictions = queries.failure_model(
        spark, books.write_book(tmp_path, trades=training + holdout)
    ).collect()
    training_failure_rate = past_statuses.count("Failed") / 10
    assert [row.failure_probability for row in predictions] == pytest.approx(
        [training_failure_rate] * 2, abs=0.01
    )


def test_failure_model_scores_trades_after_session_uses_observation(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    training = [
        trade(f"P{i}", i, status=status)
        for i, status in enumerate(["Settled"] * 3 + ["Failed"])
    ]
    book = books.write_book(
        tmp_path, trades=[*training, trade("R", 9, trade_date="2022-06-30")]
    )
    [prediction] = queries.failure_model(session, book).collect()
    assert prediction.failure_probability == pytest.approx(0.25, abs=0.01)


@pytest.mark.parametrize("book", ["medium_book", "awkward_book"])
def test_processing_time_coefficients_match_numpy(spark, request, book):
    book_dir = request.getfixturevalue(book)
    fits = collect_by_key(queries.processing_time_model(spark, book_dir), "asset_class")
    groups = run_sql(
        book_dir,
        f"""SELECT asset_class, list([1, ln(1 + trade_value), (status = 'Failed')::INT]), list(processing_time::DOUBLE)
        FROM {FIRST_DELIVERIES} WHERE processing_time IS NOT NULL AND trade_value >= 0
        GROUP BY 1 HAVING count(*) >= 30""",
    )
    assert len(fits) == len(groups) > 0
    for asset_class, design_matrix, processing_times in groups:
        coefficients, [squared_error], *_ = np.linalg.lstsq(
            np.array(design_matrix), np.array(processing_times)
        )
        expected = (
            len(processing_times),
            *coefficients,
            (squared_error / len(processing_times)) ** 0.5,
        )
        assert fits[asset_class][1:] == pytest.approx(expected, rel=1e-9)


def test_processing_time_coefficients_are_null_for_rank_deficient_design(
    spark, tmp_path
):
    designs = {
        "none failed": lambda i: (100 + i, "Settled"),
        "size follows outcome": lambda i: (
            (0.1, "Failed") if i % 2 else (0.3, "Settled")
        ),
        "just enough": lambda i: (
            (0.1, "Failed") if i == 0 else (0.3 + (i == 1), "Settled")
        ),
    }
    trades = [
        trade(
            f"{name}{i}",
            100 * n + i,
            asset_class=name,
            trade_value=value,
            status=status,
            processing_time=i,
        )
        for n, (name, design) in enumerate(designs.items())
        for i, (value, status) in enumerate(map(design, range(30)))
    ]
    fits = queries.processing_time_model(
        spark, books.write_book(tmp_path, trades=trades)
    ).collect()
    null_counts = {row.asset_class: row[2:].count(None) for row in fits}
    assert null_counts == {
        "none failed": 4,
        "size follows outcome": 4,
        "just enough": 0,
    }


@pytest.mark.parametrize(
    "book", ["small_book", "medium_book", "large_book", "awkward_book"]
)
def test_segmentation_converges_to_compact_clusters(spark, request, book):
    book_dir = request.getfixturevalue(book)
    rows = queries.counterparty_segments(spark, book_dir).collect()
    features = (
        "ln(1 + greatest(coalesce(total_revenue, 0), 0)), failed_trades / total_trades"
    )
    expected = run_sql(
        book_dir,
        f"SELECT counterparty_id, {features} FROM ({REFERENCE_SQL['vw_top_counterparties']})",
    )
    assert_same_rows([row[:3] for row in rows], expected)

    points, segments = np.array([row[1:3] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum() <= (points**2).sum() / 2
    )


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ([], []),
        ([5], [0]),
        ([5, 5, 900], [0, 0, 1]),
        ([1] * 300 + [2, 3, 10**9], [0] * 300 + [1, 2, 3]),
    ],
)
def test_up_to_k_distinct_points_get_separate_segments(
    spark, tmp_path, revenues, expected
):
    counterparty_ids = [f"C{i:03}" for i in range(len(revenues))]
    trades = [
        trade(key, i, counterparty_id=key, revenue=revenues[i])
        for i, key in enumerate(counterparty_ids)
    ]
    book = books.write_book(
        tmp_path,
        trades=trades,
        counterparties=map(books.counterparty, counterparty_ids),
    )
    assert [
        row.segment
        for row in sorted(queries.counterparty_segments(spark, book).collect())
    ] == expected
