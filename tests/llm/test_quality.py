from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm.quality import evaluate_quality
from settlebook.llm.robust_scatter import RobustScatter, chi_squared_quantile
from settlebook.llm.text_statistics import text_statistics
from tests.compare import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    format_paragraphs,
    generate_words,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
    }


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "B ", *"\n\n\r\t\x0b\x00 #|É😀"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_statistics_match_reference_implementation(texts):
    assert text_statistics(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
        map(plain_statistics, texts)
    )


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.975, 8) == pytest.approx(17.535, abs=1e-3)
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 4000).tolist()
    outliers = rng.normal([4, -1], 0.1, (1000, 2)).tolist()
    rows = [("pure", *point) for point in inliers] + [
        ("mixed", *point) for point in inliers + outliers
    ]
    points_df = create_df(
        spark, [*rows, ("single", 3.0, 3.0)], "group string, x double, y double"
    )
    fits = collect_by_key(
        RobustScatter({"x": 0.01, "y": 0.01}, tolerance=0.005).fit(points_df), "group"
    )
    pure_fit, mixed_fit = fits["pure"], fits["mixed"]
    assert (pure_fit.precision_0_0, pure_fit.precision_0_1) == pytest.approx(
        (1 / 0.36, -0.8 / 0.36), rel=0.1
    )
    assert (mixed_fit.mean_0, mixed_fit.mean_1, mixed_fit.n_rows) == pytest.approx(
        (1, 2, 5000), abs=0.08
    )
    assert mixed_fit.precision_0_1 / mixed_fit.precision_0_0 == pytest.approx(
        -0.8, abs=0.05
    )
    assert fits["single"].precision_0_0 == pytest.approx(1e4)


def test_uses_per_source_baseline_with_language_fallback_for_rare_sources(spark):
    def generate_prose(seed):
        return format_paragraphs(generate_words(seed, 100 + seed % 200))

    def generate_tabular_text(seed):
        return generate_prose(seed).replace(" ", " | ")

    cases = [
        *((generate_prose(seed), "en", "news", True) for seed in range(300)),
        *((generate_tabular_text(seed), "en", None, True) for seed in range(60)),
        (generate_tabular_text(1), "en", "news", False),
        (generate_tabular_text(1), "en", "news", False),
        (generate_prose(1).upper(), "en", "news", False),
        (generate_prose(2), "en", "rare", True),
        (generate_tabular_text(2), "en", "rare", False),
        (generate_prose(3), None, None, True),
        (format_paragraphs(generate_words(4, 49)), "en", "news", False),
        (format_paragraphs(generate_words(4, 50)), "en", "news", True),
        *((text, "en", "odd", False) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id or None, *row[:3]) for doc_id, row in enumerate(cases)]
    results = (
        evaluate_quality(
            with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [row[3] for row in cases]
    assert all((row.distance is None) == row.base_failed for row in results)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_keeps_no_documents_for_empty_or_null_input(spark, rows):
    assert [
        row.kept
        for row in evaluate_quality(create_df(spark, rows, DOCUMENTS_SCHEMA)).collect()
    ] == [False] * len(rows)
