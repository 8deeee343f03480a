"""Tests for language identification, using three synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from settlebook.llm.language import viterbi_decode, fit_languages, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)

SYLLABLES = {
    "soft": ["la", "mi", "ne", "so", "ta", "ré"],
    "hard": ["krz", "ne", "ock", "ta", "pf", "ung"],
    "east": ["да", "ко", "ми", "ну", "ст", "ре"],
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(language, seed, num_words=30):
    return " ".join(generate_words(seed, num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "soft"), ("", "hard"), (generate_text("soft", 1), None)]
    return fit_languages(
        with_conflicting_columns(
            create_df(spark, [(n, *row) for n, row in enumerate(rows)], LABELLED_SCHEMA)
        )
    )


def test_viterbi_matches_brute_force():
    scores = np.random.default_rng(0).normal(size=(40, 3)) * 2
    scores[::7, 1] = -np.inf
    offsets = np.array([0, 0, 1, 8, 8, 13, 20, 27, 33, 40, 40])
    decoded = viterbi_decode(scores, offsets, 1.5)
    for start, stop in pairwise(offsets):
        path_scores = {
            path: sum(scores[start + i, label] for i, label in enumerate(path))
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(decoded[start:stop]) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("stride", [1, 7, 256])
@pytest.mark.parametrize("evidence", [0.01, 1, 10])
def test_strided_viterbi_matches_sequential_decoding(stride, evidence):
    def decode_sequentially(scores):
        path_scores, backpointers = np.zeros(3), []
        for word_scores in scores:
            candidate_scores = path_scores - 4.0 * (1 - np.eye(3))
            backpointers.append(candidate_scores.argmax(axis=1))
            path_scores = candidate_scores.max(axis=1) + word_scores
        path = [path_scores.argmax()]
        for previous_labels in backpointers[:0:-1]:
            path.append(previous_labels[path[-1]])
        return path[::-1]

    scores = np.random.default_rng(1).normal(size=(2000, 3)) * evidence
    offsets = np.array([0, 1, 700, 2000])
    scores[::450, 1] = -np.inf
    expected = [
        label
        for start, stop in pairwise(offsets)
        for label in decode_sequentially(scores[start:stop])
    ]
    assert viterbi_decode(scores, offsets, 4.0, stride).tolist() == expected


def test_identifies_language_of_held_out_texts(spark, profiles):
    languages = list(SYLLABLES) * 20
    texts = [
        generate_text(language, 100 + seed, 8)
        for seed, language in enumerate(languages)
    ]
    rows = identify_languages(documents(spark, texts), profiles).collect()
    assert [row.lang_pred for row in rows] == languages
    assert all(0.9 < row.lang_score <= 1 for row in rows)


def test_spans_split_on_passages_and_script_changes_but_not_same_script_loanwords(
    spark, profiles
):
    parts = [
        ("soft", generate_text("soft", 201, 60)),
        ("hard", generate_text("hard", 202, 15)),
        ("east", "да"),
    ]
    texts = [
        "  " + "\n😀 ".join(part for _, part in parts),
        f"{generate_text('soft', 203)} ock {generate_text('soft', 204)}",
    ]
    mixed_row, loanword_row = identify_languages(
        documents(spark, texts), profiles
    ).collect()
    assert [
        (span.lang, mixed_row.text[span.start : span.end].strip("\n😀 "))
        for span in mixed_row.lang_spans
    ] == parts
    assert mixed_row.lang_pred == "soft" and 0.6 < mixed_row.lang_score < 0.9
    assert loanword_row.lang_spans == [("soft", 0, len(loanword_row.text))]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "12 + 3 😀", (None, "漢字")])
    )
    rows = identify_languages(docs_df, profiles).collect()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score, row.lang_spans) == ("und", 0, [])
    assert_other_columns_preserved(rows[0], "lang_pred", "lang_score")
    empty_texts_df = identify_languages(documents(spark, [None, ""]), profiles)
    assert [row.lang_pred for row in empty_texts_df.collect()] == ["und"] * 2


def test_tolerates_invalid_utf8(spark, profiles):
    # The first byte is deliberately invalid UTF-8.
    docs_df = spark.range(1).selectExpr(
        f"concat(string(unhex('FF20')), '{generate_text('hard', 300)}') AS text"
    )
    assert identify_languages(docs_df, profiles).first().lang_pred == "hard"


def test_language_is_undetermined_without_training_rows(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    profiles = fit_languages(empty_df)
    assert (
        identify_languages(documents(spark, ["words"]), profiles).first().lang_pred
        == "und"
    )
    assert identify_languages(empty_df, profiles).collect() == []
