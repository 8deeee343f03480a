"""All insults and surrounding texts are synthetic test data."""

import json
import math
import random
from collections import Counter
from dataclasses import asdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm.frames import sample_by_label
from settlebook.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, Landmarks
from settlebook.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    create_df,
    format_paragraphs,
    generate_words,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "blockhead", "dimwitted", "scoundrel"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_words(seed, *extra_words, length=80):
    words = generate_words(seed, length)
    rng = random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(length), word)
    return format_paragraphs(words)


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        generate_text_with_words(
            seed, *random.Random(seed).choices(INSULTS, k=1 + seed % 3)
        )
        for seed in range(60)
    ]
    clean = [generate_text_with_words(seed) for seed in range(100, 300)]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(267)] + [
        (0, 1),
        (None, 1),
        (70, None),
    ]
    docs = with_conflicting_columns(documents(spark, toxic + clean + EDGE_CASE_TEXTS))
    return fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))


def test_kernel_matches_reference_implementation():
    def featurize(word):
        weights = Counter()
        for i, j, k in combinations(range(len(word) + 2), 3):
            if k - i - 2 <= MAX_SKIPPED:
                weights[tuple(f" {word} "[pos] for pos in (i, j, k))] += DECAY ** (
                    k - i - 2
                )
        return Counter(
            {
                key: weight / math.hypot(*weights.values())
                for key, weight in weights.items()
            }
        )

    words = ["nitwit", "nitxwit", "banana", "a", "ñ😀ß", "twin"]
    expected = [
        [
            sum(w * featurize(b)[key] for key, w in featurize(a).items()) ** DEGREE
            for b in words
        ]
        for a in words
    ]
    landmarks = Landmarks(pa.array(words))
    kernel = np.vstack(list(landmarks.kernel(pa.array(words))))
    embeddings = kernel @ landmarks.nystrom_map()
    assert np.allclose(kernel, expected, atol=1e-6) and np.allclose(
        embeddings @ embeddings.T, expected, atol=1e-5
    )


def test_classifies_held_out_texts_regardless_of_length(model):
    scorer = ToxicityModel(**json.loads(json.dumps(asdict(model)))).scorer()
    assert (
        scorer(
            pa.array(
                [
                    generate_text_with_words(1000 + seed, INSULTS[seed % 4])
                    for seed in range(40)
                ]
            )
        ).min()
        > 0.5
    )
    assert (
        scorer(
            pa.array([generate_text_with_words(2000 + seed) for seed in range(100)])
        ).max()
        < 0.5
    )
    long_text = generate_text_with_words(5, length=50_000)
    clean_score, toxic_suffix_score = scorer(
        pa.array([long_text, f"{long_text} Nitwit! Scoundrel!"])
    )
    assert clean_score < 0.5 < toxic_suffix_score


@pytest.mark.parametrize(
    "disguised",
    [
        ("blockxhead", "scoundrrel"),
        ("N.I.T.W.I.T", "dim-witted"),
        ("n i t w i t", "b l o c k h e a d"),
    ],
)
def test_detects_obfuscated_insults(model, disguised):
    assert (
        model.scorer()(pa.array([generate_text_with_words(3000, *disguised)]))[0] > 0.5
    )


def test_edge_case_rows_score_low_and_are_not_dropped(spark, model):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, (None, generate_text_with_words(1, *INSULTS))]
        )
    )
    rows = score_toxicity(docs, model).collect()
    assert (
        all(0 <= row.toxicity <= 1 for row in rows)
        and rows[0].toxicity == rows[1].toxicity
    )
    assert_other_columns_preserved(rows[0], "toxicity")
    assert [row.text for row in drop_toxic(docs, model).collect()] == EDGE_CASE_TEXTS
    assert drop_toxic(documents(spark, [None, ""]), model).count() == 2
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 0), (2, 1)], [(0, 0), (1, 1)]]
)
def test_uninformative_labels_produce_constant_scores(spark, labels):
    docs = documents(spark, ["some words", "words some", ""])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert len({row.toxicity for row in scored_df.collect()}) == 1


def test_training_sample_respects_row_and_text_size_limits(spark):
    docs = documents(spark, ["x" * (100 if i % 2 else 1) for i in range(400)])
    sample_df = sample_by_label(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), 20, 550
    )
    assert Counter(row.label for row in sample_df.collect()) == {0: 20, 1: 5}


def test_long_texts_do_not_exhaust_sample_budget(spark):
    docs = documents(spark, ["x" * (990 if i % 2 else 10) for i in range(100)])
    sample_df = sample_by_label(
        docs, docs.selectExpr("doc_id", "0 AS label"), 100, 1000
    )
    assert [len(row.text) for row in sample_df.collect()] == [10] * 50
