import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm.components import connected_components
from settlebook.llm.minhash import MinHash
from settlebook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.sessions import LARGE_DATA_SETTINGS, with_settings


def brute_force_clusters(texts, shingle_size):
    words = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
            if w
        }
        for w in words
    ]
    labels = list(range(len(texts)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if first and 100 * len(first & second) >= 80 * len(first | second):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(words, num_edits, rng):
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def generate_near_duplicate_texts():
    """Generate variants above and below the Jaccard threshold, a pair exactly at it, an edit chain and edge cases."""
    rng = random.Random(0)
    original = generate_words(1, 100)
    chain = [generate_words(2, 100)]
    variants = [
        replace_random_words(original, rng.randint(0, 8), rng) for _ in range(120)
    ]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 4, rng))
    texts = [
        *map(" ".join, variants + chain),
        "a b c d e",
        "A B\tC D E F",
        "p q r s",
        "p q r s t",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_size, settings", [(512, {}), (8, LARGE_DATA_SETTINGS)])
def test_groups_match_brute_force(spark, block_size, settings):
    texts = generate_near_duplicate_texts()
    with with_settings(spark, settings):
        groups = near_duplicate_groups(
            documents(spark, texts), MinHash(2), block_size
        ).collect()
    assert sorted(groups) == brute_force_clusters(texts, 2)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = " ".join(generate_words(3, 200))
    rows = [
        (7, text),
        (5, text + " more"),
        (5, text + " more"),
        (9, text),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (3, "one version"), (3, "another")])
    )
    deduplicated_rows = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated_rows] == [None, 1, 2, 3, 5]
    assert_other_columns_preserved(deduplicated_rows[-1])


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)

    def estimate_candidate_similarities(num_shared):
        texts = [
            " ".join(
                f"{pair}.{word}"
                for word in [*range(num_shared), *range(num_shared + side, 100, 2)]
            )
            for pair in range(2000)
            for side in (0, 1)
        ]
        shingles, offsets = minhash.shingle_sets(pa.array(texts))
        signatures = minhash.signatures(shingles, offsets)
        pairs, match_counts = minhash.survivors(
            signatures, np.diff(offsets), np.arange(4000).reshape(-1, 2)
        )
        return (
            match_counts[minhash.first_shared_band(signatures, pairs) < minhash.bands]
            / minhash.hashes
        )

    estimates_at_threshold = estimate_candidate_similarities(80)
    assert len(estimates_at_threshold) == 2000
    assert estimates_at_threshold.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates_at_threshold.std() == pytest.approx(
        (0.8 * 0.2 / minhash.hashes) ** 0.5, rel=0.1
    )
    assert len(estimate_candidate_similarities(50)) == 0
    assert (
        MinHash(miss_probability=0.01).least_agreements[0]
        > minhash.least_agreements[0]
        > 0
    )


def test_finds_chain_and_star_components_over_multiple_contractions(spark):
    edges = [(n, n + 1) for n in range(200)] + [
        (5000, leaf) for leaf in range(1000, 1300)
    ]
    components_df = connected_components(
        create_df(spark, edges, "left long, right long"), links_per_task=40
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(201), 0
    ) | dict.fromkeys([5000, *range(1000, 1300)], 1000)
