import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from settlebook.llm.katz import KatzModel, PartitionConfig, fit_and_score
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

SMALL_TASK_SIZING = PartitionConfig(block_bytes=4000, shard_tokens=9000)
START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.spectrum = Counter(
            (len(context), r)
            for context, counts in self.after.items()
            for r in counts.values()
        )
        self.probability = cache(self.probability)

    def events(self, text):
        tokens = [*[START] * (self.order - 1), *split_words(text, lower=True), END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def discounted(self, context, r):
        n = [self.spectrum[len(context), count] for count in range(7)]
        if r > 5 or n[1] in (0, 6 * n[6]):
            return r
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return r * ratio if 0 < ratio <= 1 else r

    def probability(self, context, word):
        if context not in self.after:
            return self.probability(context[1:], word)
        discounted_counts = {
            w: self.discounted(context, r) for w, r in self.after[context].items()
        }
        total = self.after[context].total() + (discounted_counts == self.after[context])
        if word in discounted_counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass / (len(discounted_counts) + 1)
        return (
            backoff_mass
            * self.probability(context[1:], word)
            / (1 - sum(self.probability(context[1:], w) for w in discounted_counts))
        )

    def row(self, doc_id, text):
        ngrams = self.events(text)
        unigrams = self.after[()]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        base_score = sum(
            math.log10((unigrams[word] + 1) / smoothed_total) for _, word in ngrams
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(word in unigrams for _, word in ngrams),
            base_score,
            score,
        )


def generate_zipf_texts(count):
    rng = random.Random(0)
    return [
        " ".join(f"W{int(rng.paretovariate(0.45))}" for _ in range(i % 50))
        for i in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    texts = [*EDGE_CASE_TEXTS, "</s> <s>", *generate_zipf_texts(300)]
    reference = ReferenceKatzModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], order
    )
    docs_df = with_conflicting_columns(documents(spark, texts))
    _, scores_df = fit_and_score(
        docs_df, col("doc_id") % 4 != 0, order, SMALL_TASK_SIZING
    )
    assert_same_rows(
        scores_df.collect(), [reference.row(*doc) for doc in enumerate(texts)]
    )

    vocab = reference.after[()]
    for context in list(reference.after)[:12]:
        oov_mass = (len(vocab) + 1) * reference.probability(context, UNKNOWN)
        assert oov_mass + sum(
            reference.probability(context, word) for word in vocab
        ) == pytest.approx(1, abs=1e-9)


def test_saved_model_scores_new_documents_with_multi_hop_routing(spark, tmp_path):
    train_texts = generate_zipf_texts(200)
    new_texts = [*EDGE_CASE_TEXTS, "w1 w2 never w1", *generate_zipf_texts(260)[180:]]
    model, _ = fit_and_score(
        documents(spark, train_texts),
        lit(True),
        3,
        PartitionConfig(4000, 700, hop_bits=2),
    )
    model.save(str(tmp_path / "model"))
    model = KatzModel.load(spark, str(tmp_path / "model"))
    scores_df = model.score(
        documents(spark, new_texts), PartitionConfig(4000, 3000, hop_bits=1)
    )
    reference = ReferenceKatzModel(train_texts, 3)
    assert_same_rows(
        scores_df.collect(), [reference.row(*doc) for doc in enumerate(new_texts)]
    )


def test_scores_are_zero_without_training_rows(spark):
    _, scores_df = fit_and_score(
        documents(spark, [(None, "a b"), (1, None), (1, None)]), col("doc_id") > 1
    )
    assert_same_rows(
        scores_df.collect(),
        [(None, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)],
    )
    assert fit_and_score(documents(spark, []), lit(True))[1].collect() == []
