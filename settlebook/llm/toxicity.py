"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of :mod:`settlebook.llm.string_kernel` over their distinct words.
It is approximated with Nystrom landmarks (Williams and Seeger 2001), so a sentence's margin is a sum of per-word
contributions, and each distinct word is evaluated against the landmarks only once per task.

A labelled text may be one sentence or a whole document. Every sentence of a clean text is clean, but only some
sentences of a toxic text may be toxic. Training therefore uses multiple-instance learning, alternating between
fitting the SVM and selecting the toxic sentences (Andrews, Tsochantaridis and Hofmann 2003). Logistic regression
then calibrates a text's margins into its score.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from settlebook.llm.arrays import (
    lengths_to_bounds,
    run_indices,
    concat_ranges,
    reduce_runs,
    run_bounds,
)
from settlebook.llm.frames import sample_by_label
from settlebook.llm.string_kernel import Landmarks
from settlebook.llm.tasks import map_batches, apply_text_udf
from settlebook.llm.words import WordCache, Words, string_lengths, matches_regex

THRESHOLD = 0.5

_MAX_SENTENCE_LENGTH = 40
_SPACED_LETTERS = 4
_STEM_LENGTHS = (4, 5, 6, 7, 100)
_TRAINING_ROUNDS = 3
_SENTENCES_PER_CLASS = 4000
_SVM_COST = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters, stored as built-in types so they serialise to JSON via ``dataclasses.asdict``."""

    landmarks: list[str]
    weights: list[float]
    bias: float
    calibration: list[float]

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that scores texts and caches per-word contributions across calls."""

        def compute_contributions(words: pa.Array) -> pa.Array:
            landmarks = Landmarks(pa.array(self.landmarks, pa.string()))
            return pa.array(landmarks.weighted_sums(words, np.array(self.weights)))

        def score_texts(texts: pa.Array) -> np.ndarray:
            sentences = _Sentences.of(texts)
            margins = (
                sentences.sums(
                    contribution_cache(sentences.words.vocabulary).to_numpy()
                )
                + self.bias
            )
            return _sigmoid(
                _aggregate_margins(margins, sentences.by_text) @ self.calibration
            )

        contribution_cache = WordCache(compute_contributions)
        return score_texts


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 512,
    rows_per_label: int = 2000,
    bytes_per_label: int = 4 * 2**20,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), using only their text.

    A single task fits the model on a sample of whole texts, capped at ``rows_per_label`` rows and
    ``bytes_per_label`` bytes per class. If either class is missing, the model returns a constant score.
    """
    labels = labels.selectExpr("doc_id", "CAST(toxic AS int) AS label").where(
        "label IN (0, 1)"
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sample = (
                pa.Table.from_batches(batches)
                .group_by("text")
                .aggregate([("label", "max")])
                .sort_by("text")
            )
            model = _fit(
                sample["text"].combine_chunks(),
                sample["label_max"].to_numpy() == 1,
                landmarks,
            )
            yield pa.record_batch({"model": [json.dumps(asdict(model))]})

    sample = sample_by_label(docs, labels, rows_per_label, bytes_per_label)
    model_rows = map_batches(
        sample.repartition(1), fit_partition, "model string"
    ).collect()
    return (
        ToxicityModel(**json.loads(model_rows[0].model))
        if model_rows
        else _build_constant_model(toxic=False)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1, without a shuffle.

    All rows and other columns are preserved. The score depends only on the row's full text, so duplicate texts
    get equal scores. A null text is treated as empty, which scores as low as a text of clearly clean sentences.
    """
    return docs.withColumn("toxicity", _toxicity_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(_toxicity_column(docs, model) < threshold)


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(
        docs, lambda texts, scorer: pa.array(scorer(texts)), "double", model.scorer
    )


@dataclass(frozen=True)
class _Sentences:
    """``words`` holds the distinct words of each sentence, and ``by_text`` the bounds of each text's sentences."""

    words: Words
    by_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Sentences:
        raw = Words.split(texts)
        sentence_ends = (
            np.flatnonzero(matches_regex(raw.vocabulary, r"\pL.+[.!?]$")[raw.codes]) + 1
        )
        bounds = np.union1d(sentence_ends, raw.bounds)
        chunk_counts = -(-np.diff(bounds) // _MAX_SENTENCE_LENGTH)
        bounds = np.append(
            np.repeat(bounds[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * _MAX_SENTENCE_LENGTH,
            len(raw.codes),
        )

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw.vocabulary), r"[^\pL\pN]+", ""
        )
        words = _join_spaced_letters(
            Words(raw.vocabulary, raw.codes, bounds).respelled(normalized)
        )
        return cls(words.distinct(), np.searchsorted(bounds, raw.bounds))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, word_values[self.words.codes], self.words.bounds)

    def kernel(self, sentence_indices: np.ndarray, landmarks: Landmarks) -> np.ndarray:
        """Compute the kernel matrix between the selected sentences and the landmarks."""
        counts = self.words.counts[sentence_indices]
        unique_codes, codes = np.unique(
            self.words.codes[
                concat_ranges(self.words.bounds[sentence_indices], counts)
            ],
            return_inverse=True,
        )
        word_kernel = np.vstack(
            list(landmarks.kernel(self.words.vocabulary.take(unique_codes)))
        )
        return np.array(
            [
                word_kernel[sentence].sum(axis=0)
                for sentence in np.split(codes, lengths_to_bounds(counts)[1:-1])
            ]
        )


def _join_spaced_letters(words: Words) -> Words:
    """Join runs of single characters, such as ``i d i o t``, into words."""
    is_letter = (string_lengths(words.vocabulary) == 1)[words.codes]
    runs = run_bounds(is_letter, run_indices(words.bounds))
    spaced_runs = np.flatnonzero(
        is_letter[runs[:-1]] & (np.diff(runs) >= _SPACED_LETTERS)
    )
    if not len(spaced_runs):
        return words
    lengths = np.diff(runs)[spaced_runs]
    codes = words.codes.copy()
    letter_positions = concat_ranges(runs[spaced_runs], lengths)
    letter_lists = pa.ListArray.from_arrays(
        lengths_to_bounds(lengths).astype(np.int32),
        words.vocabulary.take(codes[letter_positions]),
    )
    codes[letter_positions] = len(words.vocabulary) + run_indices(
        lengths_to_bounds(lengths)
    )
    vocabulary = pa.concat_arrays([words.vocabulary, pc.binary_join(letter_lists, "")])
    return Words(vocabulary, codes, words.bounds).respelled(vocabulary)


def _fit(texts: pa.Array, is_toxic: np.ndarray, landmark_count: int) -> ToxicityModel:
    sentences = _Sentences.of(texts)
    vocabulary = sentences.words.vocabulary
    text_indices = run_indices(sentences.by_text)
    text_words = Words(
        vocabulary, sentences.words.codes, sentences.words.bounds[sentences.by_text]
    ).distinct()
    toxic_doc_freq = np.bincount(
        text_words.codes, is_toxic[run_indices(text_words.bounds)], len(vocabulary)
    )
    clean_doc_freq = (
        np.bincount(text_words.codes, minlength=len(vocabulary)) - toxic_doc_freq
    )
    if not (toxic_doc_freq.any() and clean_doc_freq.any()):
        return _build_constant_model(toxic=is_toxic.all())

    landmark_codes = _select_discriminative_words(
        vocabulary, toxic_doc_freq, clean_doc_freq, landmark_count // 2
    )
    contributions = 2.0 * np.isin(np.arange(len(vocabulary)), landmark_codes)
    bias = -1.0
    rng = np.random.default_rng(0)
    clean_sentences = rng.permutation(np.flatnonzero(~is_toxic[text_indices]))
    negatives = clean_sentences[:0]
    for _ in range(_TRAINING_ROUNDS):
        margins = sentences.sums(contributions) + bias
        is_max_margin = (
            margins == reduce_runs(np.maximum, margins, sentences.by_text)[text_indices]
        )
        positives = np.flatnonzero(
            is_toxic[text_indices] & ((margins > 0) | is_max_margin & (margins > -0.5))
        )
        positives = rng.permutation(positives)[:_SENTENCES_PER_CLASS]

        # Mine hard negatives: clean words and sentences that resemble toxic ones refine the decision boundary.
        if not len(negatives):
            contributions = Landmarks(vocabulary.take(landmark_codes)).weighted_sums(
                vocabulary, np.ones(len(landmark_codes))
            )
            margins = sentences.sums(contributions)
            negatives = clean_sentences[: _SENTENCES_PER_CLASS // 2]
        clean_codes = np.setdiff1d(np.flatnonzero(clean_doc_freq), landmark_codes)
        landmark_codes = np.append(
            landmark_codes,
            _top_k(
                clean_codes, contributions, landmark_count // (2 * _TRAINING_ROUNDS)
            ),
        )
        negatives = np.union1d(
            negatives,
            _top_k(clean_sentences, margins, _SENTENCES_PER_CLASS // _TRAINING_ROUNDS),
        )

        landmarks = Landmarks(vocabulary.take(landmark_codes))
        projection = landmarks.nystrom_map()
        features = (
            sentences.kernel(np.append(positives, negatives), landmarks) @ projection
        )
        svm_weights, bias = _fit_svm(
            features, np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        )
        weights = projection @ svm_weights
        contributions = landmarks.weighted_sums(vocabulary, weights)

    calibration = _fit_logistic_regression(
        _aggregate_margins(sentences.sums(contributions) + bias, sentences.by_text),
        is_toxic,
    )
    return ToxicityModel(
        landmarks.words.to_pylist(), weights.tolist(), bias, calibration.tolist()
    )


def _build_constant_model(toxic: bool) -> ToxicityModel:
    return ToxicityModel([], [], -1.0, [0.0, 0.0, 0.0, 3.0 if toxic else -3.0])


def _top_k(candidates: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _select_discriminative_words(
    vocabulary: pa.Array,
    toxic_doc_freq: np.ndarray,
    clean_doc_freq: np.ndarray,
    max_words: int,
) -> np.ndarray:
    """Return the codes of words whose full form or stem is significantly more than 3x as common in toxic texts."""
    null_rate = (
        3 * toxic_doc_freq.sum() / (3 * toxic_doc_freq.sum() + clean_doc_freq.sum())
    )

    def log_likelihood_ratio(stem_length: int) -> np.ndarray:
        stems = (
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic_counts = np.bincount(stems, toxic_doc_freq) + 1e-9
        clean_counts = np.bincount(stems, clean_doc_freq) + 1e-9
        observed_rate = toxic_counts / (toxic_counts + clean_counts)
        llr = toxic_counts * np.log(observed_rate / null_rate) + clean_counts * np.log(
            (1 - observed_rate) / (1 - null_rate)
        )
        return (np.sign(observed_rate - null_rate) * llr)[stems]

    *stem_llrs, word_llr = map(log_likelihood_ratio, _STEM_LENGTHS)
    scores = np.where(
        (toxic_doc_freq > 0) & (word_llr > 0),
        np.max([*stem_llrs, word_llr], axis=0),
        word_llr.clip(max=0),
    )
    is_significant = scores >= min(
        np.log(len(vocabulary)) - 3, scores.max() / 2, scores.max()
    )
    return _top_k(np.flatnonzero(is_significant), word_llr, max_words)


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimise the regularised squared hinge loss by Newton's method in the primal (Chapelle 2007)."""
    signed_features = (
        np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / _SVM_COST
            + ((1 - signed_features @ weights).clip(min=0) ** 2).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(50):
        support = signed_features[signed_features @ weights < 1]
        target = np.linalg.solve(
            support.T @ support + np.eye(len(weights)) / _SVM_COST, support.sum(axis=0)
        )
        prev_loss, weights = loss(weights), min(
            (weights + (target - weights) / 2**k for k in range(5)), key=loss
        )
        if loss(weights) > prev_loss * (1 - 1e-3):
            break
    return weights[:-1], float(weights[-1])


def _aggregate_margins(margins: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Build each text's calibration features from its max, total and mean excess margin, plus an intercept term."""
    excess = (margins + 0.5).clip(min=0)
    total = reduce_runs(np.add, excess, text_bounds)
    max_excess = reduce_runs(np.maximum, excess, text_bounds).clip(max=1.5)
    return np.column_stack(
        [
            max_excess,
            np.log1p(total),
            np.sqrt(total / (np.diff(text_bounds) + 1)),
            np.ones(len(total)),
        ]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.05
    for _ in range(30):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - l2_penalty * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
