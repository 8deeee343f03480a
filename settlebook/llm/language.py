"""Span-level language identification.

Each word's Unicode script restricts its candidate languages, which are scored with naive Bayes over character
n-grams. Viterbi decoding then finds the best label sequence with a fixed penalty for each language switch, so a
quoted paragraph gets its own span but a single loanword does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from settlebook.llm.arrays import (
    HASH_BASE,
    lengths_to_bounds,
    run_indices,
    reduce_runs,
    run_bounds,
    complete_windows,
    window_hashes,
)
from settlebook.llm.frames import sample_by_label, with_struct_fields
from settlebook.llm.tasks import SLICE_BYTES, map_groups, apply_text_udf, record
from settlebook.llm.words import Words, code_points, pad_words, string_lengths

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# Main Unicode blocks for each script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
_SCRIPTS = len(SCRIPT_RANGES) + 2
_NO_LETTER = 0
_MIN_SCRIPT_SHARE = 0.01

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_SMOOTHING = 0.01
# Cap each word's evidence against a language, since any word may be a proper name or a loanword.
_MAX_EVIDENCE_PER_WORD = 6.0
_STRIDE = 256
_RESULT_DDL = "lang_pred string, lang_score double, lang_spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-gram log frequencies (``log_shares``) and a candidate mask (``scripts``), one column per language."""

    languages: list[str]
    log_shares: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihoods relative to its best-scoring language.

        Languages excluded by script score ``-inf``. Words without letters score 0 for every language.
        """
        scores = sum(
            reduce_runs(np.add, self.log_shares[features], bounds)
            for features, bounds in _hash_ngrams(words)
        )
        scripts = _detect_scripts(words)
        # Normalize the scores, since each character is counted once per n-gram length.
        scores = np.where(self.scripts[scripts], scores / _MAX_NGRAM_LENGTH, -np.inf)
        scores -= scores.max(axis=1, keepdims=True)
        np.maximum(
            scores, -_MAX_EVIDENCE_PER_WORD, out=scores, where=np.isfinite(scores)
        )
        scores[scripts == _NO_LETTER] = 0
        return scores


def fit_languages(
    docs: DataFrame, rows_per_language: int = 2000, bytes_per_language: int = 2 * 2**20
) -> LanguageProfiles:
    """Fit language profiles from ``text`` and ``lang``, skipping rows where either column or ``doc_id`` is null.

    Each language is fitted in its own task, on a sample of untruncated texts limited to ``rows_per_language`` rows
    and ``bytes_per_language`` bytes. Each profile has a fixed size of 0.5 MB. Up to 256 languages are supported.
    """

    def fit_profile(sample: pa.Table) -> pa.Table:
        words = Words.split(sample["text"].combine_chunks())
        scripts = _detect_scripts(words.vocabulary)
        word_counts = np.bincount(words.codes, minlength=len(scripts)) * (
            scripts != _NO_LETTER
        )
        ngram_counts = sum(
            np.bincount(f, word_counts[run_indices(bounds)], 2**_FEATURE_BITS)
            for f, bounds in _hash_ngrams(words.vocabulary)
        )
        log_freqs = np.log(
            ngram_counts / max(ngram_counts.sum(), 1) + _SMOOTHING / len(ngram_counts)
        ).astype(np.float32)
        uses_script = (
            np.bincount(scripts, word_counts, _SCRIPTS)
            > _MIN_SCRIPT_SHARE * word_counts.sum()
        )
        return pa.table(
            {
                "lang": sample["label"][:1],
                "log_shares": [log_freqs],
                "scripts": [uses_script],
            }
        )

    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_by_label(docs, labels, rows_per_language, bytes_per_language)
    schema = "lang string, log_shares array<float>, scripts array<boolean>"
    profiles = (
        map_groups(sample, ["label"], fit_profile, schema).toArrow().sort_by("lang")
    )

    def column_to_matrix(name: str, size: int) -> np.ndarray:
        return pc.list_flatten(profiles[name]).to_numpy().reshape(-1, size).T.copy()

    script_mask = column_to_matrix("scripts", _SCRIPTS)
    script_mask[~script_mask.any(axis=1)] = True
    return LanguageProfiles(
        profiles["lang"].to_pylist(),
        column_to_matrix("log_shares", 2**_FEATURE_BITS),
        script_mask,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or replace ``lang_spans``, ``lang_pred`` and ``lang_score``, without a shuffle.

    Each span covers consecutive words in one language, as code point offsets with an exclusive end. ``lang_pred``
    is the language with the most letters, with ties broken by name. ``lang_score`` (0 to 1) is that language's
    fraction of the letters times its posterior probability over the words assigned to it. If no language uses a
    word's script, all languages remain candidates.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if ``profiles``
    is empty. All rows and other columns are preserved. Each row is labelled independently from its full text.
    """
    if not profiles.languages:
        return with_struct_fields(
            docs,
            struct(lit(UNDETERMINED), lit(0), array()).cast(f"struct<{_RESULT_DDL}>"),
        )
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    # Decoding stores a score per word and language, so shrink the slices as the number of languages grows.
    slice_bytes = SLICE_BYTES * 8 // max(len(profiles.languages), 8)
    predictions = apply_text_udf(
        docs,
        lambda texts: _predict_languages(
            texts, broadcast_profiles.value, switch_penalty
        ),
        _RESULT_DDL,
        slice_bytes=slice_bytes,
    )
    return with_struct_fields(docs, predictions)


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float, stride: int = _STRIDE
) -> np.ndarray:
    """Return each word's language index on its text's Viterbi path. ``stride`` only affects performance."""
    is_text_start = np.zeros(len(scores) + 1, bool)
    is_text_start[bounds] = True
    deficits = _compute_path_deficits(scores, is_text_start, switch_penalty, stride)

    # The path only differs from the top-scoring language just before that language changes, so backtrack from there.
    best_langs = deficits.argmax(axis=1)
    path = best_langs.copy()
    positions = np.flatnonzero(np.diff(best_langs)) + 1
    while len(positions := positions[~is_text_start[positions]] - 1):
        next_langs = path[positions + 1]
        selected_langs = np.where(
            deficits[positions, next_langs] >= -switch_penalty,
            next_langs,
            best_langs[positions],
        )
        has_changed = selected_langs != path[positions]
        path[positions] = selected_langs
        positions = positions[has_changed]
    return path


def _compute_path_deficits(
    scores: np.ndarray, is_text_start: np.ndarray, switch_penalty: float, stride: int
) -> np.ndarray:
    """Compute each language's best path score at each word, relative to the best path overall.

    The recurrence converges quickly regardless of its initial state (Maleki, Musuvathi and Mytkowicz 2014).
    Forward passes therefore run in parallel from the start of each text and from every ``stride``-th word, each
    overwriting the results of the next until they match. This is equivalent to a single sequential pass, but
    takes far fewer iterations on long texts.
    """
    deficits = np.full_like(scores, np.nan)
    positions = np.union1d(
        np.flatnonzero(is_text_start[:-1]), np.arange(0, len(scores), stride)
    )
    path_scores = np.zeros((len(positions), scores.shape[1]), scores.dtype)
    while len(positions):
        path_scores = np.maximum(path_scores, -switch_penalty) + scores[positions]
        path_scores -= path_scores.max(axis=1, keepdims=True)
        is_active = (path_scores != deficits[positions]).any(axis=1) & ~is_text_start[
            positions + 1
        ]
        deficits[positions] = path_scores
        positions = positions[is_active] + 1
        path_scores = path_scores[is_active]
    return deficits


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> pa.StructArray:
    words = Words.split(texts)
    text_indices = run_indices(words.bounds)
    num_languages = len(profiles.languages)
    scores = profiles.word_scores(words.vocabulary)[words.codes]
    path = viterbi_decode(scores, words.bounds, switch_penalty)

    is_letter = np.strings.isalpha(code_points(words.vocabulary).view("U1")).astype(
        np.int64
    )
    letter_counts = reduce_runs(
        np.add, is_letter, lengths_to_bounds(string_lengths(words.vocabulary))
    )[words.codes]
    letter_counts = np.bincount(
        text_indices * num_languages + path, letter_counts, len(texts) * num_languages
    ).reshape(-1, num_languages)
    dominant_langs = letter_counts.argmax(axis=1)
    has_letters = letter_counts.any(axis=1)
    scores[path != dominant_langs[text_indices]] = 0
    log_likelihood = reduce_runs(np.add, scores, words.bounds).astype(float)
    posterior = 1 / np.exp(
        log_likelihood - log_likelihood.max(axis=1, keepdims=True)
    ).sum(axis=1)

    lang_names = pa.array([*profiles.languages, UNDETERMINED])
    span_bounds = run_bounds(text_indices, path)
    first_words, last_words = (
        indices[has_letters[text_indices[span_bounds[:-1]]]]
        for indices in (span_bounds[:-1], span_bounds[1:] - 1)
    )
    word_starts = _word_starts(texts)
    span_ends = (
        word_starts[last_words]
        + string_lengths(words.vocabulary)[words.codes[last_words]]
    )
    spans = record(
        lang=lang_names.take(path[first_words]),
        start=word_starts[first_words],
        end=span_ends,
    )
    return record(
        lang_pred=lang_names.take(np.where(has_letters, dominant_langs, num_languages)),
        lang_score=posterior
        * letter_counts.max(axis=1)
        / letter_counts.sum(axis=1).clip(min=1),
        lang_spans=pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.bounds).astype(np.int32), spans
        ),
    )


def _word_starts(texts: pa.Array) -> np.ndarray:
    """Return each word's start offset within its text, in code points."""
    padded = pad_words(texts)
    characters = code_points(padded)
    bounds = lengths_to_bounds(string_lengths(padded))
    is_space = (characters == ord(" ")) | (
        (characters >= ord("\t")) & (characters <= ord("\r"))
    )
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    return starts - np.repeat(bounds[:-1], np.diff(np.searchsorted(starts, bounds)))


def _detect_scripts(words: pa.Array) -> np.ndarray:
    """Return each word's script ID. Mixed-script words use whichever is listed last in ``SCRIPT_RANGES``."""
    characters = code_points(words)
    script_lookup = np.ones(0x110000, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            script_lookup[first : last + 1] = script_id
    scripts = script_lookup[characters] * np.strings.isalpha(characters.view("U1"))
    return reduce_runs(np.maximum, scripts, lengths_to_bounds(string_lengths(words)))


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their per-word bounds for each n-gram length. Non-letters are treated as spaces."""
    padded = pad_words(pc.utf8_lower(words))
    characters = code_points(padded)
    bounds = lengths_to_bounds(string_lengths(padded))
    characters = np.where(
        np.strings.isalpha(characters.view("U1")), characters, ord(" ")
    ).astype(np.uint64)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        starts, ngram_bounds = complete_windows(bounds, length)
        yield (
            window_hashes(characters, length)[starts] * HASH_BASE
            >> (64 - _FEATURE_BITS)
        ).astype(np.int64), ngram_bounds
