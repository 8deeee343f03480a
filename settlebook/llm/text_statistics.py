"""Compute word, line and character statistics for each text in a single pass."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlebook.llm.arrays import (
    lengths_to_bounds,
    run_indices,
    reduce_runs,
    complete_windows,
    window_hashes,
)
from settlebook.llm.tasks import record
from settlebook.llm.words import Words, code_points, hash_strings, string_lengths

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute :data:`STATISTICS` for each text. Words are split on ASCII whitespace and lines on line feeds.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. A word counts as repeated if it
    belongs to a word trigram that occurs more than once in the text, including the first occurrence.
    """
    words = Words.split(texts)
    word_lengths = string_lengths(words.vocabulary)
    characters = code_points(words.vocabulary)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, word_values[words.codes], words.bounds)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return sum_per_text(
            reduce_runs(np.add, mask.astype(np.int64), lengths_to_bounds(word_lengths))
        )

    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    return record(
        n_words=words.counts,
        word_chars=sum_per_text(word_lengths),
        n_symbols=count_chars(np.isin(characters, list(map(ord, SYMBOLS)))),
        n_dup_lines=lines.counts - lines.distinct().counts,
        n_repeat_words=_count_repeated_words(words),
        n_lines=lines.counts,
        n_letters=count_chars(np.strings.isalpha(characters.view("U1"))),
        n_capitals=count_chars(np.strings.isupper(characters.view("U1"))),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, ngram_bounds = complete_windows(words.bounds, REPEAT_WINDOW)
    ngram_hashes = window_hashes(
        hash_strings(words.vocabulary)[words.codes], REPEAT_WINDOW
    )[starts]
    ngram_hashes += run_indices(ngram_bounds).astype(np.uint64)
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = pc.is_in(
        ngram_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    repeated_word_mask = np.zeros(len(words.codes), np.int64)
    repeated_word_mask[
        starts[is_repeated.to_numpy(zero_copy_only=False), None]
        + np.arange(REPEAT_WINDOW)
    ] = 1
    return reduce_runs(np.add, repeated_word_mask, words.bounds)
