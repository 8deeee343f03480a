"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from settlebook.llm.arrays import run_indices, run_bounds


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of the ``vocabulary`` entries at indices ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, dropping empty strings."""
        words = cls.from_lists(pc.ascii_split_whitespace(texts))
        return words.where(string_lengths(words.vocabulary) > 0)

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> Words:
        encoded = word_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy().astype(np.int64),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def where(self, vocabulary_mask: np.ndarray) -> Words:
        """Keep only occurrences of the words selected by ``vocabulary_mask``."""
        keep_mask = vocabulary_mask[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), self.bounds)
        return Words(
            self.vocabulary, self.codes[keep_mask], self.bounds - dropped_before
        )

    def respelled(self, replacements: pa.Array) -> Words:
        """Map each vocabulary entry to its replacement, merging duplicate entries and dropping empty words."""
        encoded = replacements.dictionary_encode()
        words = Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )
        return words.where(string_lengths(words.vocabulary) > 0)

    def distinct(self) -> Words:
        """Deduplicate the words within each text. Word order is not preserved."""
        keys = np.sort(run_indices(self.bounds) << 32 | self.codes)
        keys = keys[run_bounds(keys)[:-1]]
        return Words(
            self.vocabulary,
            keys.astype(np.int32),
            np.searchsorted(keys >> 32, range(len(self.bounds))),
        )

    def expanded(self, value_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's list of values. Return the flattened values and per-text bounds."""
        word_values = value_lists.take(self.codes)
        return word_values.values.to_numpy(), word_values.offsets.to_numpy()[
            self.bounds
        ].astype(np.int64)


class WordCache:
    """Caches ``compute`` results for the first ``capacity`` distinct words, which tend to include the frequent ones."""

    _LONGEST_KEPT = 64

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._values: list[pa.Array] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss. ``words`` must be distinct."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        value_indices = np.full(len(words), -1)
        value_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_values = self._compute(new_words)
        values = pa.concat_arrays([*self._values, new_values]).take(value_indices)
        to_cache = np.flatnonzero(string_lengths(new_words) <= self._LONGEST_KEPT)[
            : self._capacity - len(self._words)
        ]
        if len(to_cache):
            self._words = pa.concat_arrays([self._words, new_words.take(to_cache)])
            self._values.append(new_values.take(to_cache))
        return values


def string_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in code points."""
    return pc.utf8_length(strings).to_numpy().astype(np.int64)


def matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def code_points(strings: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of all strings."""
    return np.frombuffer(
        "".join(strings.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )


def pad_words(words: pa.Array) -> pa.Array:
    """Pad each word with a space on both sides, so that word boundaries count as characters."""
    return pc.binary_join_element_wise("", words, "", " ")
