"""Gap-weighted subsequence kernel (Lodhi et al. 2002) between input words and a small set of landmarks.

Similarity is based on shared three-character subsequences, which need not be contiguous. Each skipped character
applies a decay factor, so ``idxiot`` and ``iidiot`` remain similar to ``idiot``. Matches that skip more than
``MAX_SKIPPED`` characters are pruned (Seewald and Kleedorfer 2007), which makes the cost linear in word length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from settlebook.llm.arrays import (
    HASH_BASE,
    lengths_to_bounds,
    run_indices,
    concat_ranges,
    run_bounds,
    slice_by_budget,
)
from settlebook.llm.words import code_points, pad_words, string_lengths

DECAY = 0.7
MAX_SKIPPED = 2
DEGREE = 3

_FEATURE_BITS = 20
_CHARACTERS_PER_BATCH = 2**13


class Landmarks:
    """Reference words for kernel evaluation, stored in an inverted index keyed by subsequence."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        landmark_ids, features, weights = _subsequence_features(words)
        order = np.argsort(features)
        self._landmarks = landmark_ids[order]
        self._weights = weights[order]
        self._by_feature = lengths_to_bounds(
            np.bincount(features, minlength=2**_FEATURE_BITS)
        ).astype(np.int32)

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in row batches, with one row per word and one column per landmark.

        Values are cosine similarities in [0, 1], raised to ``DEGREE`` so that spurious matches do not accumulate.
        """
        for batch_slice in slice_by_budget(
            string_lengths(words) + 2, _CHARACTERS_PER_BATCH
        ):
            word_ids, features, weights = _subsequence_features(words[batch_slice])
            starts = self._by_feature[features]
            counts = self._by_feature[features + 1] - starts
            postings = concat_ranges(starts, counts)
            flat_idx = (
                np.repeat(word_ids * len(self.words), counts)
                + self._landmarks[postings]
            )
            shape = batch_slice.stop - batch_slice.start, len(self.words)
            cosines = np.bincount(
                flat_idx,
                np.repeat(weights, counts) * self._weights[postings],
                shape[0] * shape[1],
            )
            yield math.prod([cosines.astype(np.float32).reshape(shape)] * DEGREE)

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(0),
                *(batch @ weights.astype(np.float32) for batch in self.kernel(words)),
            ]
        )

    def nystrom_map(self) -> np.ndarray:
        """Return the projection from :meth:`kernel` rows to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.kernel(self.words))).astype(float)
        )
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors in COO format: word indices, subsequence hashes and weights."""
    words = pad_words(words)
    characters = code_points(words).astype(np.uint64)
    word_ids = run_indices(lengths_to_bounds(string_lengths(words)))
    entries = []
    for n_skipped in range(MAX_SKIPPED + 1):
        end_offset = n_skipped + 2
        starts = np.flatnonzero(word_ids[end_offset:] == word_ids[:-end_offset])
        packed_ends = characters[starts] << 42 | characters[starts + end_offset]
        for mid_offset in range(1, end_offset):
            features = (
                packed_ends | characters[starts + mid_offset] << 21
            ) * HASH_BASE >> (64 - _FEATURE_BITS)
            entries.append(
                (word_ids[starts] << _FEATURE_BITS | features.astype(np.int64)) << 3
                | n_skipped
            )

    entries = np.sort(np.concatenate(entries))
    run_starts = run_bounds(entries >> 3)[:-1]
    weights = np.add.reduceat((DECAY ** np.arange(8))[entries & 7], run_starts)
    word_ids = entries[run_starts] >> (_FEATURE_BITS + 3)
    features = entries[run_starts] >> 3 & (2**_FEATURE_BITS - 1)
    return (
        word_ids,
        features,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )
