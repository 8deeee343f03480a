"""Shingle sets, their MinHash signatures, and sequential Bayesian pruning (Satuluri and Parthasarathy 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlebook.llm.arrays import (
    HASH_BASE,
    lengths_to_bounds,
    slice_by_budget,
    complete_windows,
    window_hashes,
)
from settlebook.llm.words import Words, hash_strings

HASHES_PER_BATCH = 32

# Only one byte of each minimum is stored (b-bit MinHash, Li and König 2010), so distinct minima can collide.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_IN_CACHE = 2**16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words.

    Two texts are similar if the Jaccard similarity of their shingle sets is at least ``threshold_percent``.
    ``miss_probability`` bounds both the probability that a pair at the threshold shares no band, and the posterior
    probability that a pruned pair was similar. Signatures have ``batches`` batches of 32 hashes.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    miss_probability: float = 1e-6
    batches: int = 9

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold_percent <= 100
            or not self.band_width
        ):
            raise ValueError("These settings cannot keep to the miss probability.")

    @property
    def hashes(self) -> int:
        return self.batches * HASHES_PER_BATCH

    @cached_property
    def band_width(self) -> int:
        """The largest band width that satisfies ``miss_probability``. Wider bands give fewer false positives."""
        match_prob = _match_probability(self.threshold_percent / 100)
        miss_probs = {
            width: (1 - match_prob**width) ** (self.hashes // width)
            for width in range(1, self.hashes + 1)
        }
        return max(
            (
                width
                for width, miss_prob in miss_probs.items()
                if miss_prob <= self.miss_probability
            ),
            default=0,
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative hash matches needed to avoid pruning after each batch, under a uniform prior."""
        similarity = (np.arange(2000) + 0.5) / 2000
        is_similar = similarity >= min(self.threshold_percent / 100, similarity[-1])
        match_prob = _match_probability(similarity)

        def compute_min_matches(num_compared: int) -> int:
            match_counts = np.arange(num_compared + 1)[:, None]
            log_likelihood = match_counts * np.log(match_prob) + (
                num_compared - match_counts
            ) * np.log1p(-match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, is_similar].sum(axis=1) / likelihood.sum(axis=1)
            return int(np.argmax(posterior >= self.miss_probability))

        return [
            compute_min_matches(batch * HASHES_PER_BATCH)
            for batch in range(1, self.batches + 1)
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text bounds.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer than
        ``shingle_words`` is padded to a single shingle.
        """
        words = Words.split(pc.ascii_lower(texts))
        padding = np.where(words.counts > 0, self.shingle_words - words.counts, 0).clip(
            min=0
        )
        tokens = np.insert(
            hash_strings(words.vocabulary)[words.codes],
            np.repeat(words.bounds[1:], padding),
            0,
        )
        starts, bounds = complete_windows(
            lengths_to_bounds(words.counts + padding), self.shingle_words
        )
        shingles = window_hashes(tokens, self.shingle_words)[starts]
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, bounds
        )
        return np.delete(shingles, duplicate_indices), bounds - np.searchsorted(
            duplicate_indices, bounds
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the signature matrix, with one row of ``hashes`` bytes per shingle set."""
        multipliers = np.random.default_rng(0).integers(
            2**32, size=self.hashes, dtype=np.uint32
        ) | np.uint32(1)
        mixed = ((shingles ^ (shingles >> 29)) * HASH_BASE >> 32).astype(
            np.uint32
        ) | np.uint32(1)
        minima = np.zeros((self.hashes, len(bounds) - 1), np.uint32)
        for chunk in slice_by_budget(np.diff(bounds), _SHINGLES_IN_CACHE):
            non_empty = chunk.start + np.flatnonzero(
                np.diff(bounds[chunk.start : chunk.stop + 1])
            )
            values = mixed[bounds[chunk.start] : bounds[chunk.stop]]
            starts = bounds[non_empty] - bounds[chunk.start]
            permuted = np.empty_like(values)
            for row, multiplier in zip(minima, multipliers):
                row[non_empty] = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
        return (minima.T * HASH_BASE >> 56).astype(np.uint8, order="C")

    def survivors(
        self, signatures: np.ndarray, set_sizes: np.ndarray, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures batch by batch, pruning each pair as soon as it is unlikely to meet the threshold.

        Returns the remaining pairs and the number of matching hashes for each.
        """
        pairs = pairs[
            100 * set_sizes[pairs].min(axis=1)
            >= self.threshold_percent * set_sizes[pairs].max(axis=1)
        ]
        match_counts = np.zeros(len(pairs), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, self.batches), self.least_agreements
        ):
            match_counts += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(
                axis=1, dtype=np.uint8
            )
            pairs = pairs[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return pairs, match_counts

    def first_shared_band(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the index of each pair's first fully matching band, or ``bands`` if none matches."""
        bands = (
            signatures[:, : self.bands * self.band_width]
            .copy()
            .view(f"S{self.band_width}")
        )
        first_match = np.full(len(pairs), self.bands)
        for band_index, band in enumerate(bands.T):
            unmatched = np.flatnonzero(first_match == self.bands)
            first_match[
                unmatched[band[pairs[unmatched, 0]] == band[pairs[unmatched, 1]]]
            ] = band_index
        return first_match

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        combined = np.concatenate([left, right])
        combined.sort(kind="stable")
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= self.threshold_percent * (
            len(combined) - intersection_size
        )


def _match_probability(similarity: float | np.ndarray) -> float | np.ndarray:
    return similarity + (1 - similarity) * _COLLISION_PROBABILITY
