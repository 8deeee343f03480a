"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), on arrays of token hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from settlebook.llm.arrays import HASH_BASE, concat_ranges, window_hashes

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class IndexedDocument:
    """A document indexed by the hashes of its ``min_match``-token windows, for tiling against many items.

    A tile consists of windows that both texts share, so only the spans covered by shared windows are searched.
    A document that contains a whole benchmark is therefore not rescanned in full for every item.
    """

    def __init__(self, tokens: np.ndarray, min_match: int) -> None:
        self._tokens, self._min_match = tokens, min_match
        seeds = window_hashes(tokens, min_match)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Return the same tiles as running :func:`greedy_tiles` on the item and the full document."""
        item_hashes = np.unique(window_hashes(item, self._min_match))
        starts, ends = (
            np.searchsorted(self._seeds, item_hashes, side)
            for side in ("left", "right")
        )
        positions = np.unique(
            self._starts[concat_ranges(starts, ends - starts), None]
            + np.arange(self._min_match)
        )

        # Replace each skipped span with a sentinel token absent from the item, so that no tile crosses a gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        sentinel = np.setdiff1d(np.arange(len(item) + 1, dtype=item.dtype), item)[0]
        candidate_tokens, positions = np.insert(
            self._tokens[positions], gaps, sentinel
        ), np.insert(positions, gaps, -1)
        matches = greedy_tiles(item, candidate_tokens, self._min_match)
        return [
            tile._replace(doc_start=int(positions[tile.doc_start])) for tile in matches
        ]


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked common span of at least ``min_match`` tokens.

    Ties are broken by earliest position in the item, then by earliest position in the document.
    """
    pattern = _MarkedTokens(item)
    text = _MarkedTokens(doc)
    tiles, max_length = [], len(item)
    while (
        length := _longest_match_length(pattern, text, min_match, max_length)
    ) >= min_match:
        item_starts, item_hashes = pattern.windows(length)
        doc_starts, doc_hashes = text.windows(length)
        is_shared = np.isin(item_hashes, doc_hashes)
        for item_start, window_hash in zip(
            item_starts[is_shared].tolist(), item_hashes[is_shared]
        ):
            if not pattern.is_free(item_start, length):
                continue
            span = item[item_start : item_start + length]
            for doc_start in map(int, doc_starts[doc_hashes == window_hash]):
                if text.is_free(doc_start, length) and np.array_equal(
                    span, doc[doc_start : doc_start + length]
                ):
                    pattern.mark(item_start, length)
                    text.mark(doc_start, length)
                    tiles.append(Tile(item_start, doc_start, length))
                    break
        max_length = length - 1
    return tiles


def _longest_match_length(
    pattern: _MarkedTokens, text: _MarkedTokens, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest unmarked common span. Return ``min_length - 1`` if there is none."""
    best_length = min_length - 1
    max_length = min(max_length, pattern.longest_free(), text.longest_free())
    length = max_length
    while best_length < max_length:
        if np.isin(text.windows(length)[1], pattern.windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


class _MarkedTokens:
    """Tracks which tokens are covered by tiles, with prefix sums to hash any window in constant time."""

    def __init__(self, tokens: np.ndarray) -> None:
        self._marked = np.zeros(len(tokens), bool)
        self._sums = np.cumulative_sum(
            tokens * np.cumprod(np.full(len(tokens), HASH_BASE)), include_initial=True
        )
        self._unshift = np.cumprod(np.full(len(tokens), _INVERSE_BASE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each window that has no marked tokens."""
        marked_counts = np.cumulative_sum(self._marked, include_initial=True)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def longest_free(self) -> int:
        return (
            int(
                np.diff(
                    np.flatnonzero(self._marked), prepend=-1, append=len(self._marked)
                ).max()
            )
            - 1
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked. No existing tile is shorter, so checking the endpoints is enough."""
        return not (self._marked[start] or self._marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self._marked[start : start + length] = True
