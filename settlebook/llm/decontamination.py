"""Detect documents contaminated with benchmark items, even if an item's passages are reordered or scattered.

Tokens are lowercased runs of letters and digits. Each window of ``min_match`` tokens is a seed. Joining document
seeds to benchmark seeds gives an upper bound on a document's coverage of each item. Exact tiling then runs on
every candidate pair whose bound reaches the threshold, so the prefilter produces no false negatives.

The search never shuffles the corpus. The benchmark is size-checked and broadcast as the build side of the join.
If it is too large, it is split into blocks that are broadcast one at a time, with one corpus scan per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from settlebook.functions.columns import unique_column_name
from settlebook.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    reduce_runs,
    run_bounds,
    slice_by_budget,
    window_hashes,
)
from settlebook.llm.frames import stage
from settlebook.llm.tasks import apply_text_udf, sanitize_utf8_text
from settlebook.llm.tiling import IndexedDocument
from settlebook.llm.words import WordCache, Words, hash_strings, string_lengths
from settlebook.operators.joins import lookup

LEAKS_DDL = (
    "array<struct<item_id: long, item_tokens: long, covered_tokens: long, coverage: double, "
    "tiles: array<struct<item_start: long, doc_start: long, length: long>>>>"
)
_TILE_TYPE = pa.struct(dict.fromkeys(("item_start", "doc_start", "length"), pa.int64()))
_LEAK_TYPE = pa.struct(
    dict.fromkeys(("item_id", "item_tokens", "covered_tokens"), pa.int64())
    | {"coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)}
)
_MATCHES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class TilingConfig:
    """An item is leaked if tiles of at least ``min_match`` tokens cover at least ``min_coverage`` of its tokens.

    ``block_bytes`` limits the benchmark text per broadcast; only a single-item block can exceed it.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 32 * 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TilingConfig = TilingConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add or replace ``output_col`` with the leaked items, sorted by ``item_id``, including coverage and tiles.

    ``benchmark`` has ``item_id`` and ``text``; duplicate rows count once. Tiles use zero-based token offsets. All
    document rows and their other columns are preserved, and each result depends only on the row's full text.
    Null or empty texts never match, nor do items that are null or shorter than ``min_match``.
    """
    blocks = _split_benchmark(benchmark, config.block_bytes)
    if len(blocks) == 1:
        return docs.withColumn(
            output_col, _detect_leaks(docs, _broadcast_index(blocks[0], config))
        )

    join_key = unique_column_name(docs.withColumn(output_col, lit(0)), "row")
    keyed_df = docs.drop(output_col).withColumn(
        join_key, sha2(col("text").cast("string"), 256)
    )

    def find_block_leaks(block: DataFrame) -> DataFrame:
        index = _broadcast_index(block, config)
        block_leaks_df = stage(
            keyed_df.select(
                join_key, explode(_detect_leaks(docs, index)).alias(output_col)
            )
        )
        index.destroy()
        return block_leaks_df

    leaks_by_text = reduce(DataFrame.union, map(find_block_leaks, blocks)).groupBy(
        join_key
    )
    leaks_df = stage(
        leaks_by_text.agg(sort_array(collect_set(output_col)).alias(output_col))
    )
    return (
        lookup(keyed_df, leaks_df, join_key, "left")
        .drop(join_key)
        .withColumn(output_col, coalesce(output_col, array().cast(LEAKS_DDL)))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, config, leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Recursively split the benchmark by hash until each block fits in ``block_bytes`` or holds a single item."""
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8_text()
    ).dropna(subset="text")

    def split_bucket(remainder: int, modulus: int) -> list[DataFrame]:
        bucket_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(modulus)) == remainder
        ).distinct()
        num_items, size_bytes = bucket_df.agg(
            count("*"), F.sum(octet_length("text") + 8)
        ).first()
        if num_items <= 1 or size_bytes <= block_bytes:
            return [bucket_df] if num_items or modulus == 1 else []
        return split_bucket(remainder, 2 * modulus) + split_bucket(
            remainder + modulus, 2 * modulus
        )

    return split_bucket(0, 1)


def _broadcast_index(block: DataFrame, config: TilingConfig) -> Broadcast[_SeedIndex]:
    return block.sparkSession.sparkContext.broadcast(
        _SeedIndex(block.toArrow(), config)
    )


def _detect_leaks(docs: DataFrame, index: Broadcast[_SeedIndex]) -> Column:
    def detect_batch_leaks(texts: pa.Array, token_cache: WordCache) -> pa.Array:
        words = Words.split(texts)
        return index.value.leaks(*words.expanded(token_cache(words.vocabulary)))

    return apply_text_udf(
        docs, detect_batch_leaks, LEAKS_DDL, lambda: WordCache(_token_hashes)
    )


def _token_hashes(words: pa.Array) -> pa.ListArray:
    tokens = Words.from_lists(
        pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    )
    tokens = tokens.where(string_lengths(tokens.vocabulary) > 0)
    return pa.ListArray.from_arrays(
        tokens.bounds.astype(np.int32), hash_strings(tokens.vocabulary)[tokens.codes]
    )


class _SeedIndex:
    """Inverted index from each distinct seed to its start offsets in a benchmark block's concatenated tokens."""

    def __init__(self, items: pa.Table, config: TilingConfig) -> None:
        items = items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        words = Words.split(items["text"].combine_chunks())
        self._tiling = config
        self._item_ids = items["item_id"].to_pylist()
        self._tokens, self._bounds = words.expanded(_token_hashes(words.vocabulary))

        seeds = window_hashes(self._tokens, config.min_match)
        starts, _ = self._within_one_text(np.arange(len(seeds)), self._bounds)
        self._starts = starts[np.argsort(seeds[starts])]
        self._by_seed = run_bounds(seeds[self._starts])
        self._seeds = seeds[self._starts[self._by_seed[:-1]]]
        # Nearly all corpus seeds have no match, so prefilter by hash prefix to skip the binary search.
        self._shift = np.uint64(60 - min(len(self._seeds).bit_length(), 22))
        self._may_match = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._may_match[self._seeds >> self._shift] = True

    def leaks(self, tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
        leaks_by_doc = [[] for _ in bounds[1:]]
        for doc_idx, pairs in groupby(self._candidates(tokens, bounds), itemgetter(0)):
            document = IndexedDocument(
                tokens[bounds[doc_idx] : bounds[doc_idx + 1]], self._tiling.min_match
            )
            for _, item_idx in pairs:
                item_tokens = self._tokens[
                    self._bounds[item_idx] : self._bounds[item_idx + 1]
                ]
                tiles = document.tiles(item_tokens)
                covered_tokens = sum(tile.length for tile in tiles)
                if (
                    coverage := covered_tokens / len(item_tokens)
                ) >= self._tiling.min_coverage:
                    leaks_by_doc[doc_idx].append(
                        (
                            self._item_ids[item_idx],
                            len(item_tokens),
                            covered_tokens,
                            coverage,
                            sorted(tiles),
                        )
                    )
        return pa.array(leaks_by_doc, pa.list_(_LEAK_TYPE))

    def _candidates(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (document, item) index pairs whose coverage upper bound from shared seeds meets ``min_coverage``."""
        doc_indices, seed_indices = self._shared_seeds(tokens, bounds)
        match_counts = np.diff(self._by_seed)[seed_indices]
        doc_bounds = run_bounds(doc_indices)
        for doc_slice in slice_by_budget(
            np.diff(lengths_to_bounds(match_counts)[doc_bounds]), _MATCHES_PER_BATCH
        ):
            batch = slice(doc_bounds[doc_slice.start], doc_bounds[doc_slice.stop])
            starts = self._starts[
                concat_ranges(self._by_seed[seed_indices[batch]], match_counts[batch])
            ]
            match_keys = np.sort(
                np.repeat(doc_indices[batch], match_counts[batch]) * len(self._tokens)
                + starts
            )
            pair_docs, starts = np.divmod(match_keys, len(self._tokens))
            pair_items = np.searchsorted(self._bounds, starts, "right") - 1

            pair_bounds = run_bounds(pair_docs, pair_items)
            newly_covered = np.minimum(
                np.diff(starts, prepend=0), self._tiling.min_match
            )
            newly_covered[pair_bounds[:-1]] = self._tiling.min_match
            pair_docs = pair_docs[pair_bounds[:-1]]
            pair_items = pair_items[pair_bounds[:-1]]
            max_coverage = (
                reduce_runs(np.add, newly_covered, pair_bounds)
                / np.diff(self._bounds)[pair_items]
            )
            is_candidate = max_coverage >= self._tiling.min_coverage
            yield from zip(
                pair_docs[is_candidate].tolist(), pair_items[is_candidate].tolist()
            )

    def _shared_seeds(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document and seed indices of each distinct match, sorted by document."""
        hashes = window_hashes(tokens, self._tiling.min_match)
        starts, doc_indices = self._within_one_text(
            np.flatnonzero(self._may_match[hashes >> self._shift]), bounds
        )
        seed_indices = np.searchsorted(self._seeds, hashes[starts]).clip(
            max=len(self._seeds) - 1
        )
        pair_keys = (doc_indices * len(self._seeds) + seed_indices)[
            self._seeds[seed_indices] == hashes[starts]
        ]
        return np.divmod(np.unique(pair_keys), max(len(self._seeds), 1))

    def _within_one_text(
        self, starts: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and text indices of windows that do not cross a text boundary."""
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + self._tiling.min_match <= bounds[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]
