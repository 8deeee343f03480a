"""An n-gram language model with Katz backoff (Katz 1987).

::

    P(w | h) = d(r) * r / T(h)       if the n-gram h w was seen r > 0 times
             = alpha(h) * P(w | h')  otherwise, where h' is h without its first word

``d`` is the Good-Turing discount for counts up to 5, ``T(h)`` the context count, and ``alpha(h)`` the backoff
weight that makes ``P(. | h)`` sum to exactly 1. A context with no discounted n-grams would leave no probability
mass for unseen words, so its ``T`` is incremented by one. The mass discounted from unigrams is distributed
uniformly over ``V + 1`` out-of-vocabulary words, where ``V`` is the vocabulary size.

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end token. All n-grams are counted
and stored by 64-bit hash, without pruning. The corpus is encoded once into blocks, which exchange partial sums
through :mod:`settlebook.llm.hash_tables`; neither the tables nor the vocabulary are ever collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from settlebook.llm.arrays import (
    lengths_to_bounds,
    distinct,
    reduce_runs,
    complete_windows,
    window_hashes,
)
from settlebook.llm.frames import stage_with_metric
from settlebook.llm.hash_tables import (
    MESSAGE_DDL,
    Routing,
    pack,
    build_message_table,
    unpack,
    unpack_values,
)
from settlebook.llm.tasks import (
    rebatch_by_bytes,
    map_batches,
    map_groups,
    sanitize_utf8_text,
)
from settlebook.llm.words import Words, hash_strings
from settlebook.sources import files

MAX_DISCOUNTED_COUNT = 5

_SCORES_DDL = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Both markers contain a space, so they cannot collide with a real word.
_START, _END = hash_strings(pa.array(["<s> ", "</s> "]))
_BLOCK_COLUMNS = {
    "doc_ids": np.int64,
    "has_id": np.bool_,
    "is_training": np.bool_,
    "word_counts": np.int64,
    "hash_steps": np.uint64,
    "codes": np.int32,
}


@dataclass(frozen=True)
class PartitionConfig:
    """Per-task sizing: text bytes per block and input tokens per shard. These settings do not affect scores.

    A task sends at most ``2 ** hop_bits`` messages per topic.
    """

    block_bytes: int = 12 * 2**20
    shard_tokens: int = 2_500_000
    hop_bits: int = 9

    def routing(self, num_tokens: int, shard_bits: int | None = None) -> Routing:
        """Build the routing for a corpus, sizing the table from ``num_tokens`` unless ``shard_bits`` is given."""
        num_tasks = 1 + num_tokens // self.shard_tokens
        return Routing(
            (num_tasks - 1).bit_length() if shard_bits is None else shard_bits,
            self.hop_bits,
            num_tasks,
        )


@dataclass(frozen=True)
class Discounts:
    """``spectra[n - 1][r]`` is the number of n-grams with count ``r``; the last entry includes all higher counts."""

    spectra: Sequence[Sequence[int]]
    tokens: int

    @property
    def order(self) -> int:
        return len(self.spectra)

    @property
    def vocabulary(self) -> int:
        return sum(self.spectra[0])

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounting, leaving a count unchanged if sparse data makes its ratio invalid."""
        spectrum = np.array(self.spectra[n - 1], float)
        r = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(all="ignore"):
            correction = (
                (MAX_DISCOUNTED_COUNT + 1)
                * spectrum[MAX_DISCOUNTED_COUNT + 1]
                / spectrum[1]
            )
            ratios = ((r + 1) * spectrum[r + 1] / (r * spectrum[r]) - correction) / (
                1 - correction
            )
        ratios = np.array([1, *np.where((ratios > 0) & (ratios <= 1), ratios, 1), 1])
        return counts * ratios[counts.clip(max=MAX_DISCOUNTED_COUNT + 1).astype(int)]

    def empty_context(self) -> tuple[float, float]:
        """Return the unigram total ``T`` and the probability of each out-of-vocabulary word."""
        r = np.arange(MAX_DISCOUNTED_COUNT + 1.0)
        discount_mass = ((r - self.discounted(1, r)) * self.spectra[0][: len(r)]).sum()
        total, weight = _compute_backoff(np.array([self.tokens, discount_mass, 0]))
        return total, weight / (self.vocabulary + 1)


@dataclass(frozen=True)
class KatzModel:
    """N-gram ``counts`` and per-context ``backoffs`` (``T`` and ``alpha``), stored in ``2 ** shard_bits`` shards."""

    discounts: Discounts
    shard_bits: int
    counts: DataFrame
    backoffs: DataFrame

    def score(
        self, docs: DataFrame, config: PartitionConfig = PartitionConfig()
    ) -> DataFrame:
        """Score documents with the fitted model, producing the same scores as :func:`fit_and_score`."""
        blocks, num_tokens = _encode_corpus(docs, lit(False), config)
        order = self.discounts.order
        routing = config.routing(num_tokens, self.shard_bits)

        def query_table(
            table: DataFrame,
            topic: str,
            num_columns: int,
            orders: range,
            key_func: Callable,
        ) -> DataFrame:
            def build_requests(block: _Block) -> Iterator[pa.Table]:
                for n in orders:
                    yield routing.messages(
                        f"{topic}{n}", block.number, distinct(key_func(block, n))[0], []
                    )

            return routing.look_up(
                table, _emit_block_messages(blocks, order, build_requests), num_columns
            )

        counts = query_table(
            self.counts, "counts", 1, range(1, order + 1), _Block.ngrams
        )
        backoffs = query_table(
            self.backoffs, "backoffs", 2, range(2, order + 1), _Block.contexts
        )
        return _compute_scores([blocks, counts, backoffs], self.discounts)

    def save(self, path: str) -> None:
        """Write the model to a new directory. An unsaved model is lost when the Spark application ends."""
        tables = self.counts.unionByName(self.backoffs)
        tables.write.partitionBy("topic").parquet(files.join(path, "tables"))
        summary = [(self.discounts.spectra, self.discounts.tokens, self.shard_bits)]
        schema = "spectra array<array<long>>, tokens long, shard_bits long"
        tables.sparkSession.createDataFrame(summary, schema).coalesce(1).write.parquet(
            files.join(path, "summary")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        spectra, num_tokens, shard_bits = spark.read.parquet(
            files.join(path, "summary")
        ).first()
        tables = spark.read.schema(MESSAGE_DDL).parquet(files.join(path, "tables"))
        is_count = col("topic").startswith("counts")
        return cls(
            Discounts(spectra, num_tokens),
            shard_bits,
            tables.where(is_count),
            tables.where(~is_count),
        )


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    config: PartitionConfig = PartitionConfig(),
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on rows where ``is_training`` is true, and score all rows by reusing the exchange responses.

    The scores have ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's log10
    probability) and ``base_score`` (the same under an add-one smoothed unigram baseline). Each row is counted and
    scored independently and in full, even if it is a duplicate or has a null id; other columns are ignored. A null
    text is treated as empty and has only the end token. With no training rows, every text scores 0.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    blocks, num_tokens = _encode_corpus(docs, is_training, config)
    routing = config.routing(num_tokens)

    def emit_partial_counts(block: _Block) -> Iterator[pa.Table]:
        for n in range(1, order + 1):
            keys, inverse = distinct(block.ngrams(n))
            yield routing.messages(
                f"counts{n}",
                block.number,
                keys,
                [np.bincount(inverse, block.is_training)],
            )

    counts = routing.add_up(_emit_block_messages(blocks, order, emit_partial_counts))
    discounts = _compute_discounts(counts.table, order)

    # Each order's backoff weights are normalized against the final probabilities of the next lower order.
    block_inputs = [blocks, counts.answers]
    backoffs = counts.table.limit(0)
    for n in range(2, order + 1):
        sums = _map_blocks(
            block_inputs,
            order,
            lambda block, n=n: _compute_context_sums(block, n, discounts, routing),
            MESSAGE_DDL,
        )
        exchange = routing.add_up(sums, _compute_backoff)
        block_inputs = [*block_inputs, exchange.answers]
        backoffs = backoffs.unionByName(exchange.table)
    return KatzModel(
        discounts, routing.shard_bits, counts.table, backoffs
    ), _compute_scores(block_inputs, discounts)


class _Block:
    """A batch of complete documents and their hash table responses. Arrays have one entry per token."""

    def __init__(self, rows: pa.Table, order: int) -> None:
        self._rows = rows.sort_by("shard")
        self._order = order
        self.number = rows["block"][0].as_py()
        packed = self._about("texts")["values"][0]
        columns = {
            name: unpack(column, dtype)
            for (name, dtype), column in zip(_BLOCK_COLUMNS.items(), packed)
        }
        self.doc_ids = pa.array(columns["doc_ids"], mask=~columns["has_id"])

        word_bounds = lengths_to_bounds(columns["word_counts"])
        marker_offsets = np.column_stack(
            [*[word_bounds[:-1]] * (order - 1), word_bounds[1:]]
        ).ravel()
        markers = np.tile([*[_START] * (order - 1), _END], len(self.doc_ids))
        self._tokens = np.insert(
            np.cumsum(columns["hash_steps"])[columns["codes"]], marker_offsets, markers
        )
        self._starts, self.bounds = complete_windows(
            lengths_to_bounds(columns["word_counts"] + order), order
        )
        self.is_training = np.repeat(columns["is_training"], np.diff(self.bounds))

    def ngrams(self, n: int) -> np.ndarray:
        return window_hashes(self._tokens[self._order - n :], n)[self._starts]

    def contexts(self, n: int) -> np.ndarray:
        return window_hashes(self._tokens[self._order - n :], n - 1)[self._starts]

    def counts(self, n: int) -> np.ndarray:
        return unpack_values(self._about(f"counts{n}"))[0, distinct(self.ngrams(n))[1]]

    def backoffs(self, n: int, discounts: Discounts) -> Sequence:
        if n == 1:
            return discounts.empty_context()
        return unpack_values(self._about(f"backoffs{n}"))[
            :, distinct(self.contexts(n))[1]
        ]

    def _about(self, topic: str) -> pa.Table:
        return self._rows.filter(pc.equal(self._rows["topic"], topic))


def _encode_corpus(
    docs: DataFrame, is_training: Column, config: PartitionConfig
) -> tuple[DataFrame, int]:
    """Encode and stage the corpus as one message row per block. Return the blocks and the total token count."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in zip(
            count(TaskContext.get().partitionId() << 32),
            rebatch_by_bytes(batches, config.block_bytes),
        ):
            words, ids = (
                Words.split(pc.ascii_lower(batch["text"].fill_null(""))),
                batch["doc_id"],
            )
            columns = [
                ids.fill_null(0),
                ids.is_valid(),
                batch["is_training"],
                words.counts,
            ]
            packed = [
                pack(np.asarray(column))
                for column in (*columns, *_dictionary_encode(words))
            ]
            block = build_message_table(
                [{"topic": "texts", "block": block_id, "values": packed}]
            )
            yield from block.append_column(
                "tokens", [[len(words.codes) + len(batch)]]
            ).to_batches()

    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_utf8_text(), training_flag
    )
    blocks, num_tokens = stage_with_metric(
        map_batches(texts_df, encode_partition, f"{MESSAGE_DDL}, tokens long"),
        F.sum("tokens"),
    )
    return blocks.drop("tokens"), num_tokens


def _dictionary_encode(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return delta-encoded vocabulary hashes and word codes. Sorting by frequency, then hash, keeps both small."""
    hashes = hash_strings(words.vocabulary)
    order = np.lexsort([hashes, -np.bincount(words.codes, minlength=len(hashes))])
    return (
        np.diff(hashes[order], prepend=np.uint64(0)),
        np.argsort(order).astype(np.int32)[words.codes],
    )


def _emit_block_messages(
    blocks: DataFrame,
    order: int,
    build_messages: Callable[[_Block], Iterator[pa.Table]],
) -> DataFrame:
    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                for table in build_messages(
                    _Block(pa.table(batch.slice(row_idx, 1)), order)
                ):
                    yield from table.to_batches()

    return map_batches(blocks, emit_messages, MESSAGE_DDL)


def _map_blocks(
    block_inputs: list[DataFrame],
    order: int,
    func: Callable[[_Block], pa.Table],
    schema: str,
) -> DataFrame:
    combined_df = reduce(DataFrame.unionByName, block_inputs)
    return map_groups(
        combined_df, ["block"], lambda group: func(_Block(group, order)), schema
    )


def _compute_discounts(counts: DataFrame, order: int) -> Discounts:
    def compute_shard_spectra(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            pa.table(batch.slice(row_idx, 1))
            for batch in batches
            for row_idx in range(len(batch))
        ):
            ngram_counts = unpack_values(shard)[0].astype(np.int64)
            r = ngram_counts.clip(max=MAX_DISCOUNTED_COUNT + 2)
            num_ngrams = np.bincount(r)
            num_tokens = np.bincount(r, ngram_counts).astype(np.int64)
            topics = pa.repeat(shard["topic"][0], len(num_ngrams))
            yield pa.record_batch(
                {
                    "topic": topics,
                    "r": np.arange(len(num_ngrams)),
                    "ngrams": num_ngrams,
                    "tokens": num_tokens,
                }
            )

    shard_spectra_df = map_batches(
        counts.select("topic", "values"),
        compute_shard_spectra,
        "topic string, r long, ngrams long, tokens long",
    )
    spectrum_rows = (
        shard_spectra_df.where("r > 0")
        .groupBy("topic", "r")
        .sum("ngrams", "tokens")
        .collect()
    )
    counts_of_counts = {(topic, r): total for topic, r, total, _ in spectrum_rows}
    return Discounts(
        [
            [
                counts_of_counts.get((f"counts{n}", r), 0)
                for r in range(MAX_DISCOUNTED_COUNT + 3)
            ]
            for n in range(1, order + 1)
        ],
        sum(
            num_tokens
            for topic, _, _, num_tokens in spectrum_rows
            if topic == "counts1"
        ),
    )


def _compute_context_sums(
    block: _Block, n: int, discounts: Discounts, routing: Routing
) -> pa.Table:
    """Compute a block's partial sums per context: count, discount mass, and lower-order mass of observed next words.

    An n-gram with count ``r`` must contribute to the last two sums once, so each occurrence has weight ``1 / r``.
    """
    counts = block.counts(n)
    weights = block.is_training / counts.clip(min=1)
    discount_mass = weights * (counts - discounts.discounted(n, counts))
    lower_order_mass = (
        weights
        * discounts.discounted(n - 1, block.counts(n - 1))
        / block.backoffs(n - 1, discounts)[0]
    )
    keys, inverse = distinct(block.contexts(n))
    sums = (
        np.bincount(inverse, values)
        for values in (block.is_training, discount_mass, lower_order_mass)
    )
    return routing.messages(f"backoffs{n}", block.number, keys, sums)


def _compute_backoff(sums: np.ndarray) -> np.ndarray:
    """Compute ``T`` and ``alpha`` from the aggregated output of :func:`_compute_context_sums`."""
    context_count, discount_mass, lower_order_mass = sums
    total = context_count + (discount_mass == 0)
    return np.array(
        [
            total,
            np.where(discount_mass == 0, 1, discount_mass)
            / total
            / (1 - lower_order_mass),
        ]
    )


def _compute_probabilities(
    block: _Block, n: int, discounts: Discounts
) -> np.ndarray | float:
    """Return each token's probability given the preceding ``n - 1`` tokens."""
    if n == 0:
        return 1.0
    lower_order_probs = _compute_probabilities(block, n - 1, discounts)
    counts, (total, weight) = block.counts(n), block.backoffs(n, discounts)
    backoff_probs = np.where(total > 0, weight, 1) * lower_order_probs
    return np.where(
        counts > 0,
        discounts.discounted(n, counts) / np.maximum(total, 1),
        backoff_probs,
    )


def _compute_scores(block_inputs: list[DataFrame], discounts: Discounts) -> DataFrame:
    def score_block(block: _Block) -> pa.Table:
        log_probs = np.log10(_compute_probabilities(block, discounts.order, discounts))
        counts = block.counts(1)
        token_metrics = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10(
                (counts + 1) / (discounts.tokens + discounts.vocabulary + 1)
            ),
            "score": log_probs,
        }
        sums = {
            name: reduce_runs(np.add, values, block.bounds)
            for name, values in token_metrics.items()
        }
        return pa.table(
            {"doc_id": block.doc_ids, "n_tokens": np.diff(block.bounds), **sums}
        )

    return _map_blocks(block_inputs, discounts.order, score_block, _SCORES_DDL)
