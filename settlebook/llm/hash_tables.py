"""Distributed hash tables, sharded by the leading bits of 64-bit keys, that corpus blocks aggregate into and query.

A block sends one message per key range, holding its distinct keys in that range and their partial sums. Even a hot
key therefore arrives only once per sender. Keys are delta-encoded and compressed, and responses omit the keys and
list values in request order. This takes a fraction of the bytes needed for one Spark row per key.

With very many shards, messages would shrink to a single key each, so each sender's fan-out is capped. *Relays*
merge the messages for a range, forward them to narrower ranges, and route the responses back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from settlebook.llm.arrays import lengths_to_bounds, distinct, run_bounds
from settlebook.llm.frames import stage
from settlebook.llm.tasks import map_groups

# Requests set every field. Table rows have a null block, and responses have null keys.
MESSAGE_DDL = "topic string, shard long, block long, keys binary, values array<binary>"
_MESSAGE_SCHEMA = pa.schema(
    {"topic": pa.string(), "shard": pa.int64(), "block": pa.int64()}
    | {"keys": pa.binary(), "values": pa.list_(pa.binary())}
)


@dataclass(frozen=True)
class Exchange:
    """``table`` has one row per topic and shard. ``answers`` has one response per request, addressed to its block."""

    table: DataFrame
    answers: DataFrame


@dataclass(frozen=True)
class Routing:
    """Routes messages from a corpus spanning ``tasks`` tasks to a table of ``2 ** shard_bits`` shards.

    Each hop partitions on ``hop_bits`` more bits of the key.
    """

    shard_bits: int
    hop_bits: int
    tasks: int

    def messages(
        self,
        topic: str,
        block: int,
        keys: np.ndarray,
        values: Iterable[np.ndarray],
        hop: int = 1,
    ) -> pa.Table:
        """Partition a sender's sorted, distinct ``keys`` and their ``values`` columns into one message per range."""
        range_ids, values = keys >> 1 >> (63 - self._bits_after(hop)), list(values)
        return build_message_table(
            row(
                topic,
                int(range_ids[start]),
                block,
                keys[start:stop],
                [column[start:stop] for column in values],
            )
            for start, stop in pairwise(run_bounds(range_ids))
        )

    def add_up(
        self,
        requests: DataFrame,
        finalize: Callable[[np.ndarray], np.ndarray] = lambda sums: sums,
    ) -> Exchange:
        """Sum values by key, store ``finalize(sums)`` as a table, and respond to every request from it.

        Keys whose first sum is 0 are lookup-only and are not stored.
        """

        def aggregate_shard(group: pa.Table) -> pa.Table:
            batch = _MessageBatch(group)
            sums = batch.sums()
            values, is_counted = finalize(sums), sums[0] > 0
            shard_row = row(
                batch.topic,
                group["shard"][0].as_py(),
                None,
                batch.keys[is_counted],
                values[:, is_counted],
            )
            return build_message_table([shard_row, *batch.answers(values)])

        def handle_requests(routed_df: DataFrame) -> Exchange:
            staged_df = stage(
                map_groups(routed_df, ["topic", "shard"], aggregate_shard, MESSAGE_DDL)
            )
            responses_df = staged_df.where("block IS NOT NULL").withColumn(
                "keys", lit(None).cast("binary")
            )
            return Exchange(staged_df.where("block IS NULL"), responses_df)

        return self._relayed(requests, handle_requests)

    def look_up(
        self, table: DataFrame, requests: DataFrame, num_columns: int
    ) -> DataFrame:
        """Look up keys in a stored table with ``num_columns`` value columns, returning zeros for missing keys.

        If the corpus is larger than the table, each shard is replicated across several tasks.
        """

        def look_up_shard(group: pa.Table) -> pa.Table:
            shard_rows = group.filter(group["block"].is_null())
            request_rows = group.filter(group["block"].is_valid())
            if not len(request_rows):
                return build_message_table([])
            batch = _MessageBatch(request_rows)
            keys = (
                _unpack_keys(shard_rows["keys"][0])
                if len(shard_rows)
                else np.zeros(1, np.uint64)
            )
            values = (
                unpack_values(shard_rows)
                if len(shard_rows)
                else np.zeros((num_columns, 1))
            )
            indices = np.searchsorted(keys, batch.keys).clip(max=len(keys) - 1)
            return build_message_table(
                batch.answers(
                    np.where(keys[indices] == batch.keys, values[:, indices], 0)
                )
            )

        def handle_requests(routed_df: DataFrame) -> Exchange:
            num_replicas = self._lanes(self.shard_bits)
            replicated_df = table.withColumn(
                "lane", explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            combined_df = replicated_df.unionByName(
                routed_df.withColumn("lane", _sender_bucket(num_replicas))
            )
            return Exchange(
                table,
                stage(
                    map_groups(
                        combined_df,
                        ["topic", "shard", "lane"],
                        look_up_shard,
                        MESSAGE_DDL,
                    )
                ),
            )

        return self._relayed(requests, handle_requests).answers

    def _relayed(
        self,
        requests: DataFrame,
        handler: Callable[[DataFrame], Exchange],
        hop: int = 1,
    ) -> Exchange:
        if self._bits_after(hop) == self.shard_bits:
            return handler(requests)

        def forward_requests(group: pa.Table) -> pa.Table:
            batch = _MessageBatch(group)
            return self.messages(
                batch.topic,
                group["relay"][0].as_py(),
                batch.keys,
                batch.sums(),
                hop + 1,
            )

        def route_responses(group: pa.Table) -> pa.Table:
            responses = group.filter(group["keys"].is_null()).sort_by("shard")
            return build_message_table(
                _MessageBatch(group.filter(group["keys"].is_valid())).answers(
                    unpack_values(responses)
                )
            )

        relays_per_range = self._lanes(self._bits_after(hop))
        requests = stage(
            requests.withColumn(
                "relay",
                col("shard") * relays_per_range + _sender_bucket(relays_per_range),
            )
        )
        downstream = self._relayed(
            map_groups(requests, ["topic", "relay"], forward_requests, MESSAGE_DDL),
            handler,
            hop + 1,
        )
        combined_df = requests.unionByName(
            downstream.answers.withColumn("relay", col("block"))
        )
        return Exchange(
            downstream.table,
            stage(
                map_groups(
                    combined_df, ["topic", "relay"], route_responses, MESSAGE_DDL
                )
            ),
        )

    def _bits_after(self, hop: int) -> int:
        return min(hop * self.hop_bits, self.shard_bits)

    def _lanes(self, bits: int) -> int:
        """Return the number of tasks per key range, given ``2 ** bits`` ranges."""
        return -(-self.tasks // 2**bits)


class _MessageBatch:
    """The messages received by one task, and their deduplicated ``keys``."""

    def __init__(self, messages: pa.Table) -> None:
        keys_per_message = [_unpack_keys(packed) for packed in messages["keys"]]
        self._received = messages
        self.topic = messages["topic"][0].as_py()
        self.keys, self._places = distinct(np.concatenate(keys_per_message))
        self._by_message = lengths_to_bounds([len(keys) for keys in keys_per_message])

    def sums(self) -> np.ndarray:
        return np.array(
            [
                np.bincount(self._places, column)
                for column in unpack_values(self._received)
            ]
        )

    def answers(self, values: np.ndarray) -> list[dict]:
        """Build a response for each sender with the values of the keys it requested."""
        senders = self._received.select(["topic", "shard", "block"]).to_pylist()
        indices_per_sender = np.split(self._places, self._by_message[1:-1])
        return [
            row(**sender, keys=None, values=values[:, indices])
            for sender, indices in zip(senders, indices_per_sender)
        ]


def unpack_values(rows: pa.Table) -> np.ndarray:
    """Decompress the value columns and concatenate them across rows."""
    return np.hstack(
        [
            [unpack(column, np.float64) for column in columns]
            for columns in rows["values"]
        ]
    )


def row(
    topic: str,
    shard: int | None,
    block: int | None,
    keys: np.ndarray | None,
    values: Iterable,
) -> dict:
    packed_keys = None if keys is None else pack(np.diff(keys, prepend=np.uint64(0)))
    packed_values = [pack(np.asarray(column, np.float64)) for column in values]
    return {
        "topic": topic,
        "shard": shard,
        "block": block,
        "keys": packed_keys,
        "values": packed_values,
    }


def build_message_table(rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), _MESSAGE_SCHEMA)


def pack(array: np.ndarray) -> bytes:
    """Compress a numeric array with zstd after a byte stream split, so unused bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(1).compressobj()
    planes = np.ascontiguousarray(array).view(np.uint8)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes.reshape(-1, array.itemsize).T
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed.as_py()),
        np.uint8,
    )
    return (
        np.column_stack(np.split(planes, np.dtype(dtype).itemsize)).view(dtype).ravel()
    )


def _unpack_keys(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64))


def _sender_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("block"), lit(num_buckets))
