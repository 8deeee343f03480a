"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer
from tokenizers import Tokenizer

from settlebook.llm.arrays import lengths_to_bounds, run_indices, concat_ranges
from settlebook.llm.frames import with_struct_fields
from settlebook.llm.tasks import apply_text_udf, record, iter_text_slices
from settlebook.llm.words import WordCache, Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048

_ID = np.dtype("<u4")
_BYTES_PER_CALL = 2**16
_WORDS_PER_LINE = 100
_TRAILING_PUNCTUATION = ".,!?;:"

# Pipeline config of a tokenizer that lowercases, drops whitespace and encodes each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    piece_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document into one row per piece, dropping ``text`` and repeating the other columns.

    ``end_id`` is appended to every document, so a null or empty text yields only that id. Only documents
    longer than ``piece_length`` are split. Adds or replaces ``piece`` (zero-based), ``start``, ``length`` and
    ``ids``, which holds little-endian unsigned 32-bit integers. Input rows are not deduplicated.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file, by default in ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batch(texts: pa.Array, encoder: Encoder) -> pa.Array:
        ids, bounds = encoder.encode(texts)
        return _split_into_pieces(
            np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1, piece_length
        )

    def create_encoder() -> Encoder:
        # Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(config_broadcast.value)

    return_type = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    return with_struct_fields(
        docs,
        explode_outer(
            apply_text_udf(docs, tokenize_batch, return_type, create_encoder)
        ),
    ).drop("text")


class Encoder:
    """Encodes texts as token ids, caching per word when the tokenizer config guarantees identical results."""

    def __init__(self, config_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            WordCache(_make_word_encoder(self._tokenizer))
            if _is_wordwise(json.loads(config_json))
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if self._cache is None:
            id_lists = _encode_texts(self._tokenizer, texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        words = Words.split(texts)
        pretokens = Words.split(_pretokenize_words(words.vocabulary))
        ids, word_bounds = pretokens.expanded(self._cache(pretokens.vocabulary))
        return words.expanded(
            pa.ListArray.from_arrays(word_bounds.astype(np.int32), ids)
        )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build a word encoder. Preprocessing dominates the runtime and is a no-op for ``[a-z]+`` words, so they skip it."""
    bare_tokenizer = Tokenizer(tokenizer.model)
    # Words never contain a newline, so it is a safe delimiter for encoding many words in one call.
    for tok in (tokenizer, bare_tokenizer):
        tok.add_special_tokens(["\n"])

    def encode(words: pa.Array) -> pa.ListArray:
        is_lower_alpha = pc.and_(
            pc.ascii_is_alpha(words), pc.ascii_is_lower(words)
        ).to_numpy(zero_copy_only=False)
        id_lists = [
            _encode_words(tokenizer, words.filter(~is_lower_alpha)),
            _encode_words(bare_tokenizer, words.filter(is_lower_alpha)),
        ]
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.argsort(is_lower_alpha, kind="stable"))
        )

    return encode


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    line_bounds = np.append(
        np.arange(0, len(words), _WORDS_PER_LINE), len(words)
    ).astype(np.int32)
    lines = pa.ListArray.from_arrays(
        line_bounds, pc.binary_join_element_wise(words, "", "\n")
    )
    ids = _encode_texts(tokenizer, pc.binary_join(lines, "")).values.to_numpy()
    is_delimiter = ids == tokenizer.token_to_id("\n")
    ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
    return pa.ListArray.from_arrays(
        np.append(0, ends).astype(np.int32), ids[~is_delimiter]
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    def encode(batch: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    batch_slices = list(iter_text_slices(texts, _BYTES_PER_CALL)) or [slice(0)]
    return pa.concat_arrays(
        [encode(texts[batch_slice]) for batch_slice in batch_slices]
    )


def _pretokenize_words(words: pa.Array) -> pa.Array:
    """Rewrite ``Word,`` as ``word ,``, as the tokenizer would. This leaves far fewer distinct words to encode."""
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    pretokenized = pc.binary_join_element_wise(
        pc.ascii_lower(stripped), pc.ascii_ltrim(words, ascii_letters), " "
    )
    return pc.if_else(pc.ascii_is_alpha(stripped), pretokenized, words)


def _is_wordwise(config: dict) -> bool:
    pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and pretokenizers[:1] == [_WORDWISE_SPLIT]
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pretokenizers[1:]
        )
        and all(
            token.split() == [token]
            and token.strip(ascii_letters + _TRAILING_PUNCTUATION)
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


def _split_into_pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, piece_length: int
) -> pa.ListArray:
    piece_counts = -(-doc_lengths // piece_length)
    doc_bounds = lengths_to_bounds(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    sizes = np.minimum(
        doc_lengths[run_indices(doc_bounds)] - piece_indices * piece_length,
        piece_length,
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_bounds(sizes) * _ID.itemsize),
        pa.py_buffer(ids.astype(_ID, copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
    pieces = record(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * piece_length,
        length=sizes,
        ids=packed_ids,
    )
    return pa.ListArray.from_arrays(doc_bounds.astype(np.int32), pieces)
