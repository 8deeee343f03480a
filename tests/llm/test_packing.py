import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from settlebook.llm.packing import assemble_sequences, pack
from settlebook.llm.packing_plan import (
    pack_best_fit_decreasing,
    build_linear_groups,
    plan_layouts,
    find_best_plan,
)
from settlebook.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "́",
    "E",
    "J̌",
    "Σ",
    "İ",
    "!",
]
FRAGMENTS += ["Word", ".", ",", "1"]


@cache
def encoders(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_plain_text(text, name=DEFAULT_TOKENIZER):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoders(name)[0].encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_plain_text(text, name) for text in texts
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 10**9) | st.integers(1, 5)),
    st.integers(1, 40),
)
def test_plan_packs_each_piece_exactly_once(histogram, num_groups):
    packed_counts = Counter()
    for layout in plan_layouts(histogram, 100, num_groups, 0.1):
        assert (
            0
            <= layout.room
            == 100 - sum(length * count for length, count in layout.contents)
            < 100
        )
        for length, count in layout.contents:
            packed_counts[length] += count * layout.sequences
    assert packed_counts == histogram


def test_groups_have_equal_cardinality():
    groups = build_linear_groups({9: 1, 8: 3, 5: 1, 4: 4}, 3)
    assert list(map(list, groups)) == [
        [(9, 1), (8, 2)],
        [(8, 1), (5, 1), (4, 1)],
        [(4, 3)],
    ]


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        sum(layout.sequences for layout in pack_best_fit_decreasing([], histogram, 100))
        == 1100
    )
    assert (
        sum(layout.sequences for layout in plan_layouts(histogram, 100, 50, 0.1)) == 900
    )


def test_selects_best_small_piece_threshold_for_length_distribution():
    def count_sequences(histogram, *thresholds):
        return sum(
            layout.sequences
            for layout in find_best_plan(histogram, 100, 20, thresholds)
        )

    many_short = {length: 10_000 // length for length in range(10, 90)}
    few_short = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(many_short, 0.4, 0.1)
        == count_sequences(many_short, 0.4)
        < count_sequences(many_short, 0.1)
    )
    assert (
        count_sequences(few_short, 0.4, 0.1)
        == count_sequences(few_short, 0.1)
        < count_sequences(few_short, 0.4)
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(" ".join(generate_words(seed, seed % 40)) for seed in range(300)),
    ]
    packed_df = pack(
        tokenize_documents(
            with_conflicting_columns(documents(spark, texts)), piece_length=64
        ),
        capacity=64,
    )
    sequences = assemble_sequences(packed_df).collect()
    pieces = {}
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            pieces[piece.doc_id, piece.piece] = ids[offset : offset + piece.length]
            offset += piece.length
        assert offset == len(ids) <= 64

    expected_ids = [[*encode_plain_text(text), 0] for text in texts]
    expected_pieces = {
        (doc_id, start // 64): ids[start : start + 64]
        for doc_id, ids in enumerate(expected_ids)
        for start in range(0, len(ids), 64)
    }
    assert pieces == expected_pieces
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.01 * sum(map(len, expected_ids)) / 64
    assert_other_columns_preserved(
        packed_df.first(), "start", "length", "ids", "offset"
    )


def test_duplicate_and_null_doc_ids_get_distinct_offsets(spark):
    packed_df = pack(
        tokenize_documents(
            documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "a")])
        )
    )
    assert sorted(packed_df.select("sequence_id", "offset").collect()) == [
        (0, 0),
        (0, 2),
        (0, 4),
        (0, 6),
    ]
    assert pack(tokenize_documents(documents(spark, []))).count() == 0


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            create_df(
                spark,
                [(1, 0, 11), (2, 0, None), (3, 0, 10)],
                "doc_id long, piece int, length long",
            ),
            capacity=10,
        )
