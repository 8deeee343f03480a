from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm.decontamination import TilingConfig, drop_contaminated, find_leaks
from settlebook.llm.tiling import IndexedDocument, greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.sessions import LARGE_DATA_SETTINGS, get_executed_plan, with_settings

ITEM = generate_words(1, 40)
OTHER_ITEM = generate_words(2, 20)
BENCHMARK = [
    (1, " ".join(ITEM)),
    (1, " ".join(ITEM)),
    (2, " ".join(OTHER_ITEM)),
    (3, None),
    (4, "One"),
    (5, ""),
]
TEXTS = {
    "verbatim": [*generate_words(3, 20_000), *ITEM],
    "restyled": [f"**{word.upper()}**," for word in ITEM],
    "reordered": [*ITEM[30:], "xx", *ITEM[10:30], "xx", *ITEM[:10]],
    "half": ITEM[:20],
    "two items": [*OTHER_ITEM, *ITEM],
    "under half": ITEM[:19],
    "one part repeated": ITEM[:10] * 9,
    "scattered": ITEM[::-1],
    "ends with a part": ["xx", *ITEM[:19]],
    "starts with the next": [*ITEM[19:38], "xx"],
}


def benchmark(spark, rows=BENCHMARK):
    return create_df(spark, rows, "item_id long, text string")


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(doc) - length + 1):
                if item[i : i + length] == doc[j : j + length]:
                    tiles.append((i, j, length))
                    item[i : i + length], doc[j : j + length] = ["used"] * length, [
                        "taken"
                    ] * length
    return tiles


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_brute_force(item, doc, min_match):
    tiles = greedy_tiles(np.array(item, np.uint64), np.array(doc, np.uint64), min_match)
    assert tiles == brute_force_tiles(item, doc, min_match)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 4),
)
def test_indexed_tiling_matches_brute_force(item, doc, min_match):
    tiles = IndexedDocument(np.array(doc, np.uint64), min_match).tiles(
        np.array(item, np.uint64)
    )
    assert tiles == brute_force_tiles(item, doc, min_match)


def test_indexed_tiling_avoids_full_document_scan_per_item():
    tokens = np.arange(100_000, dtype=np.uint64)
    with patch("settlebook.llm.tiling.greedy_tiles", wraps=greedy_tiles) as tiling_spy:
        tiles = IndexedDocument(tokens, 4).tiles(
            np.append(tokens[90_000:90_030], tokens[50:60])
        )
    assert tiles == [(0, 90_000, 30), (30, 50, 10)]
    assert len(tiling_spy.call_args.args[1]) == 41


def test_finds_full_reordered_and_partial_leaks_regardless_of_block_size(spark):
    docs_df = documents(spark, [" ".join(words) for words in TEXTS.values()])
    leaks_df = find_leaks(docs_df, benchmark(spark))
    rows = leaks_df.collect()
    coverage = {
        name: {leak.item_id: leak.coverage for leak in row.leaks}
        for name, row in zip(TEXTS, rows)
    }
    assert {name: items for name, items in coverage.items() if items} == {
        "verbatim": {1: 1.0},
        "restyled": {1: 1.0},
        "reordered": {1: 1.0},
        "half": {1: 0.5},
        "two items": {1: 1.0, 2: 1.0},
    }
    assert rows[2].leaks[0].tiles == [(0, 32, 10), (10, 11, 20), (30, 0, 10)]
    assert "Exchange" not in get_executed_plan(leaks_df)
    assert (
        sorted(
            find_leaks(
                docs_df, benchmark(spark), TilingConfig(block_bytes=250)
            ).collect()
        )
        == rows
    )


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_SETTINGS])
def test_multi_block_benchmark_shuffles_corpus_only_for_large_leak_counts(
    spark, session_settings
):
    texts = [
        None,
        "",
        "clean",
        *[(None, " ".join(ITEM))] * 3,
        " ".join(ITEM + OTHER_ITEM),
    ]
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **session_settings}
    ):
        leaks_df = find_leaks(
            with_conflicting_columns(documents(spark, texts)),
            benchmark(spark),
            TilingConfig(block_bytes=250),
        )
        assert ("Exchange hashpartitioning" in get_executed_plan(leaks_df)) == bool(
            session_settings
        )
        rows = leaks_df.collect()
    assert sorted([leak.item_id for leak in row.leaks] for row in rows) == [
        [],
        [],
        [],
        [1],
        [1],
        [1],
        [1, 2],
    ]
    assert_other_columns_preserved(rows[0], "leaks")


def test_uncontaminated_edge_case_rows_are_preserved(spark):
    texts = [*EDGE_CASE_TEXTS, (None, "no id"), (None, " ".join(ITEM)), (3, "One")]
    docs_df = with_conflicting_columns(documents(spark, texts))
    clean_rows = drop_contaminated(docs_df, benchmark(spark)).collect()
    assert [row.text for row in clean_rows] == [*EDGE_CASE_TEXTS, "no id", "One"]
    assert_other_columns_preserved(clean_rows[0])
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(texts)
    assert (
        drop_contaminated(docs_df, benchmark(spark, [(None, "again " * 50)])).count()
        == len(texts) - 1
    )
    assert drop_contaminated(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(documents(spark, [None, ""]), benchmark(spark)).count() == 2
    )
