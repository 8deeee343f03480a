"""Integration tests for the queries and pipeline on the generated corpus."""

import hashlib
import os
import zlib

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from settlebook.llm import queries, sql
from settlebook.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df
from tests.llm.test_packing import encode_plain_text
from tests.llm.test_secret_scan import find_spans_by_regex
from tests.llm.test_toxicity import INSULTS, generate_text_with_words


@pytest.fixture(scope="module")
def with_truth(spark, medium_book):
    """Return a function that runs a query and joins document text and ground-truth labels to the result."""
    docs_pdf, labels_pdf = (
        pd.read_parquet(os.path.join(medium_book, f"{name}.parquet"))
        for name in ("documents", "labels")
    )

    def run_query(query):
        result_pdf = query(spark, medium_book).toPandas()
        assert set(result_pdf.doc_id) == set(docs_pdf.doc_id)
        return result_pdf.merge(docs_pdf, on="doc_id").merge(
            labels_pdf, on="doc_id", how="left"
        )

    return run_query


def pack_token_ids(ids):
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def test_near_duplicates_match_reference_sql(spark, medium_book):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_book}/documents.parquet'"
    )
    expected = connection.sql(sql.NEAR_DUPLICATES).fetchall()
    assert_same_rows(queries.near_duplicates(spark, medium_book).collect(), expected)


def test_detects_all_verbatim_benchmark_leaks(with_truth, medium_book):
    pdf = with_truth(queries.benchmark_leaks)
    items = pd.read_parquet(f"{medium_book}/benchmark.parquet").text
    has_verbatim_leak = pdf.text.map(lambda text: any(item in text for item in items))
    assert (
        has_verbatim_leak.any()
        and pdf.contaminated[has_verbatim_leak].all()
        and pdf.contaminated.mean() < 0.05
    )


def test_secret_digests_match_regex_reference(with_truth):
    for row in with_truth(queries.secret_report).itertuples():
        serialized_spans = ",".join(
            ":".join(map(str, span))
            for span in find_spans_by_regex(row.text, whole_matches=True)
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == list(
            map(serialized_spans.count, ["assign", "access", "hex"])
        )


def test_held_out_toxicity_is_predicted(with_truth):
    pdf = with_truth(queries.toxicity_scores)
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    eval_pdf = pdf[pdf.held_out & pdf.toxic.notna()]
    assert (
        eval_pdf.predicted[eval_pdf.toxic == 1].mean() >= 0.8
        and eval_pdf.predicted[eval_pdf.toxic == 0].mean() <= 0.03
    )


def test_held_out_languages_are_predicted(with_truth):
    pdf = with_truth(queries.language_labels).query("held_out")
    assert (pdf.lang_pred == pdf.lang).mean() >= 0.98


def test_backoff_predicts_held_out_text_better_than_unigrams(with_truth):
    pdf = with_truth(queries.language_model_scores)
    assert set(pdf.train_tokens) == {pdf.n_tokens[~pdf.held_out].sum()}
    assert pdf.base_score[pdf.held_out].sum() < pdf.score[pdf.held_out].sum() < 0


def test_unsupervised_quality_filter_agrees_with_labels(with_truth):
    pdf = with_truth(queries.quality_verdicts).query("not base_failed")
    assert (
        pdf.kept[pdf.quality == 1].mean() >= 0.98
        and pdf.kept[pdf.quality == 0].mean() <= 0.05
    )


def test_shard_assignment_sizes_and_checksums_match_text(with_truth):
    for row in with_truth(queries.shard_assignment).itertuples():
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 8,
            zlib.crc32(row.text.encode()),
        )
        assert row.grown_shard in (row.shard, 24)


def test_packing_is_near_optimal_and_checksums_match(with_truth):
    pdf = with_truth(queries.packed_pieces)
    assert pdf.sequence_id.nunique() <= 1.01 * pdf.length.sum() / 2048
    for row in pdf.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            pack_token_ids(
                [*encode_plain_text(row.text), 0][row.start : row.start + 2048]
            )
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = generate_text_with_words(900, length=30)
    original = generate_text_with_words(901, length=200)
    clean_texts = [
        *(generate_text_with_words(seed) for seed in range(100, 200)),
        original,
        None,
        "",
        *EDGE_CASE_TEXTS[3:5],
    ]
    toxic_texts = [
        generate_text_with_words(seed, *INSULTS[seed % 3 :]) for seed in range(30)
    ]
    # The password is a dummy test value.
    texts = [
        *clean_texts,
        "log in with password=open-sesame now",
        f"{original} Fin.",
        f"{generate_text_with_words(902)} {item}",
        *toxic_texts,
    ]
    tables = {
        "documents": (
            [(n, text, "xx", None, len(text or "")) for n, text in enumerate(texts)],
            DOCUMENTS,
        ),
        "labels": (
            [(n, None, int(text in toxic_texts)) for n, text in enumerate(texts)],
            LABELS,
        ),
        "benchmark": ([(1, item)], BENCHMARK),
    }
    for name, (rows, schema) in tables.items():
        create_df(spark, rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = enumerate([*clean_texts, "log in with password=[SECRET] now"])
    assert {piece.doc_id: piece.ids for piece in pieces} == {
        n: pack_token_ids([*encode_plain_text(t), 0]) for n, t in expected
    }
