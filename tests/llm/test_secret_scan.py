"""Tests for secret scanning and redaction. All keys and passwords are dummy values."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from settlebook.llm import queries, randomness
from settlebook.llm.secret_scan import (
    compute_evidence_thresholds,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.sessions import get_executed_plan

SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
NAME_PARTS = "Abstract Factory Manager Request Handler Settlement Provider Default Stream Buffer".split()


def find_spans_by_regex(text, whole_matches=False):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_keys(count, seed=0):
    rng = random.Random(seed)
    alphabets = list(randomness.ALPHABETS.values())
    return [
        "".join(rng.choices(alphabets[n % 8], k=rng.randint(32, 63)))
        for n in range(count)
    ]


def test_pattern_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        "Q7" * 4,
        "ab12" * 3,
        "x.y",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts += ["token=token = abcdefg", "😀 secret=abcdef " * 3000]
    scanned_df = scan_secrets(with_conflicting_columns(documents(spark, texts)))
    rows = scanned_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == find_spans_by_regex(row.text)
    assert_other_columns_preserved(rows[0], "secrets")
    assert not re.search("EvalPython|Exchange", get_executed_plan(scanned_df))


def test_reported_assignment_spans_start_at_keyword(spark, tmp_path):
    expected = {
        f'😀 Token = "{"a" * 24}"': "assign:2:35,hex:11:35",
        f"api_key:AKIA{'A' * 16}": "assign:0:28,access:8:28",
        "password=short secret='abcdef'": "assign:15:29",
        "token=token = abcdefg": "",
        None: "",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_report(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected.values())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(s.encode()).hexdigest() for s in expected.values()
    ]
    assert [row[1:4] for row in rows] == [
        (1, 0, 1),
        (1, 1, 0),
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_reports_random_keys_but_not_non_random_tokens(spark):
    rng = random.Random(1)
    non_secrets = ["".join(rng.sample(NAME_PARTS, 5)) for _ in range(300)]
    non_secrets += [
        "Ab1" * 12,
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "usr/local/lib/python3/site-packages/tools",
    ]
    non_secrets += ["Donaudampfschifffahrtsgesellschaft", "12345678901234567890123"]
    keys = generate_random_keys(400)
    rows = scan_secrets(
        documents(spark, [f"see {token} here" for token in keys + non_secrets])
    ).collect()
    reported = {
        row.text[span.start : span.end]
        for row in rows
        for span in row.secrets
        if span.kind == "random"
    }
    assert len(reported & set(keys)) >= 0.97 * len(keys)
    assert not reported & set(non_secrets)


def test_p_values_of_random_keys_are_near_uniform(spark):
    token = col("text")
    p_values_df = documents(spark, generate_random_keys(1600)).select(
        randomness.randomness_p_value(token, randomness.detect_encoding(token))
    )
    p_values = [p for (p,) in p_values_df.collect()]
    assert sum(p < 0.05 for p in p_values) / 1600 == pytest.approx(0.05, abs=0.03)
    assert sum(p < 0.5 for p in p_values) / 1600 == pytest.approx(0.5, abs=0.08)


def test_evidence_thresholds_are_computed_per_length_bucket(spark):
    rng = random.Random(2)
    short_keys = [
        "".join(rng.choices(randomness.ALPHABETS["base62"], k=24)) for _ in range(5)
    ]
    assert set(
        compute_evidence_thresholds(
            documents(spark, ["Ab1" * 30] * 200 + short_keys), 0.01
        )
    ) == {"base62:7"}
    assert compute_evidence_thresholds(documents(spark, []), 0.01) == {}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015"
    expected = {
        f'é token = "{key}" 😀': 'é token = "[SECRET]" 😀',
        f"{key} and password=xx{key}yy.{key}": "[SECRET] and password=[SECRET]",
        f"AKIA{'A' * 16}{'a' * 24}": "[SECRET]",
        "secret=abcdef " * 3000: "secret=[SECRET] " * 3000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = redact_secrets(
        with_conflicting_columns(documents(spark, list(expected)))
    ).collect()
    assert [row.text for row in rows] == list(expected.values())
    assert_other_columns_preserved(rows[0])
