"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

from forecourt.llm import queries
from forecourt.llm.credentials import find_secrets, build_secret_report
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
HEX_SECRET = "9f8e7d6c5b4a3f2e1d0c9b8a7f6e5d4c"


def reference_scan(text):
    """Return the match count for each secret kind, then all spans as a comma-separated string."""
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(RULES))
    )
    return *counts, ",".join(span[2] for span in spans)


def test_base_spans_match_reference_scan(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "toKen",
        "=",
        " = ",
        ': "',
        "'",
        "=",
        " ",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[:20],
        "AKIA",
        "QRSTUV234567",
        "short",
        "𓀀",
        "é",
        "\n",
        "token=secret",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "a" * 500_000, f"𓀀 token={HEX_SECRET} " * 20_000]
    docs = with_clashing_columns(documents(spark, texts))
    report = build_secret_report(docs, find_secrets(docs)).collect()
    assert_same_rows(
        [row[:5] for row in report],
        [(doc_id, *reference_scan(text)) for doc_id, text in enumerate(texts)],
    )
    for row in report:
        base_spans = (
            span for span in row.spans.split(",") if not span.startswith("owned")
        )
        assert ",".join(base_spans) == row.base_spans


def test_assignment_span_covers_full_match_and_secret_span_covers_value(spark):
    docs = documents(spark, ['𓀀 "API_KEY" : "k7Qp2xv9", token=k7Qp2xv'])
    secrets = find_secrets(docs)
    assert_same_rows(
        secrets.select("kind", "match_start", "start", "end"), [("assign", 3, 15, 23)]
    )
    report = build_secret_report(docs, secrets).select("base_spans", "spans")
    assert_same_rows(report, [("assign:3:23", "assign:3:23,owned:15:23")])


def test_owner_count_distinguishes_examples_from_live_secrets(spark, either_size):
    example_secret = "Zq8vN2xKp4Lm7Rt1Wy5Bc9Df3Gh"
    live_secret = "Hj6Kl0Pq2Rs8Tu4Vw1Xy7Za5Bc"
    rows = [(n, f"token={HEX_SECRET} {example_secret}", f"owner {n}") for n in range(3)]
    rows += [(n, f"use {live_secret}", "alone") for n in range(10, 40)]
    rows += [(50, "password=changeme1", None), *[(None, "secret: k7Qp2xv9", None)] * 2]
    docs = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    secrets = find_secrets(docs)
    assert_same_rows(
        secrets.select("kind", "n_repositories", "n_owners", "verdict").distinct(),
        [
            *((kind, 3, 3, "example") for kind in ("assign", "hex", "opaque")),
            ("opaque", 30, 1, "live"),
            ("assign", 1, 1, "placeholder"),
            ("assign", 1, 1, "live"),
        ],
    )
    spans = ["assign:0:38,hex:6:38"] * 3 + ["owned:4:30"] * 30
    spans += ["assign:0:18", *["assign:0:16,owned:8:16"] * 2]
    expected = [(row[0], doc_spans) for row, doc_spans in zip(rows, spans)]
    assert_same_rows(
        build_secret_report(docs, secrets).select("doc_id", "spans"), expected
    )


def test_empty_input_produces_empty_report(spark):
    docs = documents(spark, [])
    assert build_secret_report(docs, find_secrets(docs)).isEmpty()


def test_document_secrets_query_hashes_base_spans(spark, dealer_dir):
    expected = []
    for doc in read_table_rows(dealer_dir, "documents"):
        *counts, spans = reference_scan(doc["text"])
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest())
        )
    rows = queries.document_secrets(spark, dealer_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
