"""Tests for the predefined queries (SQL parity and query plans) and the end-to-end pipeline."""

from __future__ import annotations

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from forecourt.llm import queries
from forecourt.plain_sql import load_query_sql
from tests.llm.support import prose, with_clashing_columns
from tests.support import assert_same_rows, capture_plans


@pytest.mark.parametrize(
    "query",
    [
        queries.documents_without_boilerplate,
        queries.document_groups,
        queries.embedding_groups,
    ],
)
def test_query_matches_reference_sql(spark, dealer_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{dealer_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(load_query_sql("llm", query.__name__))
        result = query(spark, dealer_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.document_secrets,
        queries.conversation_json,
    ],
)
def test_native_query_plan_has_no_python_udfs_or_cross_joins(spark, dealer_dir, query):
    for plan in capture_plans(lambda: query(spark, dealer_dir)):
        assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)


def write_corpus(output_dir, texts, labels, items):
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [(doc_id, text, None, "site", None) for doc_id, text in texts],
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "benchmark": (
            {"item_id": long_type, "text": string_type},
            list(enumerate(items)),
        ),
    }
    for name, (column_types, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The low-quality documents, footer and benchmark item are synthetic.
    clean_texts = {n: prose(n, 120) for n in range(80)}
    low_quality_texts = {
        n: prose(n).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    texts = [
        (n, text + "\nall rights kept" * (n % 2)) for n, text in clean_texts.items()
    ]
    texts += [
        *low_quality_texts.items(),
        (200, clean_texts[4] + " more"),
        (201, f"{prose(201)} {prose(-1.5, 20)}"),
    ]
    texts += [(6, clean_texts[6]), (202, clean_texts[5])]
    labels = [(n, 1) for n in range(60)] + [(n, 0) for n in range(100, 130)]
    data_dir = write_corpus(tmp_path, texts, labels, [prose(-1.5, 20)])

    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    rows = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    actual = [(row.doc_id, row.n_chars, row.ids, row.round_trip) for row in rows]
    assert actual == [
        (n, len(text), tokenizer.encode(text), True) for n, text in clean_texts.items()
    ]


@pytest.mark.parametrize(
    "query",
    [queries.packed_token_ids, queries.document_pieces, queries.document_groups],
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path, query):
    def run_query(dir_name, suffix):
        texts = [prose(1, n_words).encode() + b" " + suffix for n_words in (200, 201)]
        table = pa.table({"doc_id": [1, 2], "text": pa.array(texts).view(pa.string())})
        (tmp_path / dir_name).mkdir()
        pq.write_table(table, tmp_path / dir_name / "documents.parquet")
        return query(spark, str(tmp_path / dir_name)).orderBy("doc_id").collect()

    # The corrupted word is synthetic.
    assert run_query("corrupted", b"caf\xff") == run_query(
        "replaced", "caf\ufffd".encode()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).isEmpty()


def test_quality_filter_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, prose(1))], [], [])
    docs = queries.read(spark, data_dir, "documents")
    assert corpus_pipeline.keep_good_quality(spark, docs, data_dir).count() == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_extra_columns(spark, tmp_path, name, stage):
    texts = [(0, None), (1, ""), (None, prose(2)), (3, prose(3, 50_000))]
    data_dir = write_corpus(
        tmp_path, texts, [(0, 1), (1, 1), (3, 1), (None, None)], [None, ""]
    )
    docs = with_clashing_columns(queries.read(spark, data_dir, "documents"))
    result = stage(spark, docs, data_dir)
    assert name == "sentencepiece" or result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "version"), [(n, "extra") for n, _ in texts]
    )
