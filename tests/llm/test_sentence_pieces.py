"""Tests for the suffix-array encoder against the SentencePiece library."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forecourt.llm import queries
from forecourt.llm.piece_lattice import SuffixArray
from forecourt.llm.sentence_pieces import PieceCodec, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(Path(model_file).read_bytes())


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 256]), min_size=1, max_size=80),
    st.lists(st.sampled_from([1, 256]), min_size=1, max_size=11),
)
def test_suffix_array_range_contains_every_occurrence(text, pattern):
    suffix_array = SuffixArray(np.array(text, np.uint16), 11)
    [low], [high] = suffix_array.ranges(np.array([pattern]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(suffix_array.positions[low:high]) == expected


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text("aeinst =-▁\n\r"), min_size=1, max_size=20))
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encode_matches_sentencepiece_for_concatenated_pieces_and_long_words(
    codec, library
):
    rng = random.Random(0)
    pieces = [library.id_to_piece(id_) for id_ in range(259, library.get_piece_size())]
    texts = pieces + ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts += [
        "a" * 30_000,
        " " * 3000,
        prose(0, 8000).replace(" ", ""),
        "=" * 255,
        "=-" * 128,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece_for_control_and_byte_tokens(codec, library):
    word_ids = library.encode("word")
    sequences = [
        [1, *word_ids, 2],
        [0, *word_ids],
        [3 + 0xFF, *word_ids],
        [3 + 0x20, *word_ids],
        [1, 2],
        [],
    ]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_edge_case_rows_round_trip(spark, library, model_file):
    texts = [*EDGE_CASE_TEXTS * 2, prose(1, 100_000), "a▁b"]
    docs = with_clashing_columns(documents(spark, texts)).selectExpr("*", "0 AS ids")
    rows = decode(encode(docs, model_file), model_file).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.text for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.round_trip for row in rows] == [text != "a▁b" for text in texts]
    assert encode(docs.limit(0), model_file).isEmpty()


def test_query_encodes_every_document(spark, library, dealer_dir):
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_table_rows(dealer_dir, "documents")
    }
    rows = queries.document_pieces(spark, dealer_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
