"""Tests for Simple-8b encoding, and for token files against the tokenizers library."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import queries, simple8b
from forecourt.llm.token_files import Shard, read_token_files, write_token_files
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=12), st.data()
)
def test_pack_unpack_round_trips_any_slice(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, n) for bits, n in runs)]
    ).astype("u4")
    packed = simple8b.pack(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_pack_fills_each_word_to_capacity():
    for selector in range(13):
        ids = np.full(simple8b.COUNTS[selector], 2 ** simple8b.WIDTHS[selector] - 1)
        assert (simple8b.pack(ids).words >> 60).tolist() == [selector]


def test_oversized_id_is_escaped_without_increasing_bit_width():
    packed = simple8b.pack(np.array([1, 2, 2**15 + 3, 4]))
    assert packed.words.tolist() == [12 << 60 | 4 << 45 | 3 << 30 | 2 << 15 | 1]
    assert packed.escapes.tolist() == [2 << 6 | 1]


def test_rejects_truncated_or_unrecognized_file():
    content = Shard(
        np.array([7]), np.array([0, 99]), simple8b.pack(np.arange(99))
    ).to_bytes()
    for corrupted in (content[:-1], b"x" + content):
        with pytest.raises(ValueError):
            Shard.from_bytes(corrupted)


def expected_rows(tokenizer_name, docs):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    sequences = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in docs
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), offset, ids in zip(docs, offsets, sequences)
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, as_if_large, name
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), "x" * 20_000, *map(prose, range(200))]
    docs = [(None, "first"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs_df = create_local_dataframe(
        spark, [(*doc, None) for doc in docs[::-1]], DOCUMENTS_SCHEMA
    )
    output_dir = tmp_path / "odd +% name"
    tokenizer_path = queries.get_tokenizer_path(name)
    write_token_files(
        with_clashing_columns(docs_df),
        str(output_dir),
        tokenizer_path,
        1,
        shard_bytes=20_000,
    )
    assert len(list(output_dir.glob("shards/*.s8b"))) > 8
    (output_dir / "shards" / "left-by-a-lost-task.s8b").write_bytes(b"cut")
    tokens_df = read_token_files(spark, str(output_dir))
    assert collect_tuples(tokens_df.orderBy("start")) == expected_rows(name, docs)


def test_empty_table_writes_no_documents(spark, tmp_path):
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_summarizes_every_document(spark, dealer_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(dealer_dir, "documents")
    )
    expected = [row[:4] for row in expected_rows(queries.WORD_TOKENIZER, docs)]
    assert_same_rows(queries.packed_token_ids(spark, dealer_dir), expected)
