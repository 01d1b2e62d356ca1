"""SentencePiece encoding and decoding of text columns, producing the same ids as the library.

The library is only used to load and validate the model. `piece_lattice` tokenises the texts in
batches, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forecourt.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_binary_array,
    flatten_lists,
    iter_slices_by_bytes,
    get_text_buffers,
)
from forecourt.llm.piece_lattice import PieceLattice, to_code_points
from forecourt.llm.word_cache import WordCache, find_word_offsets
from forecourt.llm.workers import prepare_workers

SPACE_MARK = "▁"
_LATTICE_BYTES = 120_000
_SLICE_BYTES = 3 << 20
_VALIDATION_TEXT = "  The ﬁrst   unbelievable\ttests:\n½ Ａ naïve 東京 𓀀 "


class PieceCodec:
    """Codec for BPE models with byte fallback and no normaliser. Other models raise ValueError."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            id_: processor.id_to_piece(id_).replace(SPACE_MARK, " ")
            for id_ in ids
            if not any(check(id_) for check in special_checks)
        }
        surfaces = {id_: piece.encode() for id_, piece in pieces.items()}
        surfaces |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids.tolist())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(id_, b"") for id_ in ids], pa.large_binary()
        )
        self._opens_word = np.array(
            [pieces.get(id_, "").startswith(" ") for id_ in ids]
        )

        self._lattice = PieceLattice(
            pieces, np.array([processor.get_score(id_) for id_ in ids])
        )
        self._cache = WordCache(self._encode_words)
        within_words = (
            len(find_word_offsets(*get_text_buffers(pa.array(pieces.values()))))
            == len(pieces) + 1
        )
        if not within_words or self.encode(pa.array([_VALIDATION_TEXT]))[
            0
        ].as_py() != processor.encode(_VALIDATION_TEXT):
            raise ValueError(
                "Only BPE models with byte fallback and no normaliser are supported"
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = iter_slices_by_bytes(words, _LATTICE_BYTES, row_bytes=1)
        return pa.concat_arrays([self._split(words[chunk]) for chunk in chunks])

    def _split(self, words: pa.Array) -> pa.ListArray:
        """Tokenise each word, falling back to one id per byte for out-of-vocabulary characters."""
        data, offsets = get_text_buffers(words)
        code_points = to_code_points(data.tobytes().decode())
        piece_ids = self._lattice.split(code_points, pc.utf8_length(words).to_numpy())
        is_lead_byte = (data & 0xC0) != 0x80
        piece_ids = piece_ids[np.cumsum(is_lead_byte) - 1]
        token_starts = np.flatnonzero(
            (piece_ids == -2) | (is_lead_byte & (piece_ids >= 0))
        )
        ids = np.where(
            piece_ids[token_starts] == -2,
            self._byte_ids[data[token_starts]],
            piece_ids[token_starts],
        )
        return to_list_array(
            ids.astype(np.int32), np.diff(np.searchsorted(token_starts, offsets))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null and empty texts produce empty lists."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        return self._cache.encode(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids, sizes = flatten_lists(id_lists)
        data, piece_offsets = get_text_buffers(self._surfaces.take(ids))
        text_offsets = piece_offsets[sizes_to_offsets(sizes)]
        # Strip the prefix space added by encoding, which is part of the first non-control piece.
        non_empty = np.flatnonzero(np.diff(text_offsets))
        prefix_lengths = np.zeros(len(sizes), int)
        first_pieces = (
            np.searchsorted(piece_offsets, text_offsets[non_empty], "right") - 1
        )
        prefix_lengths[non_empty] = self._opens_word[ids[first_pieces]]
        texts = zip(
            to_binary_array(data, text_offsets).to_pylist(), prefix_lengths.tolist()
        )
        return pa.array(
            [text[start:].decode(errors="replace") for text, start in texts],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast[bytes]:
    prepare_workers(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenise the `text` column, replacing it with `ids`, `n_tokens` and `round_trip`.

    Existing columns with those names are overwritten; all others pass through. Null and empty texts
    produce no ids. `round_trip` is true if the ids decode back to the text, which only fails for
    text containing U+2581, SentencePiece's space marker. Invalid UTF-8 is replaced with U+FFFD.
    `model_file` only needs to exist on the driver.
    """
    model = _broadcast_model(docs, model_file)
    added_cols = {"ids": "array<int>", "n_tokens": "long", "round_trip": "boolean"}
    passthrough_cols = docs.drop("text", *added_cols).columns

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices_by_bytes(batch["text"], _SLICE_BYTES):
                codec = _get_codec(model.value)
                texts = batch["text"][chunk].fill_null("")
                ids = codec.encode(texts)
                yield (
                    batch[chunk]
                    .drop_columns("text")
                    .append_column("ids", ids)
                    .append_column(
                        "n_tokens", pc.list_value_length(ids).cast(pa.int64())
                    )
                    .append_column("round_trip", pc.equal(codec.decode(ids), texts))
                )

    # Alias passthrough columns by position, as not all names survive the round trip through Python.
    alias_exprs = (
        f"`{name.replace('`', '``')}` AS _{i}"
        for i, name in enumerate(passthrough_cols)
    )
    input_df = docs.selectExpr(*alias_exprs, "make_valid_utf8(text) AS text")
    schema_df = input_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in added_cols.items()}
    )
    return input_df.mapInArrow(encode_batches, schema_df.drop("text").schema).toDF(
        *passthrough_cols, *added_cols
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `text` column, overwriting any existing column with that name.

    A null or empty list decodes to an empty string. Null elements and control ids are skipped, and
    an id outside the vocabulary raises an error.
    """
    model = _broadcast_model(df, model_file)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _get_codec(model.value).decode(id_lists)

    return df.withColumn("text", decode_ids(F.array_compact("ids")))
