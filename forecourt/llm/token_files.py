"""Write a corpus as token ids in Simple-8b shard files, ordered by doc_id, and read them back.

The output has `shards/*.s8b` and `manifest`, a Parquet table of (file, start, n_docs, n_tokens).
Each task attempt writes shards under unique names and the manifest alone determines which are
committed, so failed or duplicate attempts cannot corrupt the output.

A shard consists of `MAGIC`, the lengths of the six `_LAYOUT` arrays as 64-bit integers, and then
the arrays. All data is little-endian and aligned, so a trainer can memory-map the file.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import simple8b
from forecourt.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    iter_slices_by_bytes,
)
from forecourt.llm.word_cache import WordCache
from forecourt.llm.workers import prepare_workers
from forecourt.operators.joins import lookup_join
from forecourt.sources.files import make_folder, qualify_path
from forecourt.sources.scratch import materialize, scratch_scope

MAGIC = b"S8BIDS01"
_LAYOUT = {
    "doc_ids": "<i8",
    "doc_offsets": "<i8",
    "word_offsets": "<i8",
    "escape_offsets": "<i8",
    "words": "<u8",
    "escapes": "<u2",
}
_MANIFEST_SCHEMA = "file string, start long, n_docs long, n_tokens long"
_NULL_ID = np.iinfo(np.int64).min

_WORD_BATCH_SIZE = 10_000
_VALIDATION_TEXT = "It's 3.5 km.\nZoë  said:\n\n\t(yes) \nΟΔΟΣ 東京 ok "


class Shard(NamedTuple):
    """The document ids, token offsets and packed tokens of a run of consecutive documents."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    tokens: simple8b.PackedIds

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        fields = {**self._asdict(), **self.tokens._asdict()}
        arrays = [
            fields[name].astype(dtype, copy=False) for name, dtype in _LAYOUT.items()
        ]
        lengths = np.array([len(array) for array in arrays], "<i8")
        return b"".join([MAGIC, lengths, *arrays])

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialise a shard without copying. Raise ValueError on bad magic or truncated data."""
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("Not a shard of token ids")
        lengths = np.frombuffer(content, "<i8", len(_LAYOUT), len(MAGIC))
        fields, offset = {}, len(MAGIC) + lengths.nbytes
        for (name, dtype), length in zip(_LAYOUT.items(), lengths):
            fields[name] = np.frombuffer(content, dtype, length, offset)
            offset += fields[name].nbytes
        return cls(
            fields.pop("doc_ids"),
            fields.pop("doc_offsets"),
            simple8b.PackedIds(**fields),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCache:
    """Return an encoder, cached per worker process so that its tasks share the word cache."""
    # Disable tokenizer parallelism by default, as Spark already assigns one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_words(words: pa.Array) -> pa.ListArray:
        id_arrays = []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = (
                words[start : start + _WORD_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(id_arrays)

    encoder = WordCache(encode_words)
    sample = pa.array([_VALIDATION_TEXT])
    if encoder.encode(sample) != encode_words(sample):
        raise ValueError(
            "This tokenizer joins words across white space, which is not supported"
        )
    return encoder


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: WordCache, eos_id: int, shard_bytes: int
) -> Iterator[Shard]:
    for batch in batches:
        for chunk in iter_slices_by_bytes(batch["text"], shard_bytes):
            ids, sizes = flatten_lists(encoder.encode(batch["text"][chunk]))
            ids = np.insert(ids.view(np.uint32), np.cumsum(sizes), eos_id)
            doc_ids = batch["doc_id"][chunk].fill_null(_NULL_ID).to_numpy()
            yield Shard(doc_ids, sizes_to_offsets(sizes + 1), simple8b.pack(ids))


def _resolve_shard_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder}/shards", safe=":/@"))


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert task-local token offsets to global ones. The window runs over one row per task."""
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    joined = lookup_join(
        shards, task_totals.select("task", task_offset.alias("before")), ["task"]
    )
    return joined.selectExpr("file", "before + start AS start", "n_docs", "n_tokens")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_bytes: int = 8 << 20,
) -> None:
    """Tokenise each `text` in `docs`, append `eos_id`, and write the ids in ascending doc_id order.

    `tokenizer_file` is a Hugging Face tokenizers definition and only needs to exist on the driver.
    `folder` must not already contain a manifest and must be accessible to both Spark and Arrow. A
    shard holds whole documents totalling up to `shard_bytes` of text, or a single larger document.

    A null or empty text produces only `eos_id`. Every row is written: null doc_ids sort first, and
    duplicate doc_ids are ordered by a hash of the text. Empty input produces an empty manifest.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = qualify_path(spark, folder)
    make_folder(spark, f"{folder}/shards")
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_shard_folder(folder)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard in _encode_shards(
            batches, _get_encoder(definition.value), eos_id, shard_bytes
        ):
            name = f"{partition_id:06d}-{start:012d}-{uuid.uuid4().hex}.s8b"
            n_tokens = shard.doc_offsets[-1]
            with fs.open_output_stream(f"{path}/{name}") as file:
                file.write(shard.to_bytes())
            entry = {
                "file": name,
                "start": start,
                "n_docs": len(shard.doc_ids),
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([{**entry, "task": partition_id}])
            start += n_tokens

    # Break ties by input partition id so that even identical rows can be split across partitions.
    input_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "spark_partition_id() AS origin"
    )
    sorted_df = input_df.orderBy("doc_id", F.xxhash64("text"), "origin")
    sorted_df = sorted_df.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    with scratch_scope(spark):
        shards = materialize(
            sorted_df.mapInArrow(write_shards, f"{_MANIFEST_SCHEMA}, task long")
        )
        _with_global_offsets(shards).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode the shard files into one (doc_id, start, n_tokens, ids_crc32, ids) row per document.

    `start` is the document's global token offset, and `ids_crc32` is the CRC-32 of its ids as
    little-endian 32-bit integers. If `with_ids` is false, ids are still decoded but not returned.
    """
    prepare_workers(spark)
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_shard_folder(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as file:
                doc_ids, offsets, tokens = Shard.from_bytes(file.readall())
            ids, sizes = simple8b.unpack(tokens, 0, offsets[-1]), np.diff(offsets)
            columns = {
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": sizes,
                "ids_crc32": [
                    zlib.crc32(token_ids) for token_ids in np.split(ids, offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = to_list_array(ids.astype(np.int64), sizes)
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .repartition(num_partitions, "file")
    )
    return manifest.mapInArrow(
        read_shards, f"{schema}, ids array<long>" if with_ids else schema
    )
