"""Run each training-data operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (
    chat,
    credentials,
    decontamination,
    embeddings,
    extraction,
    lines,
    near_duplicates,
    quality,
    sentence_pieces,
    token_files,
)
from forecourt.sources.scratch import create_scratch_folder

MIN_QUALITY = 0.7
END_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a quality model on the labelled documents, excluding the holdout set."""
    train_labels = labels.filter(~_is_held_out()).selectExpr(
        "doc_id", "quality AS label"
    )
    return quality.train(quality.sample_labelled_docs(docs, train_labels))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many documents from the same source."""
    cleaned = lines.drop_boilerplate(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "lines_dropped")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which one."""
    docs = read(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return decontamination.build_contamination_report(docs, leaks)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extraction.extract_main_text(read(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, treating it as one repository within its source."""
    docs = read(spark, data_dir, "documents")
    report = credentials.build_secret_report(docs, credentials.find_secrets(docs))
    hashed = report.withColumn("base_spans", F.sha2("base_spans", 256))
    return hashed.withColumnRenamed("base_spans", "base_sha256")


def conversation_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each conversation as canonical JSON, assuming no tools are available."""
    return chat.serialise(
        chat.link_tool_calls(read(spark, data_dir, "conversations"), {})
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label (cosine similarity >= 0.98)."""
    return embeddings.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files under `target` and read back a per-document summary."""
    target = target or create_scratch_folder(spark)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read(spark, data_dir, "documents"), target, tokenizer_path, END_ID
    )
    return token_files.read_token_files(spark, target, with_ids=False)


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether it round-trips."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode(docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a quarter of the labels for evaluation."""
    docs = read(spark, data_dir, "documents")
    score = train_quality_model(docs, read(spark, data_dir, "labels")).score(spark)
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    config = near_duplicates.SimilarityConfig(words=3, threshold=0.85)
    return near_duplicates.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), config
    )
