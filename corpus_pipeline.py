"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the data directory that also holds
`labels` and `benchmark`. Every stage except the last preserves its input columns. See each
operator's docstring for how it handles null or empty text, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import decontamination, lines, near_duplicates, sentence_pieces
from forecourt.llm.queries import (
    MIN_QUALITY,
    PIECE_MODEL,
    train_quality_model,
    read,
    get_tokenizer_path,
)
from forecourt.session import build_session
from forecourt.sources.scratch import keeping_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the labelled data in `sf_dir`.

    If training produces no non-zero weights, all documents are kept.
    """
    model = train_quality_model(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return (
        docs.filter(model.score(spark) >= MIN_QUALITY) if model.weights.any() else docs
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute `n_chars`."""
    cleaned_df = lines.drop_boilerplate(docs, count_column=None)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks_df = decontamination.find_leaks(docs, read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks_df)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and check that they decode to the original."""
    return sentence_pieces.encode(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first `num_stages` stages, freeing each stage's input once its output is written."""
    if num_stages == 0:
        return read(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with keeping_result(spark) as persist_result:
        return persist_result(
            stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared directory."""
    return _run_stages(len(STAGES), spark, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
