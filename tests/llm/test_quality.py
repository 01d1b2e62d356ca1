"""Tests for the quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.quality import sample_labelled_docs, train
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

EXAMPLES_SCHEMA = "text string, label int"


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed).replace(" ", "### ")


def test_held_out_labels_are_predicted_and_excluded_from_training(spark, dealer_dir):
    result = queries.document_quality(spark, dealer_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert len(rows_by_id) == len(read_table_rows(dealer_dir, "documents"))
    for row in rows_by_id.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labelled = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(dealer_dir, "labels")
    ]
    assert (
        np.mean([row.predicted == label for row, label in labelled if row.held_out])
        >= 0.97
    )

    docs = queries.read(spark, dealer_dir, "documents").repartition(5)
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels = queries.read(spark, dealer_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    retrained_scores = docs.select(
        "doc_id", queries.train_quality_model(docs, labels).score(spark)
    ).collect()
    assert all(
        abs(score - rows_by_id[doc_id].score) < 1e-9
        for doc_id, score in retrained_scores
    )


def test_model_is_sparse_and_scores_texts_independently(spark):
    rows = [(prose(n), 1) for n in range(60)] + [
        (make_corrupted_text(n), 0) for n in range(60, 120)
    ]
    rows += [rows[0], (None, 1), ("x", None), ("x", 7)]
    model = train(
        with_clashing_columns(create_local_dataframe(spark, rows, EXAMPLES_SCHEMA))
    )
    assert 0 < np.count_nonzero(model.weights) < 1000

    texts = [
        prose(200),
        prose(201, 200_000),
        make_corrupted_text(202),
        *EDGE_CASE_TEXTS,
        "one",
    ]
    scores = model.probabilities(pa.array(texts))
    assert min(scores[:2]) > 0.9 and scores[2] < 0.1 and scores[3] == scores[4]
    unbatched_scores = [
        (n, model.probabilities(pa.array([text], pa.string()))[0])
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        documents(spark, texts).select("doc_id", model.score(spark)), unbatched_scores
    )


def test_empty_training_set_produces_neutral_scores(spark):
    model = train(create_local_dataframe(spark, [], EXAMPLES_SCHEMA))
    assert model.probabilities(pa.array(EDGE_CASE_TEXTS)).tolist() == [0.5] * len(
        EDGE_CASE_TEXTS
    )
    assert documents(spark, []).select(model.score(spark)).isEmpty()


def test_sample_respects_row_limit(spark):
    docs = documents(spark, map(prose, range(50)))
    assert (
        sample_labelled_docs(docs, docs.selectExpr("doc_id", "1 AS label"), 20).count()
        == 20
    )
