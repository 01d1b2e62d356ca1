"""Tests that Arrow batches sent to Python workers are bounded and batch size does not affect results."""

from __future__ import annotations

import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.workers import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_workers
from tests.support import assert_same_rows, settings

ROWS, ROW_BYTES = 200, 100_000


def batch_sizes(spark):
    """Return the text size in bytes of each Arrow batch in a single task."""

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [len(batch) * ROW_BYTES]})

    prepare_workers(spark)
    texts_df = spark.range(ROWS, numPartitions=1).selectExpr(
        f"rpad(string(id), {ROW_BYTES}) AS text"
    )
    return [
        row.size for row in texts_df.mapInArrow(measure_batches, "size long").collect()
    ]


def test_batch_size_is_bounded_for_long_texts(spark):
    sizes = batch_sizes(spark)
    assert sum(sizes) == ROWS * ROW_BYTES
    assert max(sizes) <= BATCH_BYTES + ROW_BYTES


def test_session_config_overrides_default_batch_size(spark):
    with settings(spark, {BATCH_BYTES_SETTING: str(2 * ROWS * ROW_BYTES)}):
        assert batch_sizes(spark) == [ROWS * ROW_BYTES]


@pytest.mark.parametrize(
    "query",
    [queries.document_groups, queries.packed_token_ids, queries.document_quality],
)
def test_results_are_independent_of_batch_size(spark, dealer_dir, query):
    expected = [tuple(row) for row in query(spark, dealer_dir).collect()]
    with settings(spark, {BATCH_BYTES_SETTING: "8192"}):
        assert_same_rows(query(spark, dealer_dir), expected)
