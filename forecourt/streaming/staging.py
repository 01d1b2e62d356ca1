"""Upsert a stream of new and corrected feed rows into a staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.incremental.staging import get_missing_id_rejects
from forecourt.operators.clustering import range_cluster_key
from forecourt.plans.feed import latest_versions
from forecourt.schemas import ARRIVALS, TEXT
from forecourt.session import run_concurrently
from forecourt.streaming.store import BatchContext, StreamTable

CURRENT_ROWS = StreamTable(
    "staging",
    ARRIVALS.types,
    key=["id"],
    merge=latest_versions,
    place=range_cluster_key("id"),
)
REJECTED_MESSAGES = StreamTable(
    "rejected_messages",
    {**ARRIVALS.types, "reason": TEXT},
    key=["arrival_id"],
    merge=lambda df: df.distinct(),
)


def upsert_staging(messages: DataFrame, batch: BatchContext) -> None:
    """Upsert a batch into CURRENT_ROWS, which holds the latest raw message for each id.

    Versions are ordered by sent time, so a late arrival never overwrites a newer message. A batch
    does not read the table, so its cost is independent of table size. Messages without an id go
    to REJECTED_MESSAGES.
    """
    run_concurrently(
        messages.sparkSession,
        lambda: batch.add(CURRENT_ROWS, latest_versions(messages)),
        lambda: batch.add(REJECTED_MESSAGES, get_missing_id_rejects(messages)),
    )
