"""Streaming file source: an inbox folder that receives feed messages as Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import ARRIVALS
from forecourt.sources import files
from forecourt.sources.releases import ReleaseStore

# Sized so that a micro-batch's key count roughly matches the capacity of a join's Bloom filter.
BATCH_BYTES = 200 << 20
_ROWS_PER_FILE = 250_000


def read_inbox(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the messages under `folder`, reading any backlog in batches of `batch_bytes`."""
    reader = spark.readStream.schema(ARRIVALS.schema).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def replay(arrivals: DataFrame, location: str, min_batches: int) -> DataFrame:
    """Write stored messages to an inbox and stream them in at least `min_batches` micro-batches.

    Use this to backfill a new stream. The inbox under `location` is populated only once, so a
    restarted stream sees the same files.
    """
    spark = arrivals.sparkSession
    store = ReleaseStore(spark, location)
    if not store.published():
        rows_per_file = min(math.ceil(arrivals.count() / min_batches), _ROWS_PER_FILE)
        with store.new() as release:
            arrivals.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{release}/inbox"
            )
    [inbox] = store.current("inbox")
    bytes_per_batch = math.ceil(files.get_folder_size(spark, inbox) / min_batches)
    return read_inbox(spark, inbox, min(bytes_per_batch, BATCH_BYTES))
