"""Streaming query entry points. Each replays a folder's feed_arrivals and returns the result.

State is stored in scratch space or, if given, in `target`, where a later call resumes the stream.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.feed import FIELDS
from forecourt.plans.normalize import SALE_KEYS
from forecourt.rules import REPORTING_DAY
from forecourt.schemas import ARRIVALS, CUSTOMERS, STAGING
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.tables import read_table
from forecourt.streaming import monitors, normalize, prices, staging
from forecourt.streaming.inbox import replay
from forecourt.streaming.store import StreamJob, StreamStore

REPLAY_BATCHES = 3


def _run_backfill(
    spark: SparkSession, data_dir: str, target: str | None, job: StreamJob
) -> StreamStore:
    """Run `job` over all unprocessed arrivals and return the store holding its output tables."""
    folder = target or create_scratch_folder(spark)
    messages = replay(
        read_table(spark, data_dir, ARRIVALS), f"{folder}/replay", REPLAY_BATCHES
    )
    store = StreamStore(spark, f"{folder}/store")
    store.start(job, messages).awaitTermination()
    return store


def stream_upsert_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the stream into the staging table and return the latest message for each id."""
    store = _run_backfill(spark, data_dir, target, staging.upsert_staging)
    return store.read(staging.CURRENT_ROWS).select(
        *STAGING.columns, "arrival_id", "sent_at"
    )


def stream_normalize_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Normalise the stream into five tables and return the sales joined to their dimensions."""
    store = _run_backfill(
        spark, data_dir, target, partial(normalize.normalize_feed, today=today)
    )
    warehouse = normalize.read_warehouse(store)
    return warehouse.with_dimensions(warehouse.sales).select(
        "sale_id", *SALE_KEYS, *FIELDS
    )


def stream_avg_price_by_brand_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the average price by brand and year after applying all corrections in the stream."""
    store = _run_backfill(spark, data_dir, target, prices.update_prices)
    report = store.read(prices.BRAND_YEAR_PRICES)
    return report.select("brand_name", "year", "sale_count", "price_avg")


def stream_feed_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return daily counts of messages, duplicate deliveries and data quality issues."""
    return _run_backfill(spark, data_dir, target, monitors.update_health).read(
        monitors.DAILY_HEALTH
    )


def stream_phone_conflicts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return one alert for each new name that arrives with an existing customer's phone number."""
    customers = monitors.cluster_by_phone(read_table(spark, data_dir, CUSTOMERS))
    job = partial(monitors.alert_phone_conflicts, customers=customers)
    return _run_backfill(spark, data_dir, target, job).read(monitors.PHONE_ALERTS)
