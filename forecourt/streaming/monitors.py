"""Feed stream monitoring: daily data quality metrics and alerts on customer name conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.clustering import (
    hash_cluster_key,
    range_cluster_key,
    cluster_rows,
    prune_by_cluster_key,
)
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    distinct_anti_join,
)
from forecourt.plans.feed import NAME_COLUMNS, parse_feed
from forecourt.plans.normalize import min_id_per_key
from forecourt.schemas import COUNT, DAY, ID, TEXT
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name
from forecourt.streaming.store import BatchContext, StreamTable

_QUALITY_COUNT_TYPES = {
    "incomplete_count": COUNT,
    "malformed_count": COUNT,
    "late_count": COUNT,
}

# One row per message, with its contribution to that day's data quality counts.
SEEN_MESSAGES = StreamTable(
    "seen_messages",
    {"arrival_id": ID, "sent_day": DAY, **_QUALITY_COUNT_TYPES},
    place=range_cluster_key("arrival_id"),
)
DAILY_HEALTH = StreamTable(
    "daily_health",
    {
        "sent_day": DAY,
        "message_count": COUNT,
        "repeat_count": COUNT,
        **_QUALITY_COUNT_TYPES,
    },
)
PHONE_ALERTS = StreamTable(
    "phone_alerts",
    {"phone": TEXT, "first_name": TEXT, "last_name": TEXT, "customer_id": ID},
    place=hash_cluster_key("phone"),
)


def update_health(
    messages: DataFrame, batch: BatchContext, late_after_days: int = 30
) -> None:
    """Aggregate a batch into DAILY_HEALTH by sent date, regardless of arrival time.

    Each message is counted once, and redeliveries are counted in `repeat_count`. A message is late
    if it reports a sale made more than `late_after_days` before it was sent.
    """
    deliveries = parse_feed(messages, "arrival_id", "sent_at").selectExpr(
        "arrival_id",
        "date(sent_at) AS sent_day",
        "int(NOT complete) AS incomplete_count",
        "int(malformed) AS malformed_count",
        f"if(datediff(date(sent_at), sale_date) > {late_after_days:d}, 1, 0) AS late_count",
    )
    new_messages = distinct_anti_join(
        deliveries, batch.earlier_rows(SEEN_MESSAGES, messages), ["arrival_id"]
    )
    first_deliveries = batch.add(SEEN_MESSAGES, new_messages)
    # Count every delivery as a duplicate, then subtract one for each message's first delivery.
    count_dfs = [
        batch.earlier_rows(DAILY_HEALTH),
        deliveries.selectExpr("sent_day", "1 AS repeat_count"),
        first_deliveries.selectExpr("*", "1 AS message_count", "-1 AS repeat_count"),
    ]
    totals = (
        F.sum(name).alias(name) for name in DAILY_HEALTH.columns if name != "sent_day"
    )
    batch.replace(
        DAILY_HEALTH, union_by_name(count_dfs).groupBy("sent_day").agg(*totals)
    )


def cluster_by_phone(customers: DataFrame) -> DataFrame:
    """Materialize customers clustered by phone, so each batch can skip data for other phones."""
    return materialize(cluster_rows(customers, PHONE_ALERTS.place))


def alert_phone_conflicts(
    messages: DataFrame, batch: BatchContext, customers: DataFrame
) -> None:
    """Append to PHONE_ALERTS the first time an existing phone number arrives with a new name.

    A name is new if no customer with that phone has it. The next strict load would fail on it.
    """
    buyer_key = ["phone", *NAME_COLUMNS]
    buyers = (
        filter_without_pushdown(parse_feed(messages), "phone IS NOT NULL")
        .select(*buyer_key)
        .distinct()
    )
    buyers = materialize(buyers)
    candidate_customers = materialize(
        apply_bloom_filter(
            prune_by_cluster_key(customers, buyers, PHONE_ALERTS.place),
            buyers,
            ["phone"],
        )
    )
    existing_alerts = batch.earlier_rows(PHONE_ALERTS, buyers)
    unmatched_buyers = distinct_anti_join(
        distinct_anti_join(buyers, candidate_customers, buyer_key),
        existing_alerts,
        buyer_key,
    )
    customer_ids = min_id_per_key(candidate_customers, ["phone"], "customer_id")
    batch.add(
        PHONE_ALERTS,
        lookup_join(
            unmatched_buyers, customer_ids, ["phone"], "inner", keys_like=buyers
        ),
    )
