"""Tracks active purchases as feed rows are corrected, regardless of message arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.clustering import day_cluster_key, range_cluster_key
from forecourt.operators.joins import apply_bloom_filter
from forecourt.operators.picking import latest
from forecourt.schemas import ARRIVALS, COUNT, SENT_ORDER, Table, get_column_types
from forecourt.sources.tables import union_by_name
from forecourt.streaming.store import BatchContext, StreamTable


class PurchaseLedger:
    """Maintains two state tables for purchases keyed by `fields`, which must include sale_date.

    `versions` holds the latest message per id, with its purchase, if any, and the purchase it
    retracted. `tallies` counts how many of those messages reference each purchase. They are
    clustered by id and sale date respectively, so a micro-batch reads only the relevant data.
    """

    def __init__(self, fields: Sequence[str]) -> None:
        self.fields = fields
        purchase = Table("purchase", get_column_types(*fields))
        metadata_types = {name: ARRIVALS.types[name] for name in ("id", *SENT_ORDER)}
        self.versions = StreamTable(
            "versions",
            {
                **metadata_types,
                "purchase": purchase.schema,
                "withdrawn": purchase.schema,
            },
            key=["id"],
            merge=partial(latest, keys=["id"], order=SENT_ORDER),
            place=range_cluster_key("id"),
        )
        self.tallies = StreamTable(
            "tallies",
            {**purchase.types, "weight": COUNT},
            key=fields,
            merge=self._summed,
            place=day_cluster_key("sale_date"),
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy(*self.fields).agg(F.sum("weight").alias("weight"))
        return totals.filter("weight <> 0")

    def enter(self, incoming: DataFrame, batch: BatchContext) -> DataFrame:
        """Upsert the incoming messages that are new or newer than the stored version of their id.

        `incoming` must have one (id, sent_at, arrival_id, purchase) row per id. Returns the
        purchases whose reference count rises from zero (change 1) or drops to zero (change -1).
        """
        existing = apply_bloom_filter(
            batch.earlier_rows(self.versions, incoming), incoming, ["id"]
        )
        current_versions = self.versions.merge(existing).select(
            "id", F.struct("*").alias("old")
        )
        updates = incoming.join(current_versions, "id", "left").filter(
            "old IS NULL OR (sent_at, arrival_id) > (old.sent_at, old.arrival_id)"
        )
        upserted = batch.add(
            self.versions, updates.withColumn("withdrawn", F.col("old.purchase"))
        )

        stacked = upserted.selectExpr(
            "stack(2, purchase, 1, withdrawn, -1) AS (purchase, weight)"
        )
        weighted_purchases = stacked.dropna().select("purchase.*", "weight")
        deltas = batch.add(self.tallies, self._summed(weighted_purchases))
        # Bloom filter false positives have no delta, so they produce no change.
        previous = apply_bloom_filter(
            batch.earlier_rows(self.tallies, deltas), deltas, self.fields
        )
        return (
            union_by_name([deltas, previous.withColumn("earlier", F.col("weight"))])
            .groupBy(*self.fields)
            .agg(
                F.expr(
                    "int(sum(weight) > 0) - int(coalesce(sum(earlier), 0) > 0) AS change"
                )
            )
            .filter("change <> 0")
        )
