"""Normalise a stream of feed messages into five tables with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forecourt.operators.clustering import day_cluster_key, hash_cluster_key
from forecourt.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    distinct_anti_join,
)
from forecourt.operators.keys import assign_sequential_ids
from forecourt.operators.picking import earliest
from forecourt.plans.feed import FIELDS
from forecourt.plans.normalize import KEY_ORDER, NATURAL_KEYS
from forecourt.plans.screening import (
    validate_rows,
    raw_if_rejected,
    rejected_rows,
    filter_valid_rows,
)
from forecourt.rules import warehouse_rules
from forecourt.schemas import (
    ARRIVALS,
    BRANDS,
    COLORS,
    CUSTOMERS,
    ID,
    MODELS,
    SALES,
    SENT_ORDER,
    TEXT,
    Table,
)
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name
from forecourt.streaming.staging import REJECTED_MESSAGES
from forecourt.streaming.store import BatchContext, StreamStore, StreamTable
from forecourt.warehouse import Warehouse


def _dimension_stream_table(
    table: Table, extra_types: Mapping[str, DataType] | None = None
) -> StreamTable:
    """Define a dimension that tracks each row's source message, so merges keep the earliest."""
    types = {
        **table.types,
        **(extra_types or {}),
        **{name: ARRIVALS.types[name] for name in SENT_ORDER},
    }
    key = [table.id_column]
    cluster_key = hash_cluster_key(NATURAL_KEYS[table][-1])
    merge = partial(earliest, keys=key, order=SENT_ORDER)
    return StreamTable(table.name, types, key=key, merge=merge, place=cluster_key)


_STREAM_TABLES = {
    BRANDS: _dimension_stream_table(BRANDS),
    MODELS: _dimension_stream_table(MODELS, {"brand_name": TEXT}),
    COLORS: _dimension_stream_table(COLORS),
    CUSTOMERS: _dimension_stream_table(CUSTOMERS),
    SALES: StreamTable(SALES.name, SALES.types, place=day_cluster_key("sale_date")),
}
_MAX_IDS = StreamTable("highest_ids", {"table_name": TEXT, "id": ID})


def read_warehouse(store: StreamStore) -> Warehouse:
    """Read the five warehouse tables as of the last committed batch.

    Sales are opened first. Dimension keys are never removed, so referential integrity holds even
    if another batch commits between the reads.
    """
    return Warehouse.of(
        {
            table: table.conform(store.read(_STREAM_TABLES[table]))
            for table in reversed(_STREAM_TABLES)
        }
    )


def _extend_dimension(
    batch: BatchContext, table: Table, accepted: DataFrame, highest: Mapping[str, int]
) -> DataFrame:
    """Upsert the earliest row for each natural key in the batch and return the keys and ids."""
    stream_table = _STREAM_TABLES[table]
    natural_key = NATURAL_KEYS[table]
    id_column = table.id_column
    existing_df = batch.earlier_rows(stream_table, accepted)
    attributes = F.struct(
        *(
            column
            for column in stream_table.columns
            if column not in (id_column, *natural_key)
        )
    )
    merged_df = (
        union_by_name(
            [accepted, apply_bloom_filter(existing_df, accepted, natural_key)]
        )
        .groupBy(*natural_key)
        .agg(
            F.max(id_column).alias(id_column),
            F.min_by(attributes, F.struct(*SENT_ORDER)).alias("details"),
            F.bool_or(F.isnull(id_column)).alias("in_batch"),
        )
        .filter("in_batch")
        .select(
            *natural_key, id_column, "details.*", F.isnotnull(id_column).alias("known")
        )
    )
    # Existing keys sort last and keep their ids. Splitting them off would scan the history twice.
    numbered_df = assign_sequential_ids(
        merged_df, ["known", *natural_key], "number", highest.get(table.name, 0)
    )
    keyed_df = numbered_df.withColumn(id_column, F.coalesce(id_column, "number"))
    return batch.add(stream_table, keyed_df).select(*natural_key, id_column)


def normalize_feed(
    messages: DataFrame, batch: BatchContext, today: date | None = None
) -> None:
    """Load a batch's new brands, models, colors, customers and sales into the five tables.

    Messages that fail row-level validation go to REJECTED_MESSAGES. Message ids are ignored, so
    corrections do not retract earlier rows. Origin, consumption and names come from the earliest
    sent message for each key, so a late arrival can change them but never the surrogate key.
    Dimensions and sales are committed atomically, which preserves referential integrity.
    """
    validated_df = validate_rows(messages, warehouse_rules(today), *SENT_ORDER)
    validated_df = materialize(
        validated_df.select(*SENT_ORDER, *FIELDS, "reason", raw_if_rejected())
    )
    accepted = filter_valid_rows(validated_df)
    max_ids = dict(batch.earlier_rows(_MAX_IDS).collect())
    upsert_dimension = partial(_extend_dimension, batch, highest=max_ids)

    def upsert_brands_and_models() -> tuple[DataFrame, DataFrame]:
        brands = upsert_dimension(BRANDS, accepted)
        return brands, upsert_dimension(
            MODELS, lookup_join(accepted, brands, NATURAL_KEYS[BRANDS])
        )

    (brands, models), colors, customers, _ = run_concurrently(
        messages.sparkSession,
        upsert_brands_and_models,
        lambda: upsert_dimension(COLORS, accepted),
        lambda: upsert_dimension(CUSTOMERS, accepted),
        lambda: batch.add(REJECTED_MESSAGES, rejected_rows(validated_df).distinct()),
    )

    sales, written = accepted, {MODELS: models, COLORS: colors, CUSTOMERS: customers}
    for table, ids in written.items():
        sales = lookup_join(sales, ids, NATURAL_KEYS[table], keys_like=accepted)
    dedup_key = KEY_ORDER[SALES]
    existing_sales = batch.earlier_rows(_STREAM_TABLES[SALES], accepted)
    new_sales = distinct_anti_join(sales.select(*dedup_key), existing_sales, dedup_key)
    keyed_sales = assign_sequential_ids(
        new_sales, dedup_key, "sale_id", max_ids.get(SALES.name, 0)
    )
    written |= {BRANDS: brands, SALES: batch.add(_STREAM_TABLES[SALES], keyed_sales)}

    ids = (
        written[t].selectExpr(f"'{t.name}' AS table_name", f"{t.id_column} AS id")
        for t in written
    )
    ids_by_table = union_by_name([batch.earlier_rows(_MAX_IDS), *ids]).groupBy(
        "table_name"
    )
    batch.replace(_MAX_IDS, ids_by_table.agg(F.max("id").alias("id")))
