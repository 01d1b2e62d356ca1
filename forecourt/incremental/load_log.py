"""Write-ahead log for the incremental load: state from prior batches and changes for a new one.

The log uses only natural keys, so it remains valid when a full refresh reassigns surrogate keys.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import all_not_null
from forecourt.operators.clustering import (
    day_cluster_key,
    hash_cluster_key,
    prune_by_sale_date,
)
from forecourt.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    distinct_anti_join,
)
from forecourt.operators.picking import earliest, latest
from forecourt.plans.feed import FIELDS, MEASURES, latest_versions
from forecourt.plans.normalize import KEY_ORDER, NATURAL_KEYS, SALE_KEYS, min_id_per_key
from forecourt.plans.screening import (
    validate_rows,
    raw_if_rejected,
    rejected_rows,
    filter_valid_rows,
)
from forecourt.rules import warehouse_rules
from forecourt.schemas import (
    ARRIVALS,
    COLORS,
    COUNT,
    CUSTOMERS,
    DIMENSIONS,
    MODELS,
    SALES,
    SENT_ORDER,
    Table,
    get_column_types,
)
from forecourt.session import run_concurrently
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize
from forecourt.streaming.ledger import PurchaseLedger
from forecourt.streaming.staging import REJECTED_MESSAGES
from forecourt.streaming.store import BatchContext, StreamStore, StreamTable
from forecourt.warehouse import Warehouse

_SALE_COLUMNS = ("brand_name", "model_name", "color_name", "phone", *MEASURES)


def _define_source_table(table: Table) -> StreamTable:
    """Define the state table holding a dimension's message-sourced values and their send times."""
    key = NATURAL_KEYS[table]
    deduplicate = latest if table is CUSTOMERS else earliest
    return StreamTable(
        f"sources_of_{table.name}",
        get_column_types(*KEY_ORDER[table])
        | {name: ARRIVALS.types[name] for name in SENT_ORDER},
        key=key,
        merge=partial(deduplicate, keys=key, order=SENT_ORDER),
        place=hash_cluster_key(key[-1]),
    )


_LEDGER = PurchaseLedger(_SALE_COLUMNS)
_SOURCE_TABLES = {table: _define_source_table(table) for table in DIMENSIONS}
# Sales inserted by the incremental load, which are the only ones it may delete.
_OWN_SALES = StreamTable(
    "own_sales", get_column_types(*_SALE_COLUMNS), place=day_cluster_key("sale_date")
)

# Changes from the latest batch: dimension rows to upsert, and sales to insert (1) or delete (-1).
SELECTED_DIMENSION_ROWS = {
    t: StreamTable(f"chosen_{t.name}", get_column_types(*KEY_ORDER[t]))
    for t in DIMENSIONS
}
SALES_CHANGES = StreamTable(
    "orders", get_column_types(*_SALE_COLUMNS) | {"change": COUNT}
)


def get_load_log(target: Namespace) -> StreamStore:
    """Return the load log for the target namespace."""
    return StreamStore(target.spark, f"{target.releases.root}/load-log")


def with_sale_keys(purchases: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the lowest model_id, color_id and customer_id per natural key, or null if unmatched."""
    result = purchases
    for table in (MODELS, COLORS, CUSTOMERS):
        id_lookup = min_id_per_key(
            warehouse.named(table), NATURAL_KEYS[table], table.id_column
        )
        result = lookup_join(
            result, id_lookup, NATURAL_KEYS[table], keys_like=purchases
        )
    return result


def _select_dimension_rows(
    table: Table, sound: DataFrame, batch: BatchContext, warehouse: Warehouse
) -> None:
    source_table = _SOURCE_TABLES[table]
    key = NATURAL_KEYS[table]
    incoming = materialize(source_table.merge(source_table.conform(sound)))
    candidates = apply_bloom_filter(
        batch.earlier_rows(source_table, incoming), incoming, key
    )
    previous = candidates.join(incoming, key, "left_semi")
    if table is not CUSTOMERS:
        # Messages can update any customer, but only those catalog rows that this load inserted.
        external_rows = warehouse.named(table).join(previous, key, "left_anti")
        incoming = incoming.join(external_rows, key, "left_anti")
    batch.replace(
        SELECTED_DIMENSION_ROWS[table],
        batch.add(source_table, source_table.merge(incoming.unionByName(previous))),
    )


def _log_sales_changes(
    validated: DataFrame, batch: BatchContext, warehouse: Warehouse
) -> None:
    purchase = F.when(F.isnull("reason"), F.struct(*_SALE_COLUMNS)).alias("purchase")
    incoming = materialize(
        latest_versions(validated.select("id", *SENT_ORDER, purchase))
    )
    changes = materialize(
        with_sale_keys(materialize(_LEDGER.enter(incoming, batch)), warehouse)
    )
    added = changes.filter("change = 1")
    removed = changes.filter("change = -1")

    has_all_keys = all_not_null(SALE_KEYS)
    new_sales = distinct_anti_join(
        added.filter(has_all_keys),
        prune_by_sale_date(warehouse.sales, added),
        KEY_ORDER[SALES],
    )
    inserts = batch.add(
        _OWN_SALES, new_sales.union(added.filter(f"NOT ({has_all_keys})"))
    )
    owned_sales = apply_bloom_filter(
        batch.earlier_rows(_OWN_SALES, removed), removed, _SALE_COLUMNS
    )
    deletes = (
        removed.select(*_SALE_COLUMNS)
        .intersect(owned_sales)
        .withColumn("change", F.lit(-1))
    )
    batch.replace(SALES_CHANGES, inserts.withColumn("change", F.lit(1)).union(deletes))


def enter(
    arrivals: DataFrame, batch: BatchContext, warehouse: Warehouse, today: date | None
) -> None:
    """Log a batch and write its pending changes to SELECTED_DIMENSION_ROWS and SALES_CHANGES."""
    validated = validate_rows(arrivals, warehouse_rules(today), "id", *SENT_ORDER)
    validated = validated.withColumn(
        "reason", F.expr("if(id IS NULL, 'no_id', reason)")
    )
    validated = materialize(
        validated.select("id", *SENT_ORDER, *FIELDS, "reason", raw_if_rejected())
    )
    run_concurrently(
        arrivals.sparkSession,
        lambda: _log_sales_changes(validated, batch, warehouse),
        lambda: batch.add(REJECTED_MESSAGES, rejected_rows(validated).distinct()),
        *(
            partial(
                _select_dimension_rows,
                table,
                filter_valid_rows(validated),
                batch,
                warehouse,
            )
            for table in DIMENSIONS
        ),
    )
