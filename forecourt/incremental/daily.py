"""End-to-end incremental load into all five warehouse tables, preserving existing ids.

The result depends only on which messages were received, not on how they were batched or ordered.
To guarantee this, the load keeps a write-ahead log alongside the tables. Each batch and its
resulting changes are logged first and then applied. After an interruption, the next load applies
any pending changes before processing new data.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.incremental import load_log
from forecourt.operators.clustering import prune_by_sale_date
from forecourt.operators.joins import (
    join_on,
    lookup_join,
    apply_bloom_filter,
    distinct_anti_join,
)
from forecourt.operators.keys import (
    get_max_id,
    assign_ids_to_new_rows,
    assign_sequential_ids,
)
from forecourt.plans.normalize import KEY_ORDER, NATURAL_KEYS, with_brand_id
from forecourt.schemas import BRANDS, DIMENSIONS, MODELS, SALES, WAREHOUSE_TABLES, Table
from forecourt.session import run_concurrently
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import create_local_dataframe, union_by_name
from forecourt.streaming.store import StreamStore
from forecourt.warehouse import Warehouse


def _apply_dimension_changes(table: Table, log: StreamStore, target: Namespace) -> None:
    """Upsert the logged dimension rows. Append unless an update requires rewriting the table."""
    warehouse = Warehouse(target.read)
    key = NATURAL_KEYS[table]
    existing = warehouse.named(table)
    incoming = log.read(load_log.SELECTED_DIMENSION_ROWS[table])
    referencing_df = warehouse.models if table is BRANDS else warehouse.sales
    inserts = assign_ids_to_new_rows(
        incoming, existing, key, table.id_column, [referencing_df]
    )
    if table is MODELS:
        inserts = with_brand_id(inserts, warehouse.brands)

    values = F.struct(*KEY_ORDER[table])
    incoming_values = incoming.select(*key, values.alias("new"))
    matched = lookup_join(
        apply_bloom_filter(existing, incoming, key), incoming_values, key, "inner"
    )
    changes = materialize(
        matched.filter(values != F.col("new")).select(table.id_column, "new")
    )
    if changes.isEmpty():
        target.append(table, table.conform(inserts))
        return
    updated = lookup_join(existing, changes, [table.id_column]).withColumns(
        {
            name: F.expr(f"if(new IS NULL, {name}, new.{name})")
            for name in KEY_ORDER[table]
        }
    )
    target.replace(table, union_by_name([updated, inserts]))


def _apply_sales_changes(log: StreamStore, target: Namespace) -> None:
    """Apply the logged sales changes. Append unless a delete requires rewriting the table."""
    warehouse = Warehouse(target.read)
    key = KEY_ORDER[SALES]
    changes = materialize(
        load_log.with_sale_keys(log.read(load_log.SALES_CHANGES), warehouse)
    )
    inserts, deletes = (
        changes.filter(f"change = {sign}").select(*key) for sign in (1, -1)
    )
    new_sales = distinct_anti_join(
        inserts, prune_by_sale_date(warehouse.sales, inserts), key
    )
    new_sales_with_ids = assign_sequential_ids(
        new_sales, key, "sale_id", get_max_id(warehouse.sales, "sale_id")
    )
    if deletes.isEmpty():
        target.append(SALES, new_sales_with_ids)
        return
    candidates = apply_bloom_filter(
        prune_by_sale_date(warehouse.sales, deletes), deletes, key
    )
    deleted_ids = materialize(
        join_on(candidates, deletes, key, "left_semi", key).select("sale_id")
    )
    retained_sales = lookup_join(warehouse.sales, deleted_ids, ["sale_id"], "left_anti")
    target.replace(SALES, union_by_name([retained_sales, new_sales_with_ids]))


def _apply_pending_changes(log: StreamStore, target: Namespace) -> None:
    """Apply any pending batch. An even release logs a batch; the next one marks it as applied."""
    release_number = log.releases.last_number()
    if release_number % 2 == 0:
        with scratch_scope(target.spark), log.releases.new(release_number + 1):
            for table in DIMENSIONS:
                _apply_dimension_changes(table, log, target)
            _apply_sales_changes(log, target)


def _count_table_rows(target: Namespace) -> list[int]:
    return run_concurrently(
        target.spark, *(target.read(table).count for table in WAREHOUSE_TABLES)
    )


def load_arrivals(
    arrivals: DataFrame, target: Namespace, today: date | None = None
) -> DataFrame:
    """Incrementally load the messages in `arrivals` into the warehouse in `target`.

    The sales table keeps rows written by other jobs, plus one row per distinct valid purchase in
    the latest message for each id. A correction therefore deletes the sale it supersedes, and a
    stale message changes no sales. Any valid message can add a car or customer. A customer's name
    comes from the latest one, and a new brand's origin or model's consumption from the earliest.

    Invalid messages go to the log's rejected_messages table. Returns rows_before and rows_added
    for each table; for sales, rows_added is net of deletes.
    """
    target.create(*WAREHOUSE_TABLES)
    log = load_log.get_load_log(target)
    counts_before = _count_table_rows(target)
    _apply_pending_changes(log, target)
    log_batch = partial(load_log.enter, warehouse=Warehouse(target.read), today=today)
    log.apply(log_batch, arrivals, log.releases.last_number() + 1)
    _apply_pending_changes(log, target)

    counts = zip(WAREHOUSE_TABLES, counts_before, _count_table_rows(target))
    rows = [(table.name, before, after - before) for table, before, after in counts]
    return create_local_dataframe(
        target.spark, rows, "table_name string, rows_before long, rows_added long"
    )
