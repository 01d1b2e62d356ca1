"""Append incoming sales to the fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import first_matching_label
from forecourt.incremental.staging import get_missing_id_rejects
from forecourt.operators.joins import distinct_anti_join
from forecourt.operators.keys import get_max_id, assign_sequential_ids
from forecourt.plans.feed import latest_versions
from forecourt.plans.normalize import KEY_ORDER, SALE_KEYS, resolve_keys
from forecourt.plans.screening import (
    validate_rows,
    raw_if_rejected,
    rejected_rows,
    filter_valid_rows,
)
from forecourt.rules import warehouse_rules
from forecourt.schemas import ARRIVALS, SALES, TEXT, Table
from forecourt.session import run_concurrently
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.warehouse import Warehouse

REJECTED_SALES = Table("rejected_sales", {**ARRIVALS.types, "reason": TEXT})


def _resolve_latest_messages(
    arrivals: DataFrame, dimensions: Warehouse, today: date | None
) -> DataFrame:
    """Resolve the latest message per id to a sale. Rejected rows carry `raw` and a `reason`."""
    messages = materialize(latest_versions(arrivals))
    validated = validate_rows(messages, {SALES: warehouse_rules(today)[SALES]})
    missing_key_reason = first_matching_label(
        {f"unknown_{k.removesuffix('_id')}": f"{k} IS NULL" for k in SALE_KEYS}
    )
    resolved = resolve_keys(validated, dimensions).withColumn(
        "reason", F.coalesce("reason", missing_key_reason)
    )
    return materialize(resolved.select(*KEY_ORDER[SALES], "reason", raw_if_rejected()))


def append_new(
    arrivals: DataFrame,
    dimensions: Warehouse,
    target: Namespace,
    today: date | None = None,
) -> DataFrame:
    """Append incoming sales that are not yet in the `target` sales table, and return them.

    Only the latest message per id is used. If it is invalid, or its model, color or customer is
    missing from `dimensions`, it goes to REJECTED_SALES. Both appends skip existing rows, so the
    job is idempotent across reruns and restarts.
    """
    target.create(SALES, REJECTED_SALES)
    existing_sales = target.read(SALES)
    max_id = get_max_id(existing_sales, "sale_id")
    with scratch_scope(target.spark):
        messages = _resolve_latest_messages(arrivals, dimensions, today)

        def append_sales() -> None:
            key = KEY_ORDER[SALES]
            sales = filter_valid_rows(messages).select(*key)
            new_sales = assign_sequential_ids(
                distinct_anti_join(sales, existing_sales, key), key, "sale_id", max_id
            )
            target.append(SALES, new_sales)

        def append_rejects() -> None:
            rejected = rejected_rows(messages).unionByName(
                get_missing_id_rejects(arrivals)
            )
            existing_rejects = target.read(REJECTED_SALES)
            target.append(
                REJECTED_SALES,
                distinct_anti_join(rejected, existing_rejects, ["arrival_id"]),
            )

        run_concurrently(target.spark, append_sales, append_rejects)
    return target.read(SALES).filter(F.col("sale_id") > max_id)
