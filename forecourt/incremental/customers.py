"""Customer dimension maintenance: upserts, name history and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import dial_digits
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import assign_ids_to_new_rows
from forecourt.operators.picking import latest
from forecourt.operators.sequences import find_consecutive_runs
from forecourt.plans.feed import HAS_BUYER, NAME_COLUMNS, parse_feed
from forecourt.rules import warehouse_rules
from forecourt.schemas import (
    COUNT,
    CUSTOMERS,
    TIMESTAMP_NTZ,
    SALES,
    SENT_ORDER,
    TEXT,
    Table,
)
from forecourt.session import run_concurrently
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.warehouse import Warehouse

NAME_HISTORY = Table(
    "customer_names",
    {
        "phone": TEXT,
        "version_no": COUNT,
        "first_name": TEXT,
        "last_name": TEXT,
        "valid_from": TIMESTAMP_NTZ,
        "valid_to": TIMESTAMP_NTZ,
        "message_count": COUNT,
    },
)


def upsert(customers: DataFrame, arrivals: DataFrame, target: Namespace) -> DataFrame:
    """Upsert `customers` by phone, using the latest incoming name within the length limits.

    Existing rows keep their ids, and new phones are inserted with higher ids. Returns the
    written rows with stored_id (null for inserts) and their `outcome`: inserted, updated or
    kept.
    """
    max_lengths = warehouse_rules()[CUSTOMERS].max_lengths
    predicates = [
        HAS_BUYER,
        *(f"length({column}) <= {limit}" for column, limit in max_lengths.items()),
    ]
    messages = filter_without_pushdown(
        parse_feed(arrivals, *SENT_ORDER), " AND ".join(predicates)
    )
    with scratch_scope(target.spark):
        latest_messages = latest(
            messages.select("phone", *NAME_COLUMNS, *SENT_ORDER), ["phone"], SENT_ORDER
        )
        buyers = materialize(latest_messages.select("phone", *NAME_COLUMNS))
        incoming_names = buyers.select("phone", F.struct(*NAME_COLUMNS).alias("sent"))
        updated = lookup_join(customers, incoming_names, ["phone"]).withColumns(
            {column: F.coalesce(f"sent.{column}", column) for column in NAME_COLUMNS}
        )
        inserts = assign_ids_to_new_rows(buyers, customers, ["phone"], "customer_id")
        merged = target.replace(CUSTOMERS, updated.drop("sent").unionByName(inserts))

    previous = customers.selectExpr(
        "customer_id AS stored_id", "(first_name, last_name) AS old_name"
    )
    outcome = """CASE WHEN stored_id IS NULL THEN 'inserted'
                      WHEN old_name = (first_name, last_name) THEN 'kept' ELSE 'updated' END"""
    return merged.join(previous, F.expr("customer_id = stored_id"), "left").selectExpr(
        "customer_id", "stored_id", *NAME_COLUMNS, "phone", f"{outcome} AS outcome"
    )


def build_name_history(arrivals: DataFrame, target: Namespace) -> DataFrame:
    """Write each phone's SCD Type 2 name history to NAME_HISTORY and return that table.

    A version covers consecutive messages with the same name, so reverting to an earlier name
    starts a new version. Each is valid from its first message until the next version's first.
    """
    messages = filter_without_pushdown(parse_feed(arrivals, *SENT_ORDER), HAS_BUYER)
    messages = messages.select("phone", *SENT_ORDER, *NAME_COLUMNS).distinct()
    with scratch_scope(target.spark):
        versions = find_consecutive_runs(
            messages, ["phone"], SENT_ORDER, NAME_COLUMNS
        ).selectExpr(
            "phone",
            "run_no AS version_no",
            *NAME_COLUMNS,
            "start.sent_at AS valid_from",
            "next_start.sent_at AS valid_to",
            "row_count AS message_count",
        )
        return target.replace(NAME_HISTORY, versions)


def merge_duplicates(warehouse: Warehouse, target: Namespace) -> DataFrame:
    """Deduplicate customers by normalized phone number, keeping the one with the lowest id.

    Surviving customers and remapped sales are published together to preserve referential
    integrity. Returns each original customer's survivor_id and sales counts before and after.
    """
    normalized = warehouse.customers.withColumn(
        "dial_digits", dial_digits(F.col("phone"))
    )
    sale_counts = warehouse.sales.groupBy("customer_id").agg(
        F.count("*").alias("sales_before")
    )
    customer_stats = materialize(
        normalized.join(sale_counts, "customer_id", "left").fillna({"sales_before": 0})
    )
    by_phone = customer_stats.filter("dial_digits IS NOT NULL").groupBy("dial_digits")
    phone_groups = by_phone.agg(
        F.min("customer_id").alias("first_id"),
        F.sum("sales_before").alias("group_sales"),
        F.count("*").alias("members"),
    )
    survivor_mapping = lookup_join(
        customer_stats, materialize(phone_groups.filter("members > 1")), ["dial_digits"]
    ).withColumn("survivor_id", F.coalesce("first_id", "customer_id"))

    def remap_sales() -> DataFrame:
        duplicates = survivor_mapping.filter("survivor_id <> customer_id").select(
            "customer_id", "survivor_id"
        )
        sales = lookup_join(warehouse.sales, materialize(duplicates), ["customer_id"])
        return sales.withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))

    with target.replacing() as write:
        run_concurrently(
            target.spark,
            lambda: write(
                CUSTOMERS, survivor_mapping.filter("survivor_id = customer_id")
            ),
            lambda: write(SALES, remap_sales()),
        )
    return survivor_mapping.selectExpr(
        "customer_id",
        "dial_digits",
        "survivor_id",
        "sales_before",
        "if(survivor_id = customer_id, coalesce(group_sales, sales_before), 0) AS sales_after",
    )
