"""Query entry points that run the matching jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.matching import catalog, identities, phones, repair
from forecourt.plans.feed import parse_feed
from forecourt.schemas import ARRIVALS, STAGING
from forecourt.sources.tables import read_table, union_by_name
from forecourt.warehouse import Warehouse


def suggest_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known name for each incoming car name missing from the catalog."""
    arrivals = read_table(spark, data_dir, ARRIVALS)
    return catalog.suggest_matches(arrivals, Warehouse.in_folder(spark, data_dir))


def repair_packed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired car and name fields for each staging row and distinct arrival message.

    table_name and row_id (the id or arrival_id) identify the source row.
    """
    staging, arrivals = (
        read_table(spark, data_dir, table).selectExpr(
            f"'{table.full_name}' AS table_name",
            f"{table.id_column} AS row_id",
            "auto",
            "person_name",
        )
        for table in (STAGING, ARRIVALS)
    )
    return repair.repair_feed(
        staging.union(arrivals.distinct()), Warehouse.in_folder(spark, data_dir)
    )


def link_customer_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the phones that feed corrections transitively link to the same customer."""
    feed = union_by_name(
        read_table(spark, data_dir, table) for table in (STAGING, ARRIVALS)
    )
    return phones.link_phones(parse_feed(feed, "id"))


def match_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored customer with its resolved person_id."""
    return identities.match_customers(Warehouse.in_folder(spark, data_dir))
