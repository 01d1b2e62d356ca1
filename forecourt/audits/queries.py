"""Predefined audit queries over a directory of Parquet tables.

The audits enforce the optional rule against blank origins; the repair does not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits import feed, integrity, repair
from forecourt.plans.feed import parse_feed, read_parsed_staging
from forecourt.rules import REPORTING_DAY, Rules, warehouse_rules
from forecourt.schemas import ARRIVALS, STAGING, WAREHOUSE_TABLES
from forecourt.sources.namespace import Namespace
from forecourt.sources.tables import read_table, union_by_name
from forecourt.warehouse import Warehouse


def _get_all_rules(today: date = REPORTING_DAY) -> Rules:
    return warehouse_rules(today, require_origin=True)


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table.full_name: read_table(spark, data_dir, table)
        for table in (STAGING, ARRIVALS)
    }


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the warehouse and the union of staging and arrivals."""
    tables = {
        table.full_name: read_table(spark, data_dir, table)
        for table in WAREHOUSE_TABLES
    }
    tables["feed"] = union_by_name(
        df.select("id") for df in _read_feeds(spark, data_dir).values()
    )
    return integrity.check_primary_keys(tables)


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows with duplicate natural keys."""
    return integrity.check_unique_keys(
        Warehouse.in_folder(spark, data_dir), _get_all_rules()
    )


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required dimension columns."""
    return integrity.not_null(Warehouse.in_folder(spark, data_dir), _get_all_rules())


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to brands, models, customers and colors that do not exist."""
    return integrity.foreign_keys(
        Warehouse.in_folder(spark, data_dir), _get_all_rules()
    )


def audit_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    return integrity.max_length(Warehouse.in_folder(spark, data_dir), _get_all_rules())


def audit_catalog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank names and origins, untrimmed colors and invalid fuel consumption values."""
    return integrity.check_catalog_values(
        Warehouse.in_folder(spark, data_dir), _get_all_rules()
    )


def audit_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with no name at all or with a blank name."""
    return integrity.customer_names(
        Warehouse.in_folder(spark, data_dir), _get_all_rules()
    )


def audit_sale_values(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Find sales with a non-positive price, an out-of-range discount or a date after `today`."""
    return integrity.check_sale_values(
        Warehouse.in_folder(spark, data_dir), _get_all_rules(today)
    )


def audit_summary(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Summarize the results of all constraint checks on the stored warehouse."""
    return integrity.summary(
        Warehouse.in_folder(spark, data_dir), _get_all_rules(today)
    )


def repair_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Write a copy of the warehouse that satisfies every rule and return each row's outcome."""
    target = target or Namespace.scratch(spark)
    repair.repair(Warehouse.in_folder(spark, data_dir), warehouse_rules(today), target)
    return repair.read_repair_outcomes(target)


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands, models, colors and customers that no sale references."""
    return integrity.unused_dimension_rows(Warehouse.in_folder(spark, data_dir))


def feed_missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how missing values are represented in each text column of staging and arrivals."""
    return feed.profile_missing_values(_read_feeds(spark, data_dir))


def feed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in arrivals that cannot be cast to their target type."""
    return feed.cast_failures(read_table(spark, data_dir, ARRIVALS))


def feed_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting origins, consumptions and names across staging and deduplicated messages."""
    unused_columns = ("sent_at", "id", "price", "date", "discount")
    messages_df = read_table(spark, data_dir, ARRIVALS).drop(*unused_columns)
    combined_df = union_by_name(
        [read_table(spark, data_dir, STAGING), messages_df.distinct()]
    )
    return feed.find_attribute_conflicts(parse_feed(combined_df))


def feed_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each staging row as loaded, as a duplicate, or with the reason it would be dropped."""
    return feed.classify_row_outcomes(read_parsed_staging(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging row counts and amounts against loaded sales by month."""
    return feed.reconcile_feed(read_parsed_staging(spark, data_dir))


def feed_field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies between staging fields."""
    return feed.find_functional_dependencies(read_parsed_staging(spark, data_dir))
