"""Query entry points that run the incremental jobs on a folder of Parquet tables.

The input folder is not modified. Output goes to `target`, or to scratch storage by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.incremental import catalog, customers, daily, exports, sales, staging
from forecourt.plans.feed import read_parsed_staging
from forecourt.rules import REPORTING_DAY
from forecourt.schemas import (
    ARRIVALS,
    CUSTOMERS,
    LINES,
    SALES,
    STAGING,
    WAREHOUSE_TABLES,
)
from forecourt.sources.csv_export import read_export, write_export
from forecourt.sources.feed_files import restore_files
from forecourt.sources.namespace import Namespace
from forecourt.sources.releases import ReleaseStore
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse


def import_feed_files(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Restore and import the CSV files archived in feed_lines, and return the staging table."""
    folder = f"{create_scratch_folder(spark)}/files"
    restore_files(read_table(spark, data_dir, LINES), folder)
    return staging.import_files(
        folder, target or Namespace.scratch(spark), line_end="\n"
    )


def upsert_staging(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Upsert arrivals into staging by id, keeping the latest version."""
    return staging.upsert(
        read_table(spark, data_dir, STAGING),
        read_table(spark, data_dir, ARRIVALS),
        target or Namespace.scratch(spark),
    )


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that the next refresh would add and remove."""
    return staging.refresh_changes(
        read_table(spark, data_dir, STAGING), read_table(spark, data_dir, ARRIVALS)
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Upsert incoming customers by phone, preserving existing ids."""
    return customers.upsert(
        read_table(spark, data_dir, CUSTOMERS),
        read_table(spark, data_dir, ARRIVALS),
        target or Namespace.scratch(spark),
    )


def customer_name_history(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Build the SCD Type 2 name history for each phone in arrivals."""
    arrivals = read_table(spark, data_dir, ARRIVALS)
    return customers.build_name_history(arrivals, target or Namespace.scratch(spark))


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Deduplicate customers by normalized phone number and remap their sales."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    return customers.merge_duplicates(warehouse, target or Namespace.scratch(spark))


def merge_catalog(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Insert new brands, models and colors from staging into the dimension tables."""
    return catalog.merge(
        read_parsed_staging(spark, data_dir),
        Warehouse.in_folder(spark, data_dir),
        target or Namespace.scratch(spark),
    )


def append_new_sales(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Append incoming sales to a copy of the sales table and return the new rows."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    target = target or Namespace.scratch(spark)
    target.start_from({SALES: warehouse.sales})
    return sales.append_new(
        read_table(spark, data_dir, ARRIVALS), warehouse, target, today
    )


def load_arrivals(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Load arrivals into a copy of all five tables and return the row count change for each."""
    target = target or Namespace.scratch(spark)
    target.start_from(
        {table: read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES}
    )
    return daily.load_arrivals(read_table(spark, data_dir, ARRIVALS), target, today)


def export_flat_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export one denormalized CSV row per sale to the `target` folder and read the export back."""
    releases = ReleaseStore(spark, target or create_scratch_folder(spark))
    denormalized = exports.flat_sales(Warehouse.in_folder(spark, data_dir))
    write_export(denormalized, exports.FLAT_SALES, releases)
    return read_export(exports.FLAT_SALES, releases)


def write_sales_by_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write sales to the `target` folder partitioned by year, and return the written totals."""
    releases = ReleaseStore(spark, target or create_scratch_folder(spark))
    exports.write_by_year(read_table(spark, data_dir, SALES), releases)
    return exports.compute_yearly_totals(exports.read_by_year(releases))
