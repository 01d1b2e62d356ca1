"""The load pipeline's steps and jobs, exposed as queries over a directory of Parquet tables.

Jobs that write take a `target` namespace, which defaults to a scratch namespace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.joins import lookup_join
from forecourt.plans import normalize, refresh
from forecourt.plans.feed import (
    FIELDS,
    PURCHASE_KEY,
    apply_arrivals,
    read_parsed_staging,
)
from forecourt.plans.normalize import with_primary_key
from forecourt.rules import REPORTING_DAY
from forecourt.schemas import (
    ARRIVALS,
    BRANDS,
    COLORS,
    CUSTOMERS,
    MODELS,
    SALES,
    STAGING,
)
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse


def _read_current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_table(spark, data_dir, STAGING)
    return apply_arrivals(staging, read_table(spark, data_dir, ARRIVALS))


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every staging row into clean, typed fields, with a flag for malformed values."""
    return read_parsed_staging(spark, data_dir).select("id", *FIELDS, "malformed")


def load_brands(
    spark: SparkSession, data_dir: str, require_origin: bool = False
) -> DataFrame:
    """Build the brand dimension from the staging table."""
    brands = normalize.brand_rows(read_parsed_staging(spark, data_dir), require_origin)
    return with_primary_key(BRANDS, materialize(brands)).select(*BRANDS.columns)


def load_brands_known_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand dimension from the staging rows with a non-null origin."""
    return load_brands(spark, data_dir, require_origin=True)


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model dimension from the staging table, including each model's brand."""
    entries = normalize.catalog_entries(read_parsed_staging(spark, data_dir))
    brands = with_primary_key(BRANDS, normalize.brand_rows(entries))
    models = with_primary_key(MODELS, normalize.model_rows(entries))
    return normalize.with_brand_id(models, brands).select(
        "model_id", "model_name", "brand_id", "brand_name", "gasoline_consumption"
    )


def load_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the color dimension from the staging table, assigning IDs in name order."""
    colors = normalize.color_rows(read_parsed_staging(spark, data_dir))
    return with_primary_key(COLORS, materialize(colors)).select(*COLORS.columns)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the staging table."""
    customers = normalize.customer_rows(read_parsed_staging(spark, data_dir))
    return with_primary_key(CUSTOMERS, customers).select(*CUSTOMERS.columns)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the staging table, with both surrogate and natural keys."""
    parsed = read_parsed_staging(spark, data_dir).select(
        *FIELDS, "bad_consumption", "is_purchase"
    )
    draft = normalize.DraftWarehouse.of(materialize(parsed))
    dimensions = Warehouse.of(
        draft.store_dimensions(lambda table, df: materialize(table.conform(df)))
    )
    # Join the brand, model and color names last to keep them out of the shuffles.
    sales = with_primary_key(
        SALES, normalize.sale_rows(draft.parsed, dimensions, "phone")
    )
    enriched = dimensions.with_car(
        lookup_join(sales, dimensions.colors, ["color_id"]), "left"
    )
    return enriched.select("sale_id", *normalize.SALE_KEYS, *PURCHASE_KEY)


def resolve_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's model, color and customer IDs in the warehouse (null if unmatched)."""
    warehouse = Warehouse.in_folder(spark, data_dir)
    resolved = normalize.resolve_keys(read_parsed_staging(spark, data_dir), warehouse)
    return resolved.select("id", "model_id", "color_id", "customer_id", "matched")


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
    require_origin: bool = False,
) -> DataFrame:
    """Rebuild the five tables from staging and return row and violation counts per table."""
    feed = read_table(spark, data_dir, STAGING)
    target = target or Namespace.scratch(spark)
    return refresh.refresh(feed, target, today, require_origin).summary()


def refresh_warehouse_known_origin(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Rebuild the five tables from staging, loading only brands with a known origin."""
    return refresh_warehouse(spark, data_dir, target, today, require_origin=True)


def refresh_guarded(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Refresh from staging and arrivals, and return any violated rules that blocked the refresh."""
    feed = _read_current_feed(spark, data_dir)
    return refresh.refresh(
        feed, target or Namespace.scratch(spark), today
    ).broken_rules(spark)


def refresh_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Load the valid rows from staging and arrivals, quarantine the rest and return the sales."""
    target = target or Namespace.scratch(spark)
    warehouse = refresh.refresh_with_quarantine(
        _read_current_feed(spark, data_dir), target, today
    )
    return warehouse.with_dimensions(warehouse.sales).select(*FIELDS)
