"""Normalize parsed feed rows into four dimensions and a fact table, and assign surrogate keys.

No validation rules are enforced here. A brand with two origins produces two brand rows, so that
validation can detect the conflict. A row that produces no sale still populates the dimensions it
has fields for. Surrogate keys are assigned in natural key order, so they are stable across reruns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import all_not_null
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import lookup_join
from forecourt.operators.keys import assign_sequential_ids
from forecourt.plans.feed import MEASURES, MODEL_KEY, NAME_COLUMNS, distinct_purchases
from forecourt.schemas import BRANDS, COLORS, CUSTOMERS, MODELS, SALES, Table
from forecourt.session import run_concurrently
from forecourt.sources.namespace import TableWriter
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

CATALOG_FIELDS = (*MODEL_KEY, "bad_consumption", "color_name", "origin_country")
SALE_KEYS = ("model_id", "customer_id", "color_id")

# The feed fields that identify a row in each dimension.
NATURAL_KEYS = {
    BRANDS: ["brand_name"],
    MODELS: ["brand_name", "model_name"],
    COLORS: ["color_name"],
    CUSTOMERS: ["phone"],
}

# The unique sort key used to assign each table's surrogate keys. Sales sort by date first, so each
# file covers a narrow date range and a report on one year can skip the other files.
KEY_ORDER = {
    BRANDS: ("brand_name", "origin_country"),
    MODELS: MODEL_KEY,
    COLORS: ("color_name",),
    CUSTOMERS: ("phone", *NAME_COLUMNS),
    SALES: ("sale_date", *SALE_KEYS, "price", "discount"),
}


def brand_rows(parsed: DataFrame, require_origin: bool = False) -> DataFrame:
    """Return distinct (brand_name, origin_country) rows, dropping null origins if `require_origin`."""
    if require_origin:
        parsed = parsed.filter("origin_country IS NOT NULL")
    return filter_without_pushdown(
        parsed.select(*KEY_ORDER[BRANDS]).distinct(), "brand_name IS NOT NULL"
    )


def model_rows(parsed: DataFrame) -> DataFrame:
    """Each (brand_name, model_name, gasoline_consumption) whose consumption is not malformed."""
    valid_df = filter_without_pushdown(
        parsed, "model_name IS NOT NULL AND NOT bad_consumption"
    )
    return valid_df.select(*KEY_ORDER[MODELS]).distinct()


def color_rows(parsed: DataFrame) -> DataFrame:
    """Return the distinct non-null color_name values."""
    return filter_without_pushdown(
        parsed.select("color_name").distinct(), "color_name IS NOT NULL"
    )


def customer_rows(parsed: DataFrame) -> DataFrame:
    """Return distinct (phone, first_name, last_name) rows with a non-null phone."""
    return (
        filter_without_pushdown(parsed, "phone IS NOT NULL")
        .select(*KEY_ORDER[CUSTOMERS])
        .distinct()
    )


def catalog_entries(parsed: DataFrame) -> DataFrame:
    """Materialize the feed's distinct cars, so brands, models and colors share one scan."""
    return materialize(parsed.select(*CATALOG_FIELDS).distinct())


def with_primary_key(table: Table, rows: DataFrame) -> DataFrame:
    """Add the table's primary key, numbered consecutively from 1."""
    return assign_sequential_ids(rows, KEY_ORDER[table], table.id_column)


def min_id_per_key(
    dimension: DataFrame, natural_key: Sequence[str], id_column: str
) -> DataFrame:
    """Return the minimum ID per natural key, so duplicate keys cannot cause join fan-out."""
    return dimension.groupBy(*natural_key).agg(F.min(id_column).alias(id_column))


def with_brand_id(models: DataFrame, brands: DataFrame) -> DataFrame:
    """Add brand_id by looking up each row's brand_name."""
    return lookup_join(
        models, min_id_per_key(brands, ["brand_name"], "brand_id"), ["brand_name"]
    )


def resolve_keys(parsed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add model_id, color_id and customer_id (null if the lookup fails) and a `matched` flag.

    Models are joined on brand, name and consumption, with a null-safe match on consumption to
    include electric cars. Customers are joined on phone only. The two small dimensions are joined
    first, so any shuffle for the customer join carries their IDs rather than their strings.
    """
    models_with_brand = lookup_join(
        warehouse.models, warehouse.brands, ["brand_id"], "inner"
    )
    models = min_id_per_key(models_with_brand, MODEL_KEY, "model_id")
    colors = min_id_per_key(warehouse.colors, ["color_name"], "color_id")
    customers = min_id_per_key(warehouse.customers, ["phone"], "customer_id")

    df = lookup_join(parsed, models, MODEL_KEY, null_safe=["gasoline_consumption"])
    df = df.withColumn("model_id", F.expr("if(bad_consumption, NULL, model_id)"))
    df = lookup_join(df, colors, ["color_name"], keys_like=parsed)
    df = lookup_join(df, customers, ["phone"], keys_like=parsed)
    return df.withColumn("matched", F.expr(all_not_null(SALE_KEYS)))


def sale_rows(
    parsed: DataFrame, dimensions: Warehouse, *extra_columns: str
) -> DataFrame:
    """Return the foreign keys, measures and `extra_columns` of distinct purchases whose keys all resolve."""
    matched = filter_without_pushdown(
        resolve_keys(parsed, dimensions), "is_purchase AND matched"
    )
    return matched.select(*SALE_KEYS, *MEASURES, *extra_columns).distinct()


@dataclass(frozen=True)
class DraftWarehouse:
    """The rows a feed would load, identified by natural key, which is enough to validate every rule.

    With `require_origin`, a brand is loaded only if at least one of its rows has an origin. All of
    its models and sales are then loaded, regardless of their own origin.
    """

    parsed: DataFrame
    entries: DataFrame
    customers: DataFrame
    require_origin: bool

    @classmethod
    def of(cls, parsed: DataFrame, require_origin: bool = False) -> DraftWarehouse:
        """Extract the dimension rows from the feed in two concurrent scans of different columns."""
        entries, customers = run_concurrently(
            parsed.sparkSession,
            lambda: catalog_entries(parsed),
            lambda: materialize(customer_rows(parsed)),
        )
        return cls(parsed, entries, customers, require_origin)

    def of_loaded_brands(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the brands that will be loaded."""
        if not self.require_origin:
            return rows
        brand_names = self.rows(BRANDS).select("brand_name").distinct()
        return lookup_join(rows, brand_names, ["brand_name"], "left_semi")

    def rows(self, table: Table) -> DataFrame:
        """Return the rows to load into `table`, without surrogate keys."""
        return {
            BRANDS: lambda: brand_rows(self.entries, self.require_origin),
            MODELS: lambda: model_rows(self.of_loaded_brands(self.entries)),
            COLORS: lambda: color_rows(self.entries),
            CUSTOMERS: lambda: self.customers,
            SALES: lambda: self.of_loaded_brands(distinct_purchases(self.parsed)),
        }[table]()

    def store_dimensions(self, write: TableWriter) -> dict[Table, DataFrame]:
        """Assign surrogate keys to the four dimensions, write them and return the stored tables."""

        def store_dimension(table: Table) -> DataFrame:
            return write(table, with_primary_key(table, self.rows(table)))

        def store_brands_and_models() -> tuple[DataFrame, DataFrame]:
            brands = store_dimension(BRANDS)
            models = with_brand_id(with_primary_key(MODELS, self.rows(MODELS)), brands)
            return brands, write(MODELS, models)

        (brands, models), colors, customers = run_concurrently(
            self.parsed.sparkSession,
            store_brands_and_models,
            lambda: store_dimension(COLORS),
            lambda: store_dimension(CUSTOMERS),
        )
        return {BRANDS: brands, MODELS: models, COLORS: colors, CUSTOMERS: customers}

    def store(self, write: TableWriter) -> dict[Table, DataFrame]:
        """Write all five tables, parent tables first, and return the stored tables."""
        dimensions = self.store_dimensions(write)
        sales = with_primary_key(
            SALES, sale_rows(self.parsed, Warehouse.of(dimensions))
        )
        return dimensions | {SALES: write(SALES, sales)}
