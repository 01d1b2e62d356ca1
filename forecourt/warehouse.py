"""Storage-independent access to the five normalised warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.joins import lookup_join
from forecourt.schemas import (
    BRANDS,
    COLORS,
    CUSTOMERS,
    MODELS,
    SALES,
    WAREHOUSE_TABLES,
    Table,
)
from forecourt.sources.namespace import Namespace
from forecourt.sources.tables import read_table


class Warehouse:
    """The sales fact table and its model, brand, color and customer dimensions, loaded lazily."""

    def __init__(self, reader: Callable[[Table], DataFrame]) -> None:
        self._read = cache(reader)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Warehouse:
        """Create a warehouse from existing DataFrames."""
        return cls(tables.__getitem__)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a warehouse from the `car_*.parquet` tables in `data_dir`."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def in_namespace(cls, namespace: Namespace) -> Warehouse:
        """Read a namespace's latest published tables by name. They are empty until published."""
        namespace.create(*WAREHOUSE_TABLES)
        return cls(namespace.read)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    @property
    def brands(self) -> DataFrame:
        return self[BRANDS]

    @property
    def models(self) -> DataFrame:
        return self[MODELS]

    @property
    def colors(self) -> DataFrame:
        return self[COLORS]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def sales(self) -> DataFrame:
        return self[SALES]

    def named(self, table: Table) -> DataFrame:
        """Return a dimension with its full natural key, which for models includes the brand."""
        if table is not MODELS:
            return self[table]
        return lookup_join(
            self.models, self.brands.drop("origin_country"), ["brand_id"]
        )

    def distinct_sales(self, *columns: str) -> DataFrame:
        """Return sale_id and the given columns, deduplicated to one row per sale.

        Rows that share a sale_id are exact duplicates, so other columns need no scan or shuffle.
        """
        return self.sales.select("sale_id", *columns).distinct()

    def with_car(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to models on model_id, then to brands on brand_id."""
        return lookup_join(
            lookup_join(df, self.models, ["model_id"], how),
            self.brands,
            ["brand_id"],
            how,
        )

    def with_dimensions(self, sales: DataFrame) -> DataFrame:
        """Left join sales to all four dimensions; unmatched ids produce null columns.

        Customers are joined first, so any shuffle they need moves ids rather than string columns.
        """
        joined_df = lookup_join(
            sales, self.customers, ["customer_id"], keys_like=self.sales
        )
        joined_df = lookup_join(
            joined_df, self.colors, ["color_id"], keys_like=self.sales
        )
        return self.with_car(joined_df, "left")
