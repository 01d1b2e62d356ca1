"""Fact table exports: denormalized CSV files and Parquet partitioned by year."""

from __future__ import annotations

from collections.abc import Collection
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import any_of
from forecourt.reports.standard import person_name, sale_year
from forecourt.schemas import DAY, ID, MONEY, MONEY_TOTAL, NUMBER, SALES, TEXT, Table
from forecourt.sources.files import make_folder
from forecourt.sources.releases import ReleaseStore
from forecourt.sources.tables import read_folders
from forecourt.warehouse import Warehouse

FLAT_SALES = Table(
    "flat_sales",
    {
        "sale_id": ID,
        "auto": TEXT,
        "gasoline_consumption": NUMBER,
        "price": MONEY,
        "sale_date": DAY,
        "person_name": TEXT,
        "phone": TEXT,
        "discount": NUMBER,
        "brand_origin": TEXT,
    },
)

SALES_BY_YEAR = "sales_by_year"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def flat_sales(warehouse: Warehouse) -> DataFrame:
    """Denormalize to one row per sale in the feed's format. Unmatched ids yield null columns."""
    denormalized = warehouse.with_dimensions(warehouse.sales.distinct()).withColumns(
        {
            "auto": F.expr("brand_name || ' ' || model_name || ', ' || color_name"),
            "person_name": F.when(
                F.coalesce("first_name", "last_name").isNotNull(), person_name()
            ),
            "brand_origin": F.col("origin_country"),
        }
    )
    return FLAT_SALES.conform(denormalized)


def write_by_year(
    sales: DataFrame, target: ReleaseStore, years: Collection[int | None] | None = None
) -> None:
    """Write deduplicated sales partitioned by year, with undated sales in the null partition.

    Overwrites the whole table by default. If `years` is given, only those partitions are
    overwritten; a None entry selects undated sales. An overwritten year with no sales is left
    empty. Rows are not repartitioned by year, so a large year is written by all tasks in parallel.
    """
    sales_with_year = sales.select(*SALES.columns, sale_year())
    if years is None:
        overwritten_partitions = map(
            basename, target.current(f"{SALES_BY_YEAR}/year=*")
        )
    else:
        sales_with_year = sales_with_year.filter(
            any_of(f"year <=> {year or 'NULL'}" for year in years)
        )
        overwritten_partitions = (f"year={year or _NULL_PARTITION}" for year in years)
    with target.new() as release:
        sales_with_year.distinct().write.partitionBy("year").parquet(
            f"{release}/{SALES_BY_YEAR}"
        )
        for partition in overwritten_partitions:
            make_folder(target.spark, f"{release}/{SALES_BY_YEAR}/{partition}")


def read_by_year(target: ReleaseStore, year: int | None = None) -> DataFrame:
    """Read the partitioned sales, scanning only the partition for `year` if one is given."""
    folders = target.current(f"{SALES_BY_YEAR}/year={'*' if year is None else year}")
    return read_folders(target.spark, folders, SALES)


def compute_yearly_totals(sales: DataFrame) -> DataFrame:
    """Compute the sale count, revenue and date range per year, for reconciling a written table."""
    return sales.groupBy(sale_year()).agg(
        F.count("*").alias("sale_count"),
        F.sum("price").cast(MONEY_TOTAL).alias("revenue"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
