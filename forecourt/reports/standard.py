"""The six standard reports.

Sales are pre-aggregated by model, so joins process one row per model and period regardless of the
fact table's size. Strings sort by code point, and nulls sort last.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.casts import to_decimal
from forecourt.functions.money import (
    apply_discount,
    mean_price,
    percentage,
    undo_discount,
)
from forecourt.operators.joins import lookup_join
from forecourt.schemas import MONEY_TOTAL
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

REPORT_YEAR = 2022
USA_PREFIX = "+1"


def sale_year() -> Column:
    """Return the calendar year of sale_date, aliased as `year`."""
    return F.year("sale_date").alias("year")


def sold_in(year: int) -> Column:
    """Build a filter for sales in `year`, using a date range for Parquet predicate pushdown."""
    return F.col("sale_date").between(date(year, 1, 1), date(year, 12, 31))


def car_name() -> Column:
    """Concatenate brand and model name as `car`. The result is null if either is null."""
    return F.concat("brand_name", F.lit(" "), "model_name").alias("car")


def person_name() -> Column:
    """Concatenate first and last name as `person`, skipping nulls."""
    return F.concat_ws(" ", "first_name", "last_name").alias("person")


def sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    """Sort ascending with nulls last (Spark defaults to nulls first)."""
    return df.orderBy(*(F.asc_nulls_last(column) for column in columns))


def _sale_amount(discounted: bool) -> Column:
    price = F.col("price")
    return apply_discount(price, F.col("discount")) if discounted else price


def _prices_by_model(
    warehouse: Warehouse, *periods: Column, discounted: bool = False
) -> DataFrame:
    """Compute the price sum and count, and the min and max list price, per model and period."""
    amount = _sale_amount(discounted)
    list_price = undo_discount(F.col("price"), F.col("discount"))
    return warehouse.sales.groupBy("model_id", *periods).agg(
        F.sum(amount).alias("total"),
        F.count(amount).alias("priced"),
        F.max(list_price).alias("highest"),
        F.min(list_price).alias("lowest"),
    )


def missing_consumption_pct(warehouse: Warehouse) -> DataFrame:
    """Return the percentage of models, sold or not, with null fuel consumption.

    The percentage is null if there are no models.
    """
    null_pct = percentage(F.count_if(F.isnull("gasoline_consumption")), F.count("*"))
    return warehouse.models.agg(null_pct.alias("nulls_percentage_gasoline_consumption"))


def avg_price_by_brand_year(
    warehouse: Warehouse, discounted: bool = False, by_model: DataFrame | None = None
) -> DataFrame:
    """Return the average price per brand name and year.

    Stored prices are already net of discount. Set `discounted` to apply the discount anyway, for
    feeds that contain list prices. Pass `by_model` to reuse an existing aggregate of those prices
    by model and year.
    """
    if by_model is None:
        by_model = _prices_by_model(warehouse, sale_year(), discounted=discounted)
    avg_prices = (
        warehouse.with_car(by_model)
        .groupBy("brand_name", "year")
        .agg(mean_price(F.sum("total"), F.sum("priced")).alias("price_avg"))
    )
    return sort_nulls_last(avg_prices, "brand_name", "year")


def avg_price_by_month(
    warehouse: Warehouse, year: int = REPORT_YEAR, discounted: bool = False
) -> DataFrame:
    """Return the average price for each month of `year` that has sales.

    See `avg_price_by_brand_year` for `discounted`.
    """
    amount = _sale_amount(discounted)
    avg_prices = (
        warehouse.sales.filter(sold_in(year))
        .groupBy(F.month("sale_date").alias("month"), sale_year())
        .agg(mean_price(F.sum(amount), F.count(amount)).alias("price_avg"))
    )
    return sort_nulls_last(avg_prices, "month")


def _aggregate_car_counts(purchases: DataFrame, *keys: str) -> DataFrame:
    return purchases.groupBy(*keys).agg(
        F.expr(
            "collect_list(struct(car, count)) FILTER (WHERE car IS NOT NULL) AS counts"
        ),
        F.expr("sum(if(car IS NULL, 0, count)) AS car_count"),
    )


def _format_car_list() -> Column:
    # Clamp the count so a 32-bit overflow fails as an oversized string instead of wrapping around.
    repeats = f"int(least(c.count - 1, {2**31 - 1}))"
    expanded = (
        f"transform(sort_array(counts), c -> repeat(c.car || ', ', {repeats}) || c.car)"
    )
    return F.expr(f"if(car_count = 0, NULL, array_join({expanded}, ', ')) AS cars")


def cars_by_customer(warehouse: Warehouse) -> DataFrame:
    """List each customer's cars as a sorted, comma-separated string, including duplicates.

    Rows are ordered by name but grouped by customer_id, so customers who share a name are not
    merged. Purchases are shuffled as (car, count) pairs, at most one per model, and expanded only
    after the last shuffle. The number of models therefore bounds the cost of grouping and sorting
    a customer's cars, even for fleet buyers.
    """
    counts = warehouse.with_car(
        warehouse.sales.groupBy("customer_id", "model_id").count()
    )
    grouped = _aggregate_car_counts(
        counts.select("customer_id", car_name(), "count"), "customer_id"
    )
    names = warehouse.customers.select("customer_id", person_name())
    return sort_nulls_last(
        grouped.join(names, "customer_id"), "person", "customer_id"
    ).select("customer_id", "person", _format_car_list(), "car_count")


def cars_by_customer_in_parts(warehouse: Warehouse, cars_per_row: int) -> DataFrame:
    """Like `cars_by_customer`, but split each list into rows of at most `cars_per_row` cars.

    `part` numbers a customer's rows from 1; concatenating them in order gives the full list. This
    bounds row and task size for fleet buyers, whose lists could exceed the 2 GiB string limit.
    """
    purchases = warehouse.with_car(
        warehouse.sales.groupBy("customer_id", "model_id").count()
    )
    counts = purchases.select("customer_id", "model_id", car_name(), "count")
    counts = counts.withColumn("count", F.expr("if(car IS NULL, 0, count)"))
    end_offset = F.sum("count").over(
        Window.partitionBy("customer_id").orderBy("car", "model_id")
    )
    parts = f"sequence((end - count) div {cars_per_row}, greatest(end - 1, 0) div {cars_per_row})"
    overlap = f"least(end, (n + 1) * {cars_per_row}) - greatest(end - count, n * {cars_per_row})"
    chunks = counts.withColumn("end", end_offset).selectExpr(
        "*", f"explode({parts}) AS n"
    )
    chunks = chunks.selectExpr(
        "customer_id", "n + 1 AS part", "car", f"{overlap} AS count"
    )
    names = warehouse.customers.select("customer_id", person_name())
    grouped = _aggregate_car_counts(chunks, "customer_id", "part")
    joined = lookup_join(
        grouped, names, ["customer_id"], "inner", keys_like=warehouse.sales
    )
    return sort_nulls_last(joined, "person", "customer_id", "part").select(
        "customer_id", "person", "part", _format_car_list(), "car_count"
    )


def list_price_range_by_origin(
    warehouse: Warehouse, by_model: DataFrame | None = None
) -> DataFrame:
    """Return the maximum and minimum pre-discount price per brand country.

    Sales with a 100% discount are ignored because their list price cannot be derived. See
    `avg_price_by_brand_year` for `by_model`.
    """
    if by_model is None:
        by_model = _prices_by_model(warehouse)
    price_ranges = (
        warehouse.with_car(by_model)
        .groupBy(F.col("origin_country").alias("brand_origin"))
        .agg(
            to_decimal(F.max("highest"), MONEY_TOTAL).alias("price_max"),
            to_decimal(F.min("lowest"), MONEY_TOTAL).alias("price_min"),
        )
    )
    return sort_nulls_last(price_ranges, "brand_origin")


def customers_by_phone_prefix(
    warehouse: Warehouse, prefix: str = USA_PREFIX
) -> DataFrame:
    """Count customers, with or without sales, whose stored phone number starts with `prefix`."""
    matching = warehouse.customers.filter(F.col("phone").startswith(prefix))
    return matching.agg(F.count("*").alias("persons_from_usa_count"))


def all_reports(
    warehouse: Warehouse,
    discounted: bool = False,
    year: int = REPORT_YEAR,
    prefix: str = USA_PREFIX,
    cars_per_row: int | None = None,
) -> dict[str, DataFrame]:
    """Return the six reports keyed by name, in their standard order.

    Set `cars_per_row` to split car lists across rows. The brand and origin reports share a single
    scan of the sales table, which is materialized eagerly.
    """
    by_model = materialize(
        _prices_by_model(warehouse, sale_year(), discounted=discounted)
    )
    if cars_per_row:
        cars = cars_by_customer_in_parts(warehouse, cars_per_row)
    else:
        cars = cars_by_customer(warehouse)
    return {
        "missing_consumption_pct": missing_consumption_pct(warehouse),
        "avg_price_by_brand_year": avg_price_by_brand_year(
            warehouse, discounted, by_model
        ),
        "avg_price_by_month": avg_price_by_month(warehouse, year, discounted),
        "cars_by_customer": cars,
        "list_price_range_by_origin": list_price_range_by_origin(warehouse, by_model),
        "customers_by_phone_prefix": customers_by_phone_prefix(warehouse, prefix),
    }
