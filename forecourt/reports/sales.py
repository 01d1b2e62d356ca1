"""Sales reports: totals, rankings and trends by model, brand and country.

Stored rows are not deduplicated, and sales without a matching model and brand are excluded. Window
functions run only on aggregates bounded by the number of models and periods, never on raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import mean_price, percentage
from forecourt.operators.joins import lookup_join
from forecourt.reports.standard import sale_year
from forecourt.schemas import MONEY_TOTAL
from forecourt.warehouse import Warehouse


def rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up sale counts, distinct buyers and revenue.

    `depth` is the aggregation level: 0 (grand total), 1 (country), 2 (brand) or 3 (model).
    """
    levels = ("origin_country", "brand_name", "model_name")
    # Pre-aggregate by model and customer, since rollup duplicates each input row per level.
    purchases = warehouse.sales.groupBy("model_id", "customer_id").agg(
        F.count("*").alias("sales"),
        F.count("price").alias("priced"),
        F.sum("price").alias("paid"),
    )
    totals = (
        warehouse.with_car(purchases)
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("sales").alias("sale_count"),
            F.count_distinct("customer_id").alias("buyer_count"),
            F.sum("paid").cast(MONEY_TOTAL).alias("revenue"),
            mean_price(F.sum("paid"), F.sum("priced")).alias("price_avg"),
        )
    )
    return totals.select(
        "depth", *levels, "sale_count", "buyer_count", "revenue", "price_avg"
    )


def top_models_by_year(warehouse: Warehouse, top_n: int = 10) -> DataFrame:
    """Return the `top_n` best-selling models per year, each with its best-selling color.

    Ties are broken by ascending model_id for models and ascending name for colors.
    """
    dated_sales = warehouse.sales.filter("sale_date IS NOT NULL")
    by_color_id = dated_sales.groupBy(sale_year(), "model_id", "color_id").count()
    by_color = (
        lookup_join(by_color_id, warehouse.colors, ["color_id"])
        .groupBy("year", "model_id", "color_name")
        .agg(F.sum("count").alias("sold"))
    )
    top_color = (
        "min_by(color_name, (-sold, color_name)) FILTER (WHERE color_name IS NOT NULL)"
    )
    by_model = by_color.groupBy("year", "model_id").agg(
        F.sum("sold").alias("sale_count"), F.expr(top_color).alias("top_color")
    )
    rank_window = Window.partitionBy("year").orderBy(F.desc("sale_count"), "model_id")
    return (
        warehouse.with_car(by_model)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "year",
            "place",
            "model_id",
            "brand_name",
            "model_name",
            "sale_count",
            "top_color",
        )
    )


def monthly_brand_trend(warehouse: Warehouse) -> DataFrame:
    """Aggregate priced sales by brand and month, with average prices 1 and 12 months earlier.

    Offsets are calendar months. A month without sales has no row, so lookbacks to it are null.
    """
    by_model = (
        warehouse.sales.filter("price IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("model_id", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(F.count("*").alias("sold"), F.sum("price").alias("total"))
    )
    monthly_sales = (
        warehouse.with_car(by_model)
        .groupBy("brand_name", "sale_month")
        .agg(F.sum("sold").alias("sale_count"), F.sum("total").alias("revenue"))
        .withColumn("price_avg", mean_price(F.col("revenue"), F.col("sale_count")))
        .withColumn("month_no", F.expr("year(sale_month) * 12 + month(sale_month)"))
    )
    brand_window = Window.partitionBy("brand_name").orderBy("month_no")
    ytd_window = Window.partitionBy("brand_name", F.year("sale_month")).orderBy(
        "month_no"
    )
    return monthly_sales.select(
        "brand_name",
        "sale_month",
        "sale_count",
        "price_avg",
        F.first("price_avg")
        .over(brand_window.rangeBetween(-1, -1))
        .alias("prev_month_avg"),
        F.first("price_avg")
        .over(brand_window.rangeBetween(-12, -12))
        .alias("prev_year_avg"),
        F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL).alias("revenue_ytd"),
    )


def electric_share_by_year(warehouse: Warehouse) -> DataFrame:
    """Return the electric share of sales and average fuel consumption by brand country and year.

    Models with null consumption count as electric. The average is weighted by sale count and
    includes only finite, positive consumption values.
    """
    by_model = warehouse.with_car(
        warehouse.sales.groupBy("model_id", sale_year()).count()
    )
    valid_consumption = (
        "gasoline_consumption > 0 AND gasoline_consumption < double('inf')"
    )
    electric_count = F.expr("sum(if(gasoline_consumption IS NULL, count, 0))")
    return by_model.groupBy("origin_country", "year").agg(
        F.sum("count").alias("sale_count"),
        electric_count.alias("electric_count"),
        percentage(electric_count, F.sum("count")).alias("electric_pct"),
        F.try_divide(
            F.expr(
                f"sum(gasoline_consumption * count) FILTER (WHERE {valid_consumption})"
            ),
            F.expr(f"sum(count) FILTER (WHERE {valid_consumption})"),
        ).alias("consumption_avg"),
    )
