"""Customer behavior reports: cars purchased, purchase frequency and brand switching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import percentage
from forecourt.operators.sequences import Sequences
from forecourt.reports.standard import car_name, person_name
from forecourt.schemas import MONEY_TOTAL
from forecourt.warehouse import Warehouse


def car_counts(warehouse: Warehouse) -> DataFrame:
    """Count purchases by customer and car, without deduplicating sales.

    This holds the same information as the standard car list, but also works for fleet customers
    whose list would exceed the 2 GiB string size limit.
    """
    model_counts = warehouse.with_car(
        warehouse.sales.groupBy("customer_id", "model_id").count()
    )
    return (
        model_counts.join(warehouse.customers, "customer_id")
        .groupBy("customer_id", person_name(), car_name())
        .agg(F.sum("count").alias("car_count"))
        .filter("car IS NOT NULL")
    )


def purchase_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize each customer's purchase counts, spend, date range and longest purchase gap.

    Customers without sales are included, and sales are deduplicated. Gaps are computed from each
    customer's distinct sale dates, so the array is bounded by the number of calendar days even for
    large fleet customers.
    """
    totals = (
        warehouse.distinct_sales("customer_id", "model_id", "price", "sale_date")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("model_id").alias("model_count"),
            F.sum("price").alias("total_spent"),
            F.count("sale_date").alias("dated"),
            F.sort_array(F.collect_set("sale_date")).alias("days"),
        )
    )
    gaps_expr = (
        "transform(days, (day, i) -> coalesce(datediff(day, get(days, i - 1)), 0))"
    )
    return warehouse.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        F.zeroifnull("sale_count").alias("sale_count"),
        F.zeroifnull("model_count").alias("model_count"),
        F.zeroifnull("total_spent").cast(MONEY_TOTAL).alias("total_spent"),
        F.array_min("days").alias("first_date"),
        F.array_max("days").alias("last_date"),
        F.expr(f"if(dated > 1, array_max({gaps_expr}), NULL) AS longest_gap_days"),
    )


def brand_switching(warehouse: Warehouse) -> DataFrame:
    """Count brand transitions between each customer's consecutive purchases.

    Sales are deduplicated and ordered by date, then sale_id. share_pct is a transition's share of
    all transitions from its source brand. When both brands match, it is the retention rate.
    """
    deduplicated = warehouse.distinct_sales("customer_id", "model_id", "sale_date")
    sales = warehouse.with_car(deduplicated).select(
        "customer_id", "sale_date", "sale_id", "brand_name"
    )
    histories = Sequences.of(sales.dropna(), ["customer_id"], ["sale_date", "sale_id"])
    transitions = histories.with_previous("from_brand", F.col("brand_name")).rows
    counts = (
        transitions.filter("from_brand IS NOT NULL")
        .groupBy("from_brand", F.col("brand_name").alias("to_brand"))
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("customer_id").alias("buyer_count"),
        )
    )
    from_brand_total = F.sum("move_count").over(Window.partitionBy("from_brand"))
    return counts.withColumn(
        "share_pct", percentage(F.col("move_count"), from_brand_total)
    )
