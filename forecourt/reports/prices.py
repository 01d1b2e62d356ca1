"""Pricing reports: discount cost, price outliers and a mix-adjusted price index."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.casts import to_decimal
from forecourt.functions.money import undo_discount
from forecourt.operators.joins import lookup_join
from forecourt.operators.medians import lower_median
from forecourt.reports.standard import sale_year
from forecourt.schemas import MONEY_TOTAL
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import create_local_dataframe
from forecourt.warehouse import Warehouse

# Matches sales whose list price (the price before discount) can be derived.
HAS_LIST_PRICE = "price > 0 AND discount >= 0 AND discount < 100"


def discount_cost_by_brand_year(warehouse: Warehouse) -> DataFrame:
    """Return revenue, revenue at list prices rounded to cents, and the difference by brand and year."""
    list_price = to_decimal(
        undo_discount(F.col("price"), F.col("discount")), MONEY_TOTAL
    )
    model_totals = (
        warehouse.sales.filter(HAS_LIST_PRICE)
        .groupBy("model_id", sale_year())
        .agg(
            F.count("*").alias("sold"),
            F.expr("count_if(discount > 0) AS discounted"),
            F.sum("price").alias("paid"),
            F.sum(list_price).alias("listed"),
        )
    )
    return (
        warehouse.with_car(model_totals)
        .groupBy("brand_name", "year")
        .agg(
            F.sum("sold").alias("sale_count"),
            F.sum("discounted").alias("discounted_count"),
            F.sum("paid").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("listed").alias("list_revenue"),
        )
        .withColumn("discount_cost", F.expr("list_revenue - revenue"))
    )


def find_price_outliers(
    warehouse: Warehouse, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Find sales priced more than `factor` times above or below their model's median that year.

    Such prices, caused for example by a misplaced decimal point, pass every constraint. Groups of
    model and year with fewer than `min_sales` sales are skipped because their median is unreliable.
    """
    group_cols = ["model_id", "year"]
    priced_sales = warehouse.sales.filter(
        "model_id IS NOT NULL AND sale_date IS NOT NULL AND price > 0"
    ).select("sale_id", "model_id", sale_year(), "price")
    sales = materialize(priced_sales.distinct())
    medians = lower_median(sales, group_cols, "price", "median_price")
    reliable_medians = materialize(
        medians.filter(F.col("value_count") >= min_sales).drop("value_count")
    )
    price = F.col("price")
    median = F.col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    return lookup_join(sales, reliable_medians, group_cols, "inner").filter(is_outlier)


def _update_month_effects(
    model_stats: DataFrame, month_effects: Mapping[int, float]
) -> DataFrame:
    """Fit model effects given `month_effects`, then return each month's sale_count and new effect."""
    effect_map = F.map_from_arrays(
        F.lit(np.fromiter(month_effects, np.int32)),
        F.lit(np.fromiter(month_effects.values(), np.float64)),
    )
    weighted_effect_sum = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell.sold * F.zeroifnull(effect_map[cell.first_day]),
    )
    model_effect = (F.col("all_logs") - weighted_effect_sum) / F.col("all_sold")
    fitted = model_stats.withColumn("model_effect", model_effect)
    model_month_stats = fitted.select("model_effect", F.inline("cells"))
    return model_month_stats.groupBy("first_day").agg(
        F.expr("sum(sold) AS sale_count"),
        F.expr("sum(logs - sold * model_effect) / sum(sold) AS effect"),
    )


def mix_adjusted_index(
    warehouse: Warehouse, today: date, num_iterations: int = 10
) -> DataFrame:
    """Compute a monthly price index that controls for model mix, with the first month at 100.

    Log price is fitted as a model fixed effect plus a month fixed effect. Each iteration sets the
    model effects, then the month effects, to the mean residual given the other. These means need
    only sums by model and month, so sales are scanned once. Each iteration collects just one row
    per calendar month to the driver.
    """
    sales = warehouse.distinct_sales("model_id", "price", "sale_date").filter(
        F.expr("model_id IS NOT NULL AND price > 0") & (F.col("sale_date") <= today)
    )
    month_start = F.unix_date(F.trunc("sale_date", "month")).alias("first_day")
    model_month_stats = sales.groupBy("model_id", month_start).agg(
        F.count("*").alias("sold"), F.sum(F.ln("price")).alias("logs")
    )
    model_stats = materialize(
        model_month_stats.groupBy("model_id").agg(
            F.sum("sold").alias("all_sold"),
            F.sum("logs").alias("all_logs"),
            F.collect_list(F.struct("first_day", "sold", "logs")).alias("cells"),
        )
    )
    month_effects: dict[int, float] = {}
    for _ in range(num_iterations):
        month_rows = sorted(_update_month_effects(model_stats, month_effects).collect())
        month_effects = {row.first_day: row.effect for row in month_rows}

    index_rows = [
        (day, sale_count, 100 * math.exp(effect - month_rows[0].effect))
        for day, sale_count, effect in month_rows
    ]
    index_df = create_local_dataframe(
        model_stats.sparkSession,
        index_rows,
        "day int, sale_count long, price_index double",
    )
    return index_df.selectExpr(
        "date_from_unix_date(day) AS sale_month", "sale_count", "price_index"
    )
