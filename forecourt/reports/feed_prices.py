"""Price reports computed directly from a parsed feed, over exactly the sales a load would produce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import apply_discount, mean_price
from forecourt.plans.feed import distinct_purchases
from forecourt.reports.standard import sale_year, sort_nulls_last


def avg_price_by_brand_year(parsed: DataFrame) -> DataFrame:
    """Return the mean price by brand and year, without dimension tables, keys or joins."""
    avg_prices = (
        distinct_purchases(parsed)
        .groupBy("brand_name", sale_year())
        .agg(mean_price(F.sum("price"), F.count("price")).alias("price_avg"))
    )
    return sort_nulls_last(avg_prices, "brand_name", "year")


def compare_with_legacy_prices(parsed: DataFrame) -> DataFrame:
    """Compare the mean price by brand and year with the legacy calculation, old_price_avg.

    The legacy calculation loads only brands with a known origin and applies the discount to prices
    that are already net. `gap` is the difference to expect when migrating between the two.
    """
    discounted_price = apply_discount(F.col("price"), F.col("discount"))
    avg_prices = (
        distinct_purchases(parsed)
        .groupBy("brand_name", sale_year())
        .agg(
            F.count("*").alias("sale_count"),
            mean_price(F.sum("price"), F.count("price")).alias("price_avg"),
            mean_price(F.sum(discounted_price), F.count(discounted_price)).alias(
                "discounted_avg"
            ),
        )
    )
    origins = parsed.groupBy("brand_name").agg(
        F.expr("count(origin_country) > 0 AS origin_known")
    )
    return (
        avg_prices.join(origins, "brand_name", "left")
        .selectExpr(
            "brand_name",
            "year",
            "sale_count",
            "origin_known",
            "price_avg",
            "if(origin_known, discounted_avg, NULL) AS old_price_avg",
        )
        .withColumn("gap", F.expr("price_avg - old_price_avg"))
    )
