"""Approximate aggregates using mergeable sketches: tasks emit fixed-size summaries, not rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import undo_discount
from forecourt.plans.feed import PURCHASE_KEY
from forecourt.plans.normalize import KEY_ORDER
from forecourt.reports.prices import HAS_LIST_PRICE
from forecourt.reports.standard import sale_year
from forecourt.schemas import BRANDS, COLORS, CUSTOMERS, MODELS, SALES
from forecourt.warehouse import Warehouse

# HyperLogLog with 2^14 registers takes 8 KiB and has a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def _fingerprint(condition: str, fields: Sequence[str]) -> str:
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hash_args = ", ".join(f"{field}, isnull({field})" for field in fields)
    return f"if({condition}, xxhash64({hash_args}), NULL)"


def estimate_table_sizes(parsed: DataFrame) -> DataFrame:
    """Estimate each table's row count after a refresh, in a single scan of the feed."""
    key_specs = {
        BRANDS: ("brand_name IS NOT NULL", KEY_ORDER[BRANDS]),
        MODELS: ("model_name IS NOT NULL AND NOT bad_consumption", KEY_ORDER[MODELS]),
        COLORS: ("color_name IS NOT NULL", KEY_ORDER[COLORS]),
        CUSTOMERS: ("phone IS NOT NULL", KEY_ORDER[CUSTOMERS]),
        SALES: ("is_purchase", PURCHASE_KEY),
    }
    hashes = parsed.selectExpr(
        *(f"{_fingerprint(*spec)} AS {table.name}" for table, spec in key_specs.items())
    )
    sizes = hashes.agg(
        *(
            F.hll_sketch_estimate(F.hll_sketch_agg(c, _HLL_BITS)).alias(c)
            for c in hashes.columns
        )
    )
    return sizes.unpivot([], None, "table_name", "row_estimate")


def frequent_phones(parsed: DataFrame, one_in: int = 100) -> DataFrame:
    """Find phone numbers that appear in at least 1 / `one_in` of the rows with a non-null phone.

    These are typically fleet customers or placeholder numbers. A frequent-items sketch yields a
    bounded candidate set with no false negatives. A second scan counts the candidates, with all
    other phone numbers in a single group.
    """
    phones = parsed.select("phone").dropna()
    candidates = phones.freqItems(["phone"], 0.5 / one_in).first()[0]
    candidate_phone = F.when(F.col("phone").isin(candidates), F.col("phone"))
    counts = phones.groupBy(candidate_phone.alias("phone")).agg(
        F.count("*").alias("row_estimate")
    )
    counts_with_total = counts.selectExpr(
        "sum(row_estimate) AS total", "collect_list(struct(*)) AS counts"
    )
    return (
        counts_with_total.selectExpr("total", "inline(counts)")
        .filter(f"phone IS NOT NULL AND row_estimate * {one_in:d} >= total")
        .drop("total")
    )


def buyers_by_brand_year(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct buyers per brand and year, and cumulatively by merging yearly sketches."""
    sales = warehouse.sales.filter("customer_id IS NOT NULL AND sale_date IS NOT NULL")
    sketches = (
        warehouse.with_car(sales)
        .groupBy("brand_name", sale_year())
        .agg(F.hll_sketch_agg("customer_id", _HLL_BITS).alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("brand_name").orderBy("year")
    )
    return sketches.select(
        "brand_name",
        "year",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def list_price_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of list price by brand origin."""
    list_price = undo_discount(F.col("price"), F.col("discount"))
    return (
        warehouse.with_car(warehouse.sales.filter(HAS_LIST_PRICE))
        .groupBy(F.col("origin_country").alias("brand_origin"))
        .agg(
            F.count("*").alias("sale_count"),
            F.percentile_approx(
                list_price, [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "brand_origin", "sale_count", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95"
        )
    )
