"""Recommends car models that a customer has not owned, based on purchases by similar customers.

A model's score for a customer is its popularity among customers whose other cars are in the same
price class, multiplied by a brand affinity factor that grows with the number of that brand's models
the customer has owned. Arrays collected per customer or price class have at most one entry per
model, so their size is bounded by the catalog, even for fleet customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

# Purchase weights decay exponentially with a three-year half-life, to a floor of about 0.001.
_HALF_LIFE_DAYS = 3 * 365
_MAX_HALF_LIVES = 10

# Prior strength: a price class outweighs market-wide popularity above this many weighted purchases.
_MARKET_PRIOR = 1000.0

_CANDIDATE_GROUP_KEYS = ["price_class", "is_brand_shelf", "brand_id"]


def _get_owned_models(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return one row per customer and model purchased before `cutoff`.

    Each price class spans a factor of two in price. `price_class` is computed from all of the
    customer's models, while `peer_class` leaves out the current model so that it cannot bias its
    own score. `brand_mates` is the fraction of the customer's other models with the same brand.
    """
    sales = warehouse.sales.filter(
        F.isnotnull("customer_id") & (F.col("sale_date") < cutoff)
    )
    half_lives = F.datediff(F.lit(cutoff), F.max("sale_date")) / _HALF_LIFE_DAYS
    owned_models = (
        lookup_join(sales, warehouse.models, ["model_id"], "inner")
        .groupBy("customer_id", "model_id", "brand_id")
        .agg(
            F.pow(0.5, F.least(half_lives, F.lit(_MAX_HALF_LIVES))).alias("weight"),
            F.avg(F.log2("price")).alias("level"),
        )
    )
    customer_window = "OVER (PARTITION BY customer_id)"
    brand_window = "OVER (PARTITION BY customer_id, brand_id)"
    peer_log_price = f"""try_divide(sum(level) {customer_window} - zeroifnull(level),
                                  count(level) {customer_window} - int(level IS NOT NULL))"""
    return owned_models.selectExpr(
        "customer_id",
        "model_id",
        "brand_id",
        "weight",
        f"int(rint(avg(level) {customer_window})) AS price_class",
        f"int(rint({peer_log_price})) AS peer_class",
        f"try_divide(count(*) {brand_window} - 1, count(*) {customer_window} - 1) AS brand_mates",
    )


def _rank_candidate_groups(owned_models: DataFrame) -> DataFrame:
    """Rank models by popularity within each price class, both overall and per brand.

    A brand group's score multiplier starts at 1 and increases by `pull` for each owned model of
    that brand. `pull` is derived from a Dirichlet-multinomial model of brand choice. Its loyalty
    parameter is estimated from how much more often two cars share a brand when they belong to the
    same customer than when they are drawn from the whole market.
    """
    total_weight, same_brand_rate, price_classes = owned_models.selectExpr(
        "sum(weight)", "zeroifnull(avg(brand_mates))", "collect_set(price_class)"
    ).first()
    model_weights = materialize(
        owned_models.groupBy(
            "model_id", "brand_id", F.col("peer_class").alias("price_class")
        ).agg(F.sum("weight").alias("weight"))
    )
    market_share = (F.sum("weight") / (total_weight or 1.0)).alias("share")
    brand_shares = model_weights.groupBy("brand_id").agg(market_share)
    baseline_rate = brand_shares.selectExpr("zeroifnull(sum(share * share))").first()[0]
    loyalty = max(same_brand_rate - baseline_rate, 0.0) / max(1 - same_brand_rate, 0.01)

    all_classes = F.explode(
        F.array(*(F.lit(c).cast("int") for c in [*price_classes, None]))
    )
    model_shares = model_weights.groupBy("model_id", "brand_id").agg(market_share)
    candidates = model_shares.withColumn("price_class", all_classes)
    candidates = lookup_join(
        candidates, model_weights.drop("brand_id"), ["model_id", "price_class"]
    ).selectExpr(
        "price_class",
        "model_id",
        f"zeroifnull(weight) + {_MARKET_PRIOR} * share AS appeal",
        "stack(2, true, brand_id, false, NULL) AS (is_brand_shelf, brand_id)",
    )
    ranked = F.expr("sort_array(collect_list((-appeal AS rank, model_id))) AS ranked")
    groups = lookup_join(
        candidates.groupBy(*_CANDIDATE_GROUP_KEYS).agg(ranked),
        brand_shares,
        ["brand_id"],
    )
    return groups.select(
        *_CANDIDATE_GROUP_KEYS,
        "ranked",
        F.zeroifnull(loyalty / F.col("share")).alias("pull"),
    )


def _assign_candidate_groups(owned_models: DataFrame) -> DataFrame:
    """Assign each customer and their `models` to the overall group and each owned brand's group."""
    customers = owned_models.groupBy("customer_id", "price_class").agg(
        F.collect_list("model_id").alias("models"),
        F.collect_list("brand_id").alias("brands"),
    )
    group_brand_ids = F.array_append(
        F.array_distinct("brands"), F.lit(None).cast("long")
    )
    return customers.withColumn("brand_id", F.explode(group_brand_ids)).withColumns(
        {
            "is_brand_shelf": F.isnotnull("brand_id"),
            "cars_of_brand": F.size(
                F.filter("brands", lambda brand: brand == F.col("brand_id"))
            ),
        }
    )


def _top_unowned_models(places: int) -> Column:
    """Return a candidate group's top `places` unowned models with their ranks (lower is better)."""
    limit = F.least(F.size("ranked"), F.size("models") + places)
    top_candidates = F.transform(
        F.sequence(F.lit(0), limit - 1), lambda i: F.get("ranked", i)
    )
    unowned = F.filter(
        top_candidates, lambda model: ~F.array_contains("models", model.model_id)
    )
    brand_boost = 1 + F.col("cars_of_brand") * F.col("pull")
    return F.transform(
        F.slice(unowned, 1, places),
        lambda model: model.withField("rank", model.rank * brand_boost),
    )


def recommend_models(warehouse: Warehouse, cutoff: date, places: int = 5) -> DataFrame:
    """Recommend the top `places` unowned models per customer, using only sales before `cutoff`.

    Only a subset of models is scored per customer, but the result matches exhaustive scoring. Brand
    affinity preserves the order within a brand, so the best models are always among the top unowned
    candidates in the overall group and in the groups of the customer's own brands.
    """
    owned_models = materialize(_get_owned_models(warehouse, cutoff))
    sorted_candidates = F.sort_array(F.flatten(F.collect_list("offers")))
    return (
        lookup_join(
            _assign_candidate_groups(owned_models),
            _rank_candidate_groups(owned_models),
            _CANDIDATE_GROUP_KEYS,
            "inner",
            null_safe=_CANDIDATE_GROUP_KEYS,
        )
        .withColumn("offers", _top_unowned_models(places))
        .groupBy("customer_id", "price_class")
        .agg(
            F.slice(F.array_distinct(sorted_candidates.model_id), 1, places).alias(
                "best"
            )
        )
        .selectExpr("customer_id", "posexplode(best) AS (position, model_id)")
        .selectExpr("customer_id", "position + 1 AS place", "model_id")
    )
