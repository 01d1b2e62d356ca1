"""Detect misspelt car names before they are loaded as new brands and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import lookup_join
from forecourt.operators.picking import earliest
from forecourt.operators.similarity import edit_distance_join
from forecourt.plans.feed import parse_feed
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

_CAR_NAME = "brand_name || ' ' || model_name AS car_name"


def suggest_matches(
    arrivals: DataFrame, warehouse: Warehouse, max_distance: int = 2
) -> DataFrame:
    """Return each incoming car name not in the catalog, with its message_count and a suggestion.

    The suggestion is the catalog name with the lowest edit distance, with ties broken
    lexicographically, or null if no name is within `max_distance`.
    """
    cars = lookup_join(warehouse.models, warehouse.brands, ["brand_id"], "inner")
    catalog_names = cars.selectExpr(_CAR_NAME).dropna()
    incoming_names = parse_feed(arrivals, "arrival_id").selectExpr(
        "arrival_id", _CAR_NAME
    )
    unmatched = materialize(
        filter_without_pushdown(incoming_names, "car_name IS NOT NULL")
        .groupBy("car_name")
        .agg(F.count_distinct("arrival_id").alias("message_count"))
        .join(catalog_names, "car_name", "left_anti")
    )
    candidates = edit_distance_join(
        unmatched.select("car_name"), catalog_names, max_distance
    )
    best_matches = earliest(candidates, ["text"], ["distance", "known"])
    return unmatched.join(
        best_matches.toDF("car_name", "suggestion", "distance"), "car_name", "left"
    )
