"""Key deduplication and component relabelling helpers shared by both duplicate detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize


def deduplicate_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep the first row per `key`, sorted by the `order` columns ascending with nulls last.

    All rows with a null key are kept. Duplicates are detected from the key column alone, so full
    rows are not shuffled when there are none.
    """
    sort_key = F.struct(
        *(field for column in order for field in (F.isnull(column), column))
    )
    rows = df.select(
        F.struct("*").alias("row"), F.col(key).alias("id"), sort_key.alias("rank")
    )
    duplicate_keys = materialize(
        rows.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
    )
    if duplicate_keys.isEmpty():
        return df
    unique_rows = lookup_join(rows, duplicate_keys, ["id"], "left_anti")
    duplicate_groups = lookup_join(rows, duplicate_keys, ["id"], "left_semi").groupBy(
        "id"
    )
    deduplicated = duplicate_groups.agg(F.min_by("row", "rank").alias("row"))
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def remap_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap `component` using a node-to-component mapping, leaving unmatched values unchanged."""
    mapping = components.selectExpr("node AS component", "component AS merged")
    joined = lookup_join(df, mapping, ["component"])
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
