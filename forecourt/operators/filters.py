"""Filters on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like `df.where(condition)`, but compute the referenced columns only once.

    Spark pushes a filter below the projection that defines its columns and inlines their
    expressions at every reference. For parsed feed fields, this prunes nothing and doubles the
    work. Exploding a one-element array or null keeps the same rows without predicate pushdown.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")
