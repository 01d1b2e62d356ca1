"""Operators that select one row or value per key.

All use aggregations rather than window functions, so partial aggregation reduces a hot key to one
row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(
        *(column for column in rows.columns if column not in keys)
    )
    selected = agg_func(non_key_struct, F.struct(*order)).alias("_picked")
    return rows.groupBy(*keys).agg(selected).select(*keys, "_picked.*")


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row by `order` for each key, preserving any null values in that row."""
    return _pick_row_per_key(rows, keys, order, F.max_by)


def earliest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row by `order` for each key, preserving any null values in that row."""
    return _pick_row_per_key(rows, keys, order, F.min_by)


def most_frequent(
    rows: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    weight_column: str | None = None,
) -> DataFrame:
    """Return the mode of `value_columns` for each key, optionally weighted by `weight_column`.

    Null counts as a value. Ties resolve to the smallest values, nulls last. The `candidates`
    column holds the number of distinct values for the key.
    """
    frequency = F.sum(weight_column) if weight_column else F.count("*")
    value_counts = rows.groupBy(*keys, *value_columns).agg(frequency.alias("_votes"))
    tie_breakers = [
        expr for column in value_columns for expr in (F.isnull(column), column)
    ]
    mode = F.min_by(
        F.struct(*value_columns), F.struct(F.negative("_votes"), *tie_breakers)
    )
    result = value_counts.groupBy(*keys).agg(
        mode.alias("_winner"), F.count("*").alias("candidates")
    )
    return result.select(*keys, "_winner.*", "candidates")
