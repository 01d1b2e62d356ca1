"""Cluster rows by key range so that a small batch reads only the relevant part of a large table.

A cluster key is a number derived from a row's key, such as its sale date. Sorting files by it lets
Parquet skip the row groups and pages for cluster keys that a batch does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.functions.conditions import any_of
from forecourt.operators.sizing import is_small

CLUSTER_KEY_COLUMN = "_place"

# Above these limits, keys are merged into wider ranges. This may read extra rows but never misses any.
_MAX_CLUSTER_KEYS = 100_000
_MAX_RANGES = 64


def range_cluster_key(column: str) -> str:
    """Return the cluster key SQL for an id. Ids increase over time, so a batch's are mostly adjacent."""
    return f"shiftright({column}, 8)"


def day_cluster_key(column: str) -> str:
    """Return the cluster key SQL for a date, with a sentinel value for null."""
    return f"bigint(coalesce(unix_date({column}), {-(2**31) + 1}))"


def hash_cluster_key(column: str) -> str:
    """Return the cluster key SQL for a column with no useful ordering."""
    return f"shiftright(xxhash64({column}), 32)"


def with_cluster_key(df: DataFrame, key_expr: str) -> DataFrame:
    """Add CLUSTER_KEY_COLUMN, computed from `key_expr`."""
    return df.selectExpr("*", f"{key_expr} AS {CLUSTER_KEY_COLUMN}")


def cluster_rows(df: DataFrame, key_expr: str) -> DataFrame:
    """Add the cluster key and sort by it, then by the other columns to split up hot keys."""
    return with_cluster_key(df, key_expr).orderBy(CLUSTER_KEY_COLUMN, *df.columns)


def _covering_ranges(
    batch: DataFrame, key_expr: str, shift: int = 0
) -> list[tuple[int, int]]:
    """Return up to _MAX_RANGES ranges covering the batch's cluster keys, split at the widest gaps.

    Each range adds a predicate to evaluate on every row read, so small gaps are not worth a split.
    Merging across all such gaps at most doubles the number of cluster keys read.
    """
    buckets_df = (
        batch.selectExpr(f"shiftright({key_expr}, {shift})").dropna().distinct()
    )
    buckets = sorted(bucket for (bucket,) in buckets_df.take(_MAX_CLUSTER_KEYS + 1))
    if len(buckets) > _MAX_CLUSTER_KEYS:
        return _covering_ranges(batch, key_expr, shift + 8)
    if not buckets:
        return []
    gaps = {i: buckets[i] - buckets[i - 1] - 1 for i in range(1, len(buckets))}
    widest_gaps = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_RANGES - 1]
    covered_count = buckets[-1] - buckets[0] + 1 - sum(gaps[i] for i in widest_gaps)
    splits = [
        0,
        *sorted(i for i in widest_gaps if gaps[i] * _MAX_RANGES > covered_count),
        len(buckets),
    ]
    return [
        (buckets[start] << shift, ((buckets[end - 1] + 1) << shift) - 1)
        for start, end in zip(splits, splits[1:])
    ]


def prune_by_cluster_key(
    stored: DataFrame, batch: DataFrame, key_expr: str
) -> DataFrame:
    """Filter `stored` to a superset of the rows whose cluster keys appear in `batch`.

    Small tables and tables stored without a cluster key are not filtered.
    """
    if CLUSTER_KEY_COLUMN in stored.columns and not is_small(stored):
        ranges = _covering_ranges(batch, key_expr)
        stored = stored.filter(
            any_of(
                f"{CLUSTER_KEY_COLUMN} BETWEEN {low} AND {high}" for low, high in ranges
            )
        )
    return stored.drop(CLUSTER_KEY_COLUMN)


def prune_by_sale_date(sales: DataFrame, batch: DataFrame) -> DataFrame:
    """Prune like `prune_by_cluster_key`, for sales that have no cluster key but are sorted by date."""
    if is_small(sales):
        return sales
    date_predicates = (
        f"sale_date BETWEEN date_from_unix_date({low}) AND date_from_unix_date({high})"
        for low, high in _covering_ranges(batch, "unix_date(sale_date)")
    )
    return sales.filter(any_of(["sale_date IS NULL", *date_predicates]))
