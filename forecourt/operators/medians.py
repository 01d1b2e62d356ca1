"""Exact medians computed without collecting all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize


def _find_value_at_rank(
    counts: DataFrame, keys: Sequence[str], column: str, rank: Column
) -> DataFrame:
    """Return each key's histogram bucket, ordered by `column`, that contains `rank`, and the rank within it."""
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(column))
    rank_in_bucket = rank - (cumulative_count - F.col("count"))
    return (
        counts.withColumn("_rank", rank_in_bucket)
        .filter("_rank BETWEEN 1 AND count")
        .drop("count")
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Return the lower median and non-null count (value_count) of a decimal column for each key.

    Spark's exact percentile keeps every value of a group in one buffer. Instead, a first pass
    buckets values by the leading half of their digits to find the bucket containing the median,
    and a second counts only the values in that bucket. At precision 10, neither pass produces
    more than 200,000 counts per key, regardless of the row count.
    """
    decimal_type = df.schema[column].dataType
    bucket_width = 10.0 ** (decimal_type.precision // 2 - decimal_type.scale)
    bucket = F.floor(F.col(column) / bucket_width)
    bucketed = (
        df.select(*keys, column).dropna(subset=column).withColumn("_band", bucket)
    )

    histogram = bucketed.groupBy(*keys, "_band").count()
    histogram = histogram.withColumn(
        "value_count", F.sum("count").over(Window.partitionBy(*keys))
    )
    median_buckets = materialize(
        _find_value_at_rank(histogram, keys, "_band", F.expr("(value_count + 1) div 2"))
    )

    candidates = lookup_join(
        bucketed, median_buckets, [*keys, "_band"], "inner", null_safe=keys
    )
    value_counts = candidates.groupBy(*keys, "value_count", "_rank", column).count()
    medians = _find_value_at_rank(value_counts, keys, column, F.col("_rank"))
    return medians.select(*keys, "value_count", F.col(column).alias(output_column))
