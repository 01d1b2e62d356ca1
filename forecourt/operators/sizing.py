"""The size check shared by all in-memory joins and single-partition fast paths."""

from __future__ import annotations

from pyspark.sql import DataFrame

SMALL_TABLE_SETTING = "spark.forecourt.smallTableBytes"
SMALL_TABLE_BYTES = 16 * 1024 * 1024


def is_small(df: DataFrame, share: float = 1.0) -> bool:
    """Check whether the total size of the source files of `df`, times `share`, is within the limit.

    Filters and aggregations are ignored, so a small result derived from a large table counts as
    large until it is materialized. Sources of unknown size count as large. The estimate is an
    upper bound for plans without row fan-out, such as lookups.
    """
    max_bytes = int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(sizes) * share <= max_bytes
