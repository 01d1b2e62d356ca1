"""Dense, deterministic surrogate keys without a database sequence or a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import distinct_anti_join
from forecourt.operators.sizing import is_small
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name


def assign_sequential_ids(
    df: DataFrame, order: Sequence[str], id_column: str, after: int = 0
) -> DataFrame:
    """Add `id_column` with consecutive IDs starting at `after` + 1, sorted by `order`.

    Nulls sort last. If `order` uniquely identifies each row, the IDs depend only on the data, not
    on input order, partitioning or task retries.

    A large table is range-partitioned and sorted in parallel, and each row records its position
    within its partition. Range bounds are sampled and could change on recomputation, so positions
    are materialized before the per-partition row counts are collected and summed into offsets.
    """
    sort_columns = [F.asc_nulls_last(column) for column in order]
    position = F.monotonically_increasing_id()
    if is_small(df):
        sorted_df = df.repartition(1).sortWithinPartitions(*sort_columns)
        return sorted_df.withColumn(id_column, position + (after + 1))

    indexed = materialize(
        df.orderBy(*sort_columns).withColumns(
            {"_range": F.spark_partition_id(), id_column: position}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min(id_column), F.count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    last_id = after
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = last_id + 1 - first_position
        last_id += row_count
    return indexed.withColumn(
        id_column, F.col(id_column) + F.get(F.lit(offsets), "_range")
    ).drop("_range")


def get_max_id(stored: DataFrame, id_column: str) -> int:
    """Return the high-water mark for new IDs: the maximum stored ID, but at least 0."""
    return max(stored.agg(F.max(id_column)).first()[0] or 0, 0)


def assign_ids_to_new_rows(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    id_column: str,
    referencing_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the `batch` rows whose `keys` are not in `stored`, with IDs above all stored IDs.

    New IDs also exceed every ID in `referencing_tables`, so an orphaned foreign key never ends up
    pointing to a new row.
    """
    used_ids = union_by_name(
        table.select(id_column) for table in (stored, *referencing_tables)
    )
    return assign_sequential_ids(
        distinct_anti_join(batch, stored, keys),
        keys,
        id_column,
        get_max_id(used_ids, id_column),
    )
