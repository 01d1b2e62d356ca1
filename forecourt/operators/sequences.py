"""Skew-resistant lag, running counts and consecutive-run detection per key.

A window partitioned by key sorts all of a key's rows in one task. Here rows are first
range-partitioned evenly by (key, order), so a hot key spans many partitions. Windows run within
each partition, and per-partition summaries carry state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.operators.joins import join_on
from forecourt.sources.scratch import materialize


@dataclass(frozen=True)
class Sequences:
    """Window operations over each key's ordered rows. Create with `of`; read the result from `rows`."""

    keys: Sequence[str]
    order: Sequence[str]
    ranged: DataFrame
    cut_keys: DataFrame
    one_range_per_task: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Range-partition `df`. `order` must have no ties within a key.

        Range bounds are sampled and could change on recomputation, so the result is materialized.
        """
        partitioned = materialize(
            df.repartitionByRange(*keys, *order).withColumn(
                "_range", F.spark_partition_id()
            )
        )
        key_bounds = F.array_distinct(
            F.array(F.min(F.struct(*keys)), F.max(F.struct(*keys)))
        )
        boundary_keys = partitioned.groupBy("_range").agg(key_bounds.alias("ends"))
        return cls(
            keys, order, partitioned, boundary_keys.select("_range", F.inline("ends"))
        )

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def with_previous(self, name: str, value: Column) -> Sequences:
        """Add column `name` with `value` from the key's previous row, or null for its first row."""
        last_value = F.max_by(value, F.struct(*self.order))
        is_first = F.row_number().over(self._in_range) == 1
        previous = F.when(is_first, F.col("_carried")).otherwise(
            F.lag(value).over(self._in_range)
        )
        return self._with(
            name, previous, last_value, F.lag("_summary").over(self._over_ranges)
        )

    def with_running_count(self, name: str, condition: Column) -> Sequences:
        """Add column `name` with each key's inclusive running count of rows meeting `condition`."""
        count = F.count_if(condition)
        local_count = count.over(
            self._in_range.rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = F.sum("_summary").over(self._over_ranges) - F.col("_summary")
        return self._with(name, local_count + F.zeroifnull("_carried"), count, offset)

    @property
    def _in_range(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_range").orderBy(*self.order)

    @property
    def _over_ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_range")

    def _with(
        self, name: str, result: Column, summary: Column, carry_over: Column
    ) -> Sequences:
        """Add `result` as column `name`, carrying state across partition boundaries.

        `result` may reference `_carried`, a window over each key's per-partition `_summary`.
        Only a partition's first and last keys can also appear in another partition, so both
        broadcast tables hold at most two rows per partition.
        """
        join_keys = [*self.keys, "_range"]
        carry_over_df = (
            join_on(
                self.ranged,
                F.broadcast(self.cut_keys),
                join_keys,
                "left_semi",
                self.keys,
            )
            .groupBy(*join_keys)
            .agg(summary.alias("_summary"))
            .select(*join_keys, carry_over.alias("_carried"))
        )
        df = self.ranged
        if not self.one_range_per_task:
            # Each range is stored as one file. Hash partitioning could send several to one task.
            df = df.repartitionById(len(df.inputFiles()), "_range")
        df = join_on(df, F.broadcast(carry_over_df), join_keys, "left", self.keys)
        df = df.withColumn(name, result).drop("_carried")
        return replace(self, ranged=df, one_range_per_task=True)


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal `value_columns` (gaps and islands).

    run_no numbers a key's runs from 1. `start` holds the `order` columns of the run's first row,
    and next_start is the next run's `start`, or null for the last run. row_count is the run length.
    """
    value = F.struct(*value_columns)
    is_run_start = ~value.eqNullSafe(F.col("_previous"))
    numbered = (
        Sequences.of(df, keys, order)
        .with_previous("_previous", value)
        .with_running_count("run_no", is_run_start)
        .rows
    )
    # Duplicate each run's first row into the previous run to supply that run's next_start.
    run_offsets = F.when(is_run_start & F.expr("run_no > 1"), F.expr("array(0, 1)"))
    exploded = numbered.withColumn(
        "_back", F.explode(run_offsets.otherwise(F.expr("array(0)")))
    )
    is_in_run = F.expr("_back = 0")
    sort_key = F.struct(*order)
    runs = exploded.groupBy(*keys, F.expr("run_no - _back AS run_no")).agg(
        F.min(F.when(is_in_run, value)).alias("_value"),
        F.min(sort_key).alias("start"),
        F.min(F.when(~is_in_run, sort_key)).alias("next_start"),
        F.count_if(is_in_run).alias("row_count"),
    )
    return runs.select(*keys, "run_no", "_value.*", "start", "next_start", "row_count")
