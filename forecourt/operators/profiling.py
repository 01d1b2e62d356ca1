"""Data profiling for flat tables: missing-value representations and functional dependencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import is_blank, is_null_literal
from forecourt.sources.tables import create_local_dataframe, union_by_name


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, blank, padded and distinct counts and the maximum length of each string column.

    Values are aggregated first, so the checks run once per distinct value rather than per row.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    # A zero-count placeholder keeps each column in the profile when the table is empty.
    placeholders = create_local_dataframe(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )
    value_counts = union_by_name(
        [unpivoted.groupBy("column_name", "value").count(), placeholders]
    )
    value = F.col("value")
    conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": is_blank(value),
        "null_text_count": is_null_literal(value),
        "padded_count": ~is_blank(value) & (F.trim(value) != value),
    }
    return value_counts.groupBy("column_name").agg(
        *(
            F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(metric)
            for metric, cond in conditions.items()
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def functional_dependencies(
    df: DataFrame, column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Check each ordered (determinant, dependent) column pair for a functional dependency.

    value_count is the number of distinct non-null determinant values, and conflict_count is how
    many of them map to multiple dependent values, counting null as a value. A conflict exists if
    and only if the dependent's min and max differ, so aggregation keeps two strings per dependent.

    `column_groups` groups correlated columns, such as phone and name. Rows are shuffled once per
    column group rather than once per column; the grouping does not affect the result.
    """
    columns = [column for group in column_groups for column in group]
    # Encode null as the empty string, and prefix non-null values so they cannot collide with it.
    encoded = df.selectExpr(
        *(f"coalesce('=' || string({c}), '') AS {c}" for c in columns)
    )
    partial_results = []
    for group in column_groups:
        min_max_aggs = (
            F.expr(f"{c if c in group else f'{func}({c})'} AS {func}_{c}")
            for c in columns
            for func in ("min", "max")
        )
        # String min/max uses sort-based aggregation, which is much faster with a leading numeric key.
        bounds = encoded.groupBy(F.xxhash64(*group), *group).agg(*min_max_aggs)
        bound_columns = bounds.columns[len(group) + 1 :]
        partial_results.append(
            bounds.unpivot(bound_columns, group, "determinant", "value")
        )
    # An empty-string placeholder keeps each column in the result when the table is empty.
    placeholders = [(column, "") for column in columns]
    partial_results.append(
        create_local_dataframe(
            df.sparkSession, placeholders, "determinant string, value string"
        )
    )

    conflict_flags = (F.expr(f"min(min_{c}) <> max(max_{c}) AS {c}") for c in columns)
    conflict_counts = (F.expr(f"count_if(value <> '' AND {c}) AS {c}") for c in columns)
    return (
        union_by_name(partial_results)
        .groupBy(F.xxhash64("value"), "determinant", "value")
        .agg(*conflict_flags)
        .groupBy("determinant")
        .agg(F.expr("count_if(value <> '') AS value_count"), *conflict_counts)
        .unpivot(["determinant", "value_count"], columns, "dependent", "conflict_count")
        .filter("determinant <> dependent")
        .selectExpr(
            "determinant",
            "dependent",
            "value_count",
            "conflict_count",
            "conflict_count = 0 AS holds",
        )
    )
