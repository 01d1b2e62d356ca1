"""Declarative table constraints, validated with set operations because Parquet enforces none.

As in SQL, a check is violated only when it is false: null passes, as does a unique or foreign key
with a null column. Conditions are SQL strings, so rules can be declared without a SparkSession.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import all_not_null, any_of
from forecourt.operators.joins import lookup_join
from forecourt.schemas import Table

PRIMARY_KEY = "primary_key"
NOT_NULL = "not_null"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
MAX_LENGTH = "max_length"

# Rule name used in violation counts for rows that violate at least one rule.
ANY_RULE = "any_rule"


@dataclass(frozen=True)
class Constraints:
    """Constraints on a single table. `checks` maps rule names to conditions that must hold."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    def broken_checks(self) -> dict[str, str]:
        """Return the violation condition for each named check."""
        return {
            name: f"({condition}) IS FALSE" for name, condition in self.checks.items()
        }

    def broken_row_rules(self) -> dict[str, str]:
        """Return the violation condition for each row-level rule."""
        conditions = {}
        if self.not_null:
            conditions[NOT_NULL] = f"NOT {all_not_null(self.not_null)}"
        if self.max_lengths:
            conditions[MAX_LENGTH] = _any_exceeds_max_length(self.max_lengths)
        return conditions | self.broken_checks()


def _varchar_length(column: str) -> str:
    """Return SQL for the length in code points, excluding trailing spaces a VARCHAR would truncate."""
    return f"length(rtrim({column}))"


def _any_exceeds_max_length(limits: Mapping[str, int]) -> str:
    return any_of(
        f"{_varchar_length(column)} > {max_length}"
        for column, max_length in limits.items()
    )


def find_violations(
    df: DataFrame, violation_conditions: Mapping[str, str], label_column: str
) -> DataFrame:
    """Return each row once per violated rule, with the rule name in `label_column`."""
    labels = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in violation_conditions.items()
    )
    invalid_df = df.filter(any_of(violation_conditions.values()))
    return invalid_df.withColumn(
        label_column, F.expr(f"explode(array_compact(array({labels})))")
    )


def find_length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each row once per value over its limit, with column_name, actual_length and max_length."""
    length_structs = ", ".join(
        f"('{column}' AS column_name, {_varchar_length(column)} AS actual_length,"
        f" {max_length} AS max_length)"
        for column, max_length in limits.items()
    )
    invalid_df = df.filter(_any_exceeds_max_length(limits)).selectExpr(
        "*", f"inline(array({length_structs}))"
    )
    return invalid_df.filter("actual_length > max_length")


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return (key_value, row_count) for each null or duplicate value of `key`."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.filter("row_count > 1 OR key_value IS NULL")


def find_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Return the rows with a duplicate `key`, along with that key's first_id and row_count."""
    keyed = df.select(id_column, *key).filter(all_not_null(key))
    groups = keyed.groupBy(*key).agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("row_count")
    )
    return lookup_join(keyed, groups.filter("row_count > 1"), key, "inner")


def find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return (missing_id, row_count) for each `key` value in `child_df` missing from `parent_df`."""
    key_counts = (
        child_df.filter(all_not_null([key]))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent_df, key, "left_anti").withColumnRenamed(
        key, "missing_id"
    )


def aggregate_violation_flags(
    df: DataFrame,
    violation_conditions: Mapping[str, str],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return grouped row counts with a flag for each rule in `violation_conditions` and FOREIGN_KEY.

    `parents` maps each foreign key column to its parent table, largest last. Rows are aggregated by
    that last key before the join, so only counts are shuffled and there are no hot keys.
    """
    *catalog_keys, last_key = parents

    def get_parent_keys(key: str) -> DataFrame:
        # Deduplicate, because an audit cannot assume that the parent key is unique.
        return (
            parents[key].select(key).distinct().withColumn(f"_{key}_found", F.lit(True))
        )

    def is_orphaned(key: str) -> str:
        return f"{key} IS NOT NULL AND _{key}_found IS NULL"

    joined = df
    for key in catalog_keys:
        joined = lookup_join(joined, get_parent_keys(key), [key], keys_like=df)
    flags = {
        **violation_conditions,
        FOREIGN_KEY: any_of(map(is_orphaned, catalog_keys)),
    }
    groups = joined.groupBy(
        last_key, *(F.expr(flags[rule]).alias(rule) for rule in flags)
    ).count()
    groups = groups.join(get_parent_keys(last_key), last_key, "left")
    return groups.withColumn(
        FOREIGN_KEY, F.expr(any_of([FOREIGN_KEY, is_orphaned(last_key)]))
    )


def count_violations(
    df: DataFrame,
    violation_conditions: Mapping[str, str],
    key: Sequence[str] = (),
    key_rule: str = UNIQUE,
    weight: str = "1",
) -> DataFrame:
    """Compute (rows_checked, rule_name, violations) for every rule and ANY_RULE in a single pass.

    `violation_conditions` maps each rule to the condition under which a row violates it. If `key` is
    given, all rows with a duplicate key violate `key_rule`; a null in the key passes UNIQUE but
    violates PRIMARY_KEY. Each row counts as `weight` rows.
    """
    violation_conditions = {
        **violation_conditions,
        ANY_RULE: any_of(violation_conditions.values()),
    }
    groups = df.groupBy(*key).agg(
        F.expr(f"sum({weight}) AS rows_checked"),
        *(
            F.expr(f"sum(if({violation_conditions[rule]}, {weight}, 0)) AS {rule}")
            for rule in violation_conditions
        ),
    )
    count_exprs = {rule: rule for rule in violation_conditions}
    if key:
        violates_key = (
            f"if({all_not_null(key)}, rows_checked > 1, {key_rule == PRIMARY_KEY})"
        )
        count_exprs[key_rule] = f"if({violates_key}, rows_checked, 0)"
        count_exprs[ANY_RULE] = f"if({violates_key}, rows_checked, {ANY_RULE})"
    totals = groups.selectExpr(
        "coalesce(sum(rows_checked), 0) AS rows_checked",
        *(
            f"coalesce(sum({count_expr}), 0) AS {rule}"
            for rule, count_expr in count_exprs.items()
        ),
    )
    return totals.unpivot("rows_checked", list(count_exprs), "rule_name", "violations")
