"""Warehouse integrity checks. Each returns violations, so a valid warehouse yields no rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators import constraints
from forecourt.operators.constraints import ANY_RULE, FOREIGN_KEY, PRIMARY_KEY
from forecourt.rules import Rules
from forecourt.schemas import BRANDS, COLORS, CUSTOMERS, MODELS, SALES, Table
from forecourt.sources.tables import union_by_name
from forecourt.warehouse import Warehouse


def _table_name(table: Table) -> Column:
    return F.lit(table.full_name).alias("table_name")


def _row_id(table: Table) -> Column:
    return F.col(table.id_column).alias("row_id")


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and duplicate primary keys, treating each table's first column as its key."""
    return union_by_name(
        constraints.find_primary_key_violations(df, df.columns[0]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def check_unique_keys(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return rows with a duplicate unique key, along with each group's lowest id and row count."""
    return union_by_name(
        constraints.find_duplicate_key_rows(
            warehouse[table], table_rules.unique, table.id_column
        ).select(
            _table_name(table),
            _row_id(table),
            F.col(table_rules.unique[-1]).alias("key_text"),
            "first_id",
            "row_count",
        )
        for table, table_rules in rules.items()
        if table_rules.unique
    )


def not_null(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return one row for each null in a required column."""
    return union_by_name(
        constraints.find_violations(
            warehouse[table],
            {c: f"{c} IS NULL" for c in table_rules.not_null},
            "column_name",
        ).select(_table_name(table), "column_name", _row_id(table))
        for table, table_rules in rules.items()
        if table_rules.not_null
    )


def foreign_keys(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return foreign key values missing from their parent table, with referencing row counts."""
    return union_by_name(
        constraints.find_foreign_key_violations(
            warehouse[table], warehouse[parent], key
        ).select(_table_name(table), F.lit(key).alias("column_name"), "*")
        for table, table_rules in rules.items()
        for key, parent in table_rules.foreign_keys.items()
    )


def max_length(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return the actual and maximum length of each string that exceeds its column's limit."""
    return union_by_name(
        constraints.find_length_violations(
            warehouse[table], table_rules.max_lengths
        ).select(
            _table_name(table),
            "column_name",
            _row_id(table),
            "actual_length",
            "max_length",
        )
        for table, table_rules in rules.items()
        if table_rules.max_lengths
    )


def _find_check_violations(
    warehouse: Warehouse, rules: Rules, table: Table
) -> DataFrame:
    return constraints.find_violations(
        warehouse[table], rules[table].broken_checks(), "rule_name"
    )


def check_catalog_values(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return check constraint violations for brands, models and colors."""
    return union_by_name(
        _find_check_violations(warehouse, rules, table).select(
            _table_name(table), _row_id(table), "rule_name"
        )
        for table in (BRANDS, MODELS, COLORS)
    )


def customer_names(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return customers with no name at all or with a blank name."""
    violations_df = _find_check_violations(warehouse, rules, CUSTOMERS)
    return violations_df.select("customer_id", "rule_name", "first_name", "last_name")


def check_sale_values(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return check constraint violations for sales. Duplicate rows are reported once."""
    violations_df = _find_check_violations(warehouse, rules, SALES)
    return violations_df.select(
        "sale_id", "rule_name", "price", "discount", "sale_date"
    ).distinct()


def summary(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Return violation counts for every table and rule, including rules that pass.

    A row counts once per rule, regardless of how many of its columns violate it. All rows with a
    duplicate key are counted, including the first.
    """
    table_summaries = []
    for table, table_rules in rules.items():
        df, violation_conditions = warehouse[table], table_rules.broken_row_rules()
        count_dfs = [
            constraints.count_violations(df, {}, [table.id_column], PRIMARY_KEY)
        ]
        if table_rules.foreign_keys:
            parent_dfs = {
                key: warehouse[parent]
                for key, parent in table_rules.foreign_keys.items()
            }
            flag_counts_df = constraints.aggregate_violation_flags(
                df, violation_conditions, parent_dfs
            )
            flags, violation_conditions = {
                rule: rule for rule in (*violation_conditions, FOREIGN_KEY)
            }, {}
            count_dfs.append(
                constraints.count_violations(flag_counts_df, flags, weight="count")
            )
        if violation_conditions or table_rules.unique:
            count_dfs.append(
                constraints.count_violations(
                    df, violation_conditions, table_rules.unique
                )
            )
        table_summaries.append(union_by_name(count_dfs).select(_table_name(table), "*"))
    summary_df = union_by_name(table_summaries).filter(F.col("rule_name") != ANY_RULE)
    return summary_df.selectExpr(
        "table_name",
        "rule_name",
        "rows_checked",
        "violations",
        "violations = 0 AS passed",
    )


def unused_dimension_rows(warehouse: Warehouse) -> DataFrame:
    """Return models, colors and customers that no sale references, and brands with no sold model."""

    def get_referenced_ids(table: Table) -> DataFrame:
        referencing_df = warehouse.sales
        if table is BRANDS:
            referencing_df = warehouse.models.join(
                get_referenced_ids(MODELS), "model_id", "left_semi"
            )
        return referencing_df.select(table.id_column).dropna().distinct()

    return union_by_name(
        warehouse[table]
        .join(get_referenced_ids(table), table.id_column, "left_anti")
        .select(_table_name(table), _row_id(table))
        for table in (BRANDS, MODELS, COLORS, CUSTOMERS)
    )
