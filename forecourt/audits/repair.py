"""Repair constraint violations in a stored warehouse and record the outcome for every row."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.audits import integrity
from forecourt.functions.conditions import all_not_null, any_of, first_matching_label
from forecourt.operators.constraints import FOREIGN_KEY, Constraints
from forecourt.operators.joins import lookup_join
from forecourt.rules import Rules
from forecourt.schemas import (
    BRANDS,
    COLORS,
    CUSTOMERS,
    ID,
    MODELS,
    SALES,
    TEXT,
    WAREHOUSE_TABLES,
    Table,
)
from forecourt.session import run_concurrently
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import union_by_name
from forecourt.warehouse import Warehouse

QUARANTINE = {
    table: Table(f"quarantined_{table.name}", {**table.types, "reason": TEXT})
    for table in WAREHOUSE_TABLES
}
MERGED_IDS = Table("merged_ids", {"table_name": TEXT, "row_id": ID, "kept_id": ID})

# Tables in the same level can be processed concurrently once all earlier levels are done.
_DEPENDENCY_LEVELS = ((BRANDS, COLORS, CUSTOMERS), (MODELS,), (SALES,))


def _validate_rows(
    rows: DataFrame, declared: Constraints, fates: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add `reason` (the row's first violation) and `new_<foreign key>` (the parent's kept id)."""
    validated_df = rows.distinct()
    for key, parent in declared.foreign_keys.items():
        id_mapping_df = fates[parent].selectExpr(
            key, f"kept_id AS new_{key}", f"true AS has_{key}"
        )
        validated_df = lookup_join(validated_df, id_mapping_df, [key], keys_like=rows)
    foreign_keys = declared.foreign_keys
    violation_conditions = declared.broken_row_rules() | {
        FOREIGN_KEY: any_of(
            f"{key} IS NOT NULL AND has_{key} IS NULL" for key in foreign_keys
        ),
        "parent_quarantined": any_of(
            f"has_{key} AND new_{key} IS NULL" for key in foreign_keys
        ),
    }
    return validated_df.withColumn("reason", first_matching_label(violation_conditions))


def _resolve_kept_ids(
    table: Table,
    rows: DataFrame,
    declared: Constraints,
    fates: Mapping[Table, DataFrame],
) -> DataFrame:
    """Validate rows and add `kept_id`: the lowest id in the duplicate group, or null if invalid."""
    validated_df = materialize(_validate_rows(rows, declared, fates))
    dedup_key = [
        f"new_{column}" if column in declared.foreign_keys else column
        for column in declared.unique or table.columns[1:]
    ]
    # Unique keys containing a null never conflict, whereas sales use null-safe equality.
    valid_df = validated_df.filter("reason IS NULL").filter(
        all_not_null(dedup_key) if declared.unique else "true"
    )
    grouped_df = valid_df.groupBy(*dedup_key).agg(
        F.min(table.id_column).alias("first"), F.count("*").alias("n")
    )
    joined_df = lookup_join(
        validated_df,
        materialize(grouped_df.filter("n > 1")),
        dedup_key,
        null_safe=dedup_key,
    )
    kept_id_expr = f"if(reason IS NULL, coalesce(first, {table.id_column}), NULL)"
    return joined_df.withColumn("kept_id", F.expr(kept_id_expr))


def repair(warehouse: Warehouse, rules: Rules, target: Namespace) -> None:
    """Publish the valid rows of `warehouse` to `target`, along with QUARANTINE and MERGED_IDS.

    Rows that violate a row-level rule or reference a missing or quarantined row are quarantined
    unchanged. The rest are deduplicated by unique key (for sales, by all non-id columns): the lowest
    id is kept and foreign keys are remapped to it. Row ids and text values are never modified.

    The new tables are audited before publishing. If they violate a rule, for example because
    distinct rows share an id, ValueError is raised and nothing is published.
    """
    spark, resolved_dfs = target.spark, {}
    with scratch_scope(spark), target.replacing() as write:
        for tables in _DEPENDENCY_LEVELS:
            jobs = (
                partial(_resolve_kept_ids, t, warehouse[t], rules[t], resolved_dfs)
                for t in tables
            )
            resolved_dfs.update(zip(tables, run_concurrently(spark, *jobs)))

        outputs, merged_id_dfs = {}, []
        for table, df in resolved_dfs.items():
            remapped_keys = {
                key: F.col(f"new_{key}") for key in rules[table].foreign_keys
            }
            outputs[table] = df.filter(f"kept_id = {table.id_column}").withColumns(
                remapped_keys
            )
            outputs[QUARANTINE[table]] = df.filter("reason IS NOT NULL")
            merged_id_dfs.append(
                _select_with_row_identity(table, df, "kept_id").filter(
                    "row_id <> kept_id"
                )
            )
        outputs[MERGED_IDS] = union_by_name(merged_id_dfs)
        written_dfs = run_concurrently(
            spark, *(partial(write, *output) for output in outputs.items())
        )

        summary_df = integrity.summary(
            Warehouse.of(dict(zip(outputs, written_dfs))), rules
        )
        if (
            failed_rules := summary_df.filter("NOT passed")
            .select("table_name", "rule_name")
            .collect()
        ):
            raise ValueError(
                f"The repaired tables would break {sorted(map(tuple, failed_rules))}"
            )


def _select_with_row_identity(
    table: Table, rows: DataFrame, *columns: str
) -> DataFrame:
    identity_exprs = (
        f"'{table.full_name}' AS table_name",
        f"{table.id_column} AS row_id",
    )
    return rows.selectExpr(*identity_exprs, *columns)


def read_repair_outcomes(target: Namespace) -> DataFrame:
    """Return each row's outcome from the last `repair` into `target`: kept, merged or quarantined."""
    outcome_dfs = [target.read(MERGED_IDS).withColumn("outcome", F.lit("merged"))]
    for table in WAREHOUSE_TABLES:
        kept_exprs = "'kept' AS outcome", f"{table.id_column} AS kept_id"
        outcome_dfs.append(
            _select_with_row_identity(table, target.read(table), *kept_exprs)
        )
        outcome_dfs.append(
            _select_with_row_identity(
                table, target.read(QUARANTINE[table]), "'quarantined' AS outcome"
            )
        )
    return union_by_name(outcome_dfs).select(
        "table_name", "row_id", "outcome", "kept_id"
    )
