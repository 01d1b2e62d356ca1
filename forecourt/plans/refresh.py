"""Full refresh: rebuild the five warehouse tables from a flat feed and overwrite the stored ones."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.conditions import any_of
from forecourt.operators.constraints import ANY_RULE, count_violations
from forecourt.plans.feed import parse_feed
from forecourt.plans.normalize import DraftWarehouse, catalog_entries, customer_rows
from forecourt.plans.screening import rejected_rows, screen_feed
from forecourt.rules import Rules, warehouse_rules
from forecourt.schemas import (
    DIMENSIONS,
    MODELS,
    SALES,
    STAGING,
    TEXT,
    WAREHOUSE_TABLES,
    Table,
)
from forecourt.session import run_concurrently
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import create_local_dataframe, union_by_name
from forecourt.warehouse import Warehouse

log = logging.getLogger(__name__)

# Rule name reported when a feed value that the load needs cannot be cast to its target type.
CAST_RULE = "cast"
_CAST_FAILURE_CONDITIONS = {
    MODELS: "model_name IS NOT NULL AND bad_consumption",
    SALES: "complete AND bad_measure",
}

REJECTED_ROWS = Table("rejected_rows", {**STAGING.types, "reason": TEXT})


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a full refresh.

    `violations` holds row counts by (table, rule), for violated rules only. `bad_rows` holds the
    number of rows per table that violate at least one rule. `tables` holds the published tables
    or, if validation failed, the rows they would have contained, without surrogate keys.
    """

    violations: Mapping[tuple[str, str], int]
    bad_rows: Mapping[str, int]
    tables: Warehouse

    @property
    def published(self) -> bool:
        return not self.violations

    def broken_rules(self, spark: SparkSession) -> DataFrame:
        """Return the violation count for each table and rule that failed validation."""
        rows = [(*key, count) for key, count in sorted(self.violations.items())]
        return create_local_dataframe(
            spark, rows, "table_name string, rule_name string, violations bigint"
        )

    def summary(self) -> DataFrame:
        """Return each table's row count, error counts and publish status."""
        return union_by_name(
            self.tables[table].selectExpr(
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
                f"{self.bad_rows.get(table.name, 0)}L AS bad_rows",
                f"{self.violations.get((table.name, CAST_RULE), 0)}L AS cast_failures",
                f"{self.published} AS published",
            )
            for table in WAREHOUSE_TABLES
        )


def _label_violation_counts(table: Table, counts: DataFrame) -> DataFrame:
    return counts.selectExpr(f"'{table.name}' AS table_name", "rule_name", "violations")


def _flag_suspect_rows(parsed: DataFrame, rules: Rules) -> DataFrame:
    """Add a `suspect` flag for rows that would violate a sales rule or have a cast failure.

    Once the flag is materialized, predicate pushdown skips Parquet row groups with no suspect
    rows. For a valid feed, that is all of them.
    """
    invalid_sale_condition = (
        f"is_purchase AND {any_of(rules[SALES].broken_row_rules().values())}"
    )
    return parsed.withColumn(
        "suspect",
        F.expr(any_of([invalid_sale_condition, *_CAST_FAILURE_CONDITIONS.values()])),
    )


def _validate_draft(draft: DraftWarehouse, rules: Rules) -> list[Row]:
    """Collect (table_name, rule_name, violations) for each violated rule and ANY_RULE in one job."""
    violation_dfs = []
    for table in DIMENSIONS:
        dimension_df = draft.rows(table)
        if table is MODELS:
            # Surrogate keys are not assigned yet, so use the brand name in place of brand_id.
            dimension_df = dimension_df.withColumnRenamed("brand_name", "brand_id")
        counts = count_violations(
            dimension_df, rules[table].broken_row_rules(), rules[table].unique
        )
        violation_dfs.append(_label_violation_counts(table, counts))

    # Sales have no unique constraint, so only invalid rows need to be shuffled for counting.
    suspect_draft = replace(draft, parsed=draft.parsed.filter("suspect"))
    violation_conditions = rules[SALES].broken_row_rules()
    invalid_sales = suspect_draft.rows(SALES).filter(
        any_of(violation_conditions.values())
    )
    violation_dfs.append(
        _label_violation_counts(
            SALES, count_violations(invalid_sales, violation_conditions)
        )
    )

    cast_failure_counts = draft.of_loaded_brands(suspect_draft.parsed).selectExpr(
        f"'{CAST_RULE}' AS rule_name",
        *(
            f"count_if({condition}) AS {table.name}"
            for table, condition in _CAST_FAILURE_CONDITIONS.items()
        ),
    )
    violation_dfs.append(
        cast_failure_counts.unpivot("rule_name", None, "table_name", "violations")
    )
    return union_by_name(violation_dfs).filter("violations > 0").collect()


def refresh(
    feed: DataFrame,
    target: Namespace,
    today: date | None = None,
    require_origin: bool = False,
) -> RefreshResult:
    """Rebuild the warehouse in `target` from `feed` if the new tables pass validation.

    All five tables are validated before any is written, and the result lists every violated rule.
    Primary and foreign keys are generated by the load, so they need no validation. The five tables
    are then replaced together, with surrogate keys restarting at 1. A validation failure, error or
    interruption leaves the published tables unchanged.

    With `require_origin`, only brands with an origin are loaded, and a blank origin fails
    validation. All scratch storage is released before returning, so the tables returned after a
    validation failure are recomputed from `feed`.
    """
    rules = warehouse_rules(today, require_origin)
    target.create(*WAREHOUSE_TABLES)
    with scratch_scope(target.spark):
        # Parsing once also guarantees that the load and the validation see the same rows.
        draft = DraftWarehouse.of(
            materialize(_flag_suspect_rows(parse_feed(feed), rules)), require_origin
        )
        violation_counts = _validate_draft(draft, rules)
        violations = {
            (table, rule): count
            for table, rule, count in violation_counts
            if rule != ANY_RULE
        }
        bad_rows = {
            table: count for table, rule, count in violation_counts if rule == ANY_RULE
        }
        if not violations:
            with target.replacing() as write:
                return RefreshResult(
                    violations, bad_rows, Warehouse.of(draft.store(write))
                )

    log.warning("The refresh of %s is refused: %s", target.name, violations)
    parsed = parse_feed(feed)
    rejected_draft = DraftWarehouse(
        parsed, parsed, customer_rows(parsed), require_origin
    )
    return RefreshResult(violations, bad_rows, Warehouse(rejected_draft.rows))


def refresh_with_quarantine(
    feed: DataFrame, target: Namespace, today: date | None = None
) -> Warehouse:
    """Rebuild the warehouse from the valid rows of `feed` instead of rejecting the whole feed.

    Invalid rows are quarantined in REJECTED_ROWS with their raw values and a rejection reason. The
    five tables and the quarantine table are replaced together, and account for the whole feed.
    """
    with scratch_scope(target.spark), target.replacing() as write:
        screened = screen_feed(feed, warehouse_rules(today))
        entries = catalog_entries(screened.cars)
        draft = DraftWarehouse(
            screened.sound, entries, screened.customers, require_origin=False
        )
        stored_tables, _ = run_concurrently(
            target.spark,
            lambda: draft.store(write),
            lambda: write(REJECTED_ROWS, rejected_rows(screened.set_aside)),
        )
    return Warehouse.of(stored_tables)
