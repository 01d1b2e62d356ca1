"""Validate feed rows against the warehouse rules and assign a rejection reason to invalid ones."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import first_matching_label
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import lookup_join, split_by_bloom_filter
from forecourt.operators.picking import most_frequent
from forecourt.operators.sizing import is_small
from forecourt.plans.feed import (
    MALFORMED_FLAGS,
    MISSING_FIELD_CONDITIONS,
    NAME_COLUMNS,
    parse_feed,
)
from forecourt.plans.normalize import CATALOG_FIELDS
from forecourt.rules import Rules
from forecourt.schemas import STAGING
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name

# Functional dependencies per dimension: (natural key, columns that the key must determine).
DEPENDENT_FIELDS = {
    "brand": (("brand_name",), ("origin_country",)),
    "model": (("brand_name", "model_name"), ("gasoline_consumption",)),
    "customer": (("phone",), NAME_COLUMNS),
}

# Each raw column's canonical form, rebuilt from its parsed fields. Null if the raw column is null.
_CANONICAL_RAW_EXPRS = {
    "auto": "concat(brand_name, ' ', model_name, ', ', color_name)",
    # Decimals do not preserve the sign of zero, so a zero price cannot be reconstructed.
    "price": "double(nullif(price, 0))",
    "date": "string(sale_date)",
    "person_name": "concat(first_name, ' ', last_name)",
    "phone": "phone",
    "brand_origin": "origin_country",
}


def validate_rows(feed: DataFrame, rules: Rules, *passthrough_cols: str) -> DataFrame:
    """Parse the feed, adding the `raw` row and `reason`, its first row-level validation failure.

    A failure is a missing field (no_color), a malformed field (bad_date), or a violated length or
    check constraint in `rules` (sales.chk_price_positive). `reason` is null for valid rows.
    """
    failure_conditions = MISSING_FIELD_CONDITIONS | {
        flag: flag for flag in MALFORMED_FLAGS.values()
    }
    for table, constraints in rules.items():
        # Skip NOT NULL checks: a complete row satisfies them all, some with keys assigned later.
        violation_conditions = replace(constraints, not_null=()).broken_row_rules()
        failure_conditions |= {
            f"{table.name}.{rule}": condition
            for rule, condition in violation_conditions.items()
        }
    parsed = parse_feed(feed, *passthrough_cols, F.struct(*feed.columns).alias("raw"))
    return parsed.withColumn("reason", first_matching_label(failure_conditions))


def raw_if_rejected() -> Column:
    """Return `raw` for rejected rows and null otherwise, to avoid storing valid rows twice."""
    return F.expr("if(reason IS NULL, NULL, raw) AS raw")


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the raw values and rejection reason of the rows that failed validation."""
    return validated.filter("reason IS NOT NULL").select("raw.*", "reason")


def _materialize_validated(validated: DataFrame) -> DataFrame:
    """Materialize validated rows, storing only raw values that parsed fields cannot reproduce."""
    stored_cols, restored_cols = [], []
    for field in validated.schema["raw"].dataType:
        stored = restored = F.col("raw")[field.name]
        if (
            field.name in _CANONICAL_RAW_EXPRS
            and field.dataType == STAGING.types[field.name]
        ):
            canonical = F.expr(_CANONICAL_RAW_EXPRS[field.name])
            stored = F.when(~stored.eqNullSafe(canonical), stored)
            restored = F.coalesce(restored, canonical)
        stored_cols.append(stored.alias(field.name))
        restored_cols.append(restored.alias(field.name))
    # If codegen fused this step with parsing, the method would be too large for the JVM to compile.
    materialized = materialize(
        filter_without_pushdown(validated, "true").withColumn(
            "raw", F.struct(*stored_cols)
        )
    )
    return materialized.withColumn("raw", F.struct(*restored_cols))


def _resolve_conflicts_by_vote(
    voters: DataFrame, kind: str, weight: str | None = None
) -> DataFrame:
    """Return the most frequent values for each key with conflicting rows (usually few keys)."""
    key_cols, value_cols = DEPENDENT_FIELDS[kind]
    resolved = most_frequent(voters, key_cols, value_cols, weight).filter(
        "candidates > 1"
    )
    return materialize(
        resolved.select(*key_cols, F.struct(*value_cols).alias("_winner"))
    )


def _flag_conflicting_rows(
    df: DataFrame, kind: str, resolved: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Set `reason`, if still null, on rows that differ from the resolved values for their key."""
    key_cols, value_cols = DEPENDENT_FIELDS[kind]
    candidates, *unmatched_dfs = (
        [df] if is_small(resolved) else split_by_bloom_filter(df, resolved, key_cols)
    )
    conflict_reason = F.when(
        F.struct(*value_cols) != F.col("_winner"), f"{kind}_outvoted"
    )
    flagged = lookup_join(candidates, resolved, key_cols, keys_like=keys_like)
    flagged = flagged.withColumn("reason", F.coalesce("reason", conflict_reason)).drop(
        "_winner"
    )
    return union_by_name([flagged, *unmatched_dfs])


def _subtract_rejected_cars(car_counts: DataFrame, rejected: DataFrame) -> DataFrame:
    """Subtract the `rejected` rows from each car's vote count and keep cars with votes left."""
    votes = union_by_name(
        [car_counts, rejected.select(*CATALOG_FIELDS, F.lit(-1).alias("votes"))]
    )
    return (
        votes.groupBy(*CATALOG_FIELDS)
        .agg(F.sum("votes").alias("votes"))
        .filter("votes > 0")
    )


@dataclass(frozen=True)
class ScreeningResult:
    """A feed's valid rows, their distinct cars and customers, and the rejected rows."""

    sound: DataFrame
    cars: DataFrame
    customers: DataFrame
    set_aside: DataFrame


def screen_feed(feed: DataFrame, rules: Rules) -> ScreeningResult:
    """Apply `validate_rows`, then also reject rows that conflict with other rows.

    Rows that fail row-level validation are rejected first. All remaining rows count in a plurality
    vote on each brand's origin, each model's consumption and each phone's customer name. A row
    that differs from any resolved value is also rejected. The rest satisfy every rule, including
    the unique constraints.

    The remaining cars and customers are derived from the vote counts to avoid rescanning the feed.
    """
    validated = _materialize_validated(validate_rows(feed, rules))
    car_counts = filter_valid_rows(validated).groupBy(*CATALOG_FIELDS)
    car_counts = materialize(car_counts.agg(F.count("*").alias("votes")))
    flagged = validated.withColumn("_votes", F.isnull("reason"))
    catalog_kinds = ("brand", "model")
    vote_tasks = (
        partial(_resolve_conflicts_by_vote, car_counts, kind, "votes")
        for kind in catalog_kinds
    )
    for kind, resolved in zip(
        catalog_kinds, run_concurrently(feed.sparkSession, *vote_tasks)
    ):
        flagged = _flag_conflicting_rows(flagged, kind, resolved, validated)

    # A row with a brand or model conflict counts in the name vote but cannot create a customer.
    name_counts = flagged.filter("_votes").groupBy("phone", *NAME_COLUMNS)
    name_counts = materialize(
        name_counts.agg(
            F.count("*").alias("votes"), F.bool_or(F.isnull("reason")).alias("buys")
        )
    )
    conflicting_phones = materialize(
        name_counts.groupBy("phone").count().filter("count > 1")
    )
    resolved = _resolve_conflicts_by_vote(
        lookup_join(name_counts, conflicting_phones, ["phone"], "left_semi"),
        "customer",
        "votes",
    )
    buyers = name_counts.filter("buys").selectExpr(
        "phone", *NAME_COLUMNS, "string(NULL) AS reason"
    )
    customers = filter_valid_rows(
        _flag_conflicting_rows(buyers, "customer", resolved, name_counts)
    ).drop("reason")
    flagged = _flag_conflicting_rows(flagged, "customer", resolved, validated)

    rejected = flagged.filter("reason IS NOT NULL")
    rejected = materialize(rejected.select("raw", "reason", "_votes", *CATALOG_FIELDS))
    valid_cars = _subtract_rejected_cars(car_counts, rejected.filter("_votes"))
    return ScreeningResult(
        filter_valid_rows(flagged).drop("_votes"),
        valid_cars,
        customers,
        rejected.drop("_votes"),
    )
