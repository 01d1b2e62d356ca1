"""Pre-load audits of a flat feed: what a load would reject, drop or deduplicate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import all_not_null, first_matching_label
from forecourt.operators.constraints import find_violations
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import lookup_join
from forecourt.operators.profiling import functional_dependencies, profile_text_columns
from forecourt.plans.feed import (
    MALFORMED_FLAGS,
    MISSING_FIELD_CONDITIONS,
    PURCHASE_KEY,
    parse_feed,
)
from forecourt.plans.screening import DEPENDENT_FIELDS
from forecourt.schemas import MONEY_TOTAL, STAGING, TEXT
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name

TEXT_COLUMNS = [name for name, data_type in STAGING.types.items() if data_type == TEXT]


def profile_missing_values(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile missing-value representations and cardinality for each text column of each feed."""
    return union_by_name(
        profile_text_columns(feed_df, TEXT_COLUMNS).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, feed_df in feeds.items()
    )


def cast_failures(arrivals_df: DataFrame) -> DataFrame:
    """Return each message's malformed values and whether they would fail a strict load.

    A load casts consumption for any row with a model, and the other values only for complete
    rows. Price is not a text column, so its raw_text is null.
    """
    raw_values = F.struct("gasoline_consumption", "date", "discount").alias("raw")
    malformed_df = filter_without_pushdown(
        parse_feed(arrivals_df, "arrival_id", "id", raw_values), "malformed"
    )
    raw_text_cases = " ".join(
        f"WHEN '{c}' THEN raw.{c}" for c in MALFORMED_FLAGS if c in TEXT_COLUMNS
    )
    return (
        find_violations(malformed_df, MALFORMED_FLAGS, "column_name")
        .selectExpr(
            "arrival_id",
            "column_name",
            "id",
            f"CASE column_name {raw_text_cases} END AS raw_text",
            "if(column_name = 'gasoline_consumption', model_name IS NOT NULL, complete) AS fatal",
        )
        .distinct()
    )


def find_attribute_conflicts(parsed_df: DataFrame) -> DataFrame:
    """Count rows for each conflicting origin per brand, consumption per model and name per phone.

    Each conflicting value would become a separate dimension row and violate a unique key.
    """
    key_columns = list(
        dict.fromkeys(column for key, _ in DEPENDENT_FIELDS.values() for column in key)
    )
    columns = [
        *key_columns,
        *(
            column
            for _, dependents in DEPENDENT_FIELDS.values()
            for column in dependents
        ),
    ]
    # Emit one struct per conflict kind for each row, so a single scan covers all kinds.
    struct_exprs = []
    for kind, (key, dependents) in DEPENDENT_FIELDS.items():
        condition = all_not_null(key)
        if "gasoline_consumption" in dependents:
            condition += " AND NOT bad_consumption"
        fields = ", ".join(
            c if c in (*key, *dependents) else f"NULL AS {c}" for c in columns
        )
        struct_exprs.append(f"(if({condition}, '{kind}', NULL) AS kind, {fields})")
    exploded_df = parsed_df.selectExpr(
        f"inline(array({', '.join(struct_exprs)}))"
    ).filter("kind IS NOT NULL")
    variants_df = materialize(
        exploded_df.groupBy("kind", *columns).agg(F.count("*").alias("row_count"))
    )
    conflict_keys_df = (
        variants_df.groupBy("kind", *key_columns).count().filter("count > 1")
    )
    return lookup_join(
        variants_df,
        conflict_keys_df,
        ["kind", *key_columns],
        "left_semi",
        null_safe=key_columns,
    )


def classify_row_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Label each id as loaded, as a duplicate, or with the reason it would be dropped.

    `kept_id` is the lowest id among the rows for the same purchase.
    """
    duplicate_keys_df = (
        filter_without_pushdown(parsed_df, "is_purchase")
        .groupBy(*PURCHASE_KEY)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    outcome_conditions = {
        **MISSING_FIELD_CONDITIONS,
        "malformed": "malformed",
        "duplicate": "first_id < id",
    }
    return lookup_join(
        parsed_df, materialize(duplicate_keys_df), PURCHASE_KEY, null_safe=PURCHASE_KEY
    ).select(
        "id",
        F.coalesce(first_matching_label(outcome_conditions), F.lit("loaded")).alias(
            "outcome"
        ),
        F.expr("if(is_purchase, coalesce(first_id, id), NULL) AS kept_id"),
    )


def reconcile_feed(parsed_df: DataFrame) -> DataFrame:
    """Reconcile raw and loaded row counts and amounts by month.

    raw_rows = incomplete_rows + malformed_rows + duplicate_rows + loaded_sales. Rows without a
    valid date are grouped under a null month.
    """
    # Null out the key fields of non-purchase rows, so they form one group per day and reason.
    purchase_key_exprs = (
        F.expr(f"if(is_purchase, {c}, NULL) AS {c}")
        for c in PURCHASE_KEY
        if c != "sale_date"
    )
    grouped_df = parsed_df.groupBy(
        "sale_date", "complete", "is_purchase", *purchase_key_exprs
    ).agg(
        F.count("*").alias("copies"),
        F.expr("sum(if(is_purchase, NULL, price)) AS lost"),
    )
    money_type = MONEY_TOTAL.simpleString()
    return grouped_df.groupBy(F.trunc("sale_date", "month").alias("sale_month")).agg(
        F.expr("sum(copies) AS raw_rows"),
        F.expr("sum(if(complete, 0, copies)) AS incomplete_rows"),
        F.expr("sum(if(complete AND NOT is_purchase, copies, 0)) AS malformed_rows"),
        F.expr("sum(if(is_purchase, copies - 1, 0)) AS duplicate_rows"),
        F.expr("count_if(is_purchase) AS loaded_sales"),
        F.expr(
            f"CAST(sum(coalesce(price * copies, lost, 0)) AS {money_type}) AS raw_amount"
        ),
        F.expr(f"CAST(coalesce(sum(price), 0) AS {money_type}) AS loaded_amount"),
    )


def find_functional_dependencies(parsed_df: DataFrame) -> DataFrame:
    """Find functional dependencies between the feed's attributes.

    The dimensional model fits the data if brand determines origin, car determines consumption
    and phone determines name.
    """
    # Brands and first names contain no spaces, so space-separated composite values cannot collide.
    attributes_df = parsed_df.selectExpr(
        "brand_name AS brand",
        "brand_name || ' ' || model_name AS car",
        "color_name AS color",
        "gasoline_consumption AS consumption",
        "origin_country AS origin",
        "phone",
        "first_name || ' ' || last_name AS name",
    )
    column_groups = [
        ["brand", "car", "color", "consumption", "origin"],
        ["phone", "name"],
    ]
    return functional_dependencies(attributes_df, column_groups)
