"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from forecourt.queries import all_queries
from tests.support import explain_plan, capture_plans, settings

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "refresh_and_report",
        "audit_summary",
        "feed_row_outcomes",
        "customer_name_history",
        "price_outliers",
        "suggest_catalog_matches",
        "recommend_models",
    ],
)
def test_no_python_udfs_cross_joins_or_single_partition_sorts(
    spark, dealer_dir, as_if_large, name
):
    for plan in capture_plans(lambda: QUERIES[name](spark, dealer_dir)):
        assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
        # Only single-row partial aggregates may be shuffled to a single partition.
        exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
        assert all("Aggregate(keys=[]" in node for node in exchange_inputs)


@pytest.mark.parametrize(
    "name", ["resolve_sale_keys", "cars_by_customer", "audit_summary"]
)
def test_large_dimension_is_not_broadcast(spark, dealer_dir, as_if_large, name):
    assert "Broadcast" not in explain_plan(QUERIES[name](spark, dealer_dir))


def test_small_dimensions_are_broadcast(spark, dealer_dir):
    plan = explain_plan(QUERIES["resolve_sale_keys"](spark, dealer_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("avg_price_by_month", "GreaterThanOrEqual(sale_date,2022-01-01)"),
        (
            "avg_price_by_month",
            "ReadSchema: struct<price:decimal(10,2),sale_date:date>",
        ),
        ("customers_by_phone_prefix", "StringStartsWith(phone,+1)"),
        ("load_colors", "ReadSchema: struct<auto:string>"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, dealer_dir, name, expected
):
    assert expected in capture_plans(lambda: QUERIES[name](spark, dealer_dir))[0]


def test_filter_on_parsed_fields_does_not_repeat_parsing(spark, dealer_dir):
    plan = explain_plan(QUERIES["feed_avg_price_by_brand_year"](spark, dealer_dir))
    assert plan.count("RLIKE(date#") == 1
    assert "person_name" not in plan


def test_load_sales_scans_feed_once_and_excludes_car_names_from_sort(
    spark, dealer_dir, as_if_large
):
    plans = capture_plans(lambda: QUERIES["load_sales"](spark, dealer_dir))
    assert (
        sum(len(re.findall(r"FileScan parquet \[auto#", plan)) for plan in plans) == 1
    )
    [id_assignment_plan] = (
        plan for plan in plans if "rangepartitioning(sale_date" in plan
    )
    assert "_name" not in id_assignment_plan.split("Exchange hashpartitioning")[0]


def test_audit_summary_aggregates_sales_before_shuffle(spark, dealer_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(QUERIES["audit_summary"](spark, dealer_dir))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[(?:sale_id|model_id#\w+,customer_id)#", plan
            )
        )
        == 2
    )
    exchange_inputs = re.findall(
        r"Exchange hashpartitioning\(customer_id.*\n(.*)", plan
    )
    assert exchange_inputs and all("Aggregate" in node for node in exchange_inputs)


def test_rollup_aggregates_before_expand(spark, dealer_dir):
    expand_subtree = explain_plan(QUERIES["sales_rollup"](spark, dealer_dir)).split(
        "Expand"
    )[1]
    assert re.search(r"HashAggregate\(keys=\[model_id#\w+, customer_id", expand_subtree)
