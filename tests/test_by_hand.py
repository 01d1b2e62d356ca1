"""Test audits and reports against hand-calculated results on small synthetic tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from forecourt.audits import repair
from forecourt.queries import all_queries
from forecourt.reports import closes
from forecourt.rules import warehouse_rules
from forecourt.schemas import (
    ARRIVALS,
    BRANDS,
    COLORS,
    CUSTOMERS,
    MODELS,
    SALES,
    STAGING,
)
from forecourt.warehouse import Warehouse
from tests.samples import TODAY, make_feed_row, message, make_sale, write_folder
from tests.support import (
    assert_constraints_hold,
    assert_same_rows,
    collect_tuples,
    make_warehouse,
)

QUERIES = all_queries()

INVALID_TABLES = {
    BRANDS: [
        (1, "Aster", "Japan"),
        (2, "Aster", " "),
        (3, None, None),
        (4, " ", "USA"),
        (5, "B" * 31 + "  ", "USA"),
    ],
    MODELS: [
        (1, "City", 1, 6.5),
        (2, "City", 1, 0.0),
        (3, None, None, None),
        (4, "", 9, math.nan),
    ],
    COLORS: [(1, "red"), (2, " red"), (3, None), (4, "red")],
    CUSTOMERS: [(1, "Ann", "Lee", "1"), (2, None, None, "1"), (3, " ", None, None)]
    + [(4, None, "x" * 51, None)],
    SALES: [
        *[make_sale(1)] * 2,
        make_sale(2, model=7, customer=8, price="0"),
        make_sale(3, customer=8, color=None, discount=101.0),
        make_sale(4, model=4, customer=None, color=9, day=date(2026, 1, 1)),
        make_sale(5, customer=3, price=None, discount=100.0, day=TODAY),
    ],
    STAGING: [
        make_feed_row(id=1, price=100.0, date="2022-01-05", discount="10"),
        make_feed_row(
            id=2, price=100.0, date=" 2022-1-5", discount="10.0", person_name="Zoe Oak"
        ),
        (3, "Volta Mini, red", "null", 300.0, "2022-02-01", "Zoe Elm", "+1", "", None),
        make_feed_row(
            id=4,
            auto="Aster Van",
            gasoline_consumption="9",
            price=50.0,
            date="2022-01-20",
        ),
        make_feed_row(
            id=5, auto=None, gasoline_consumption=None, price=None, date=None
        ),
        make_feed_row(id=6, price=70.0, date="soon"),
        make_feed_row(id=7, price=30.0, date="2022-02-02", phone=" "),
        make_feed_row(id=8, auto="Aster", price=1.0, date="2022-02-03"),
    ],
    ARRIVALS: [
        *[message(1, 1, id=1, phone="+2", discount="5%")] * 2,
        message(
            2,
            2,
            id=None,
            auto="Aster",
            gasoline_consumption="6,5",
            price=1e9,
            brand_origin="Peru",
        ),
        message(3, 3, id=3, phone="+2", gasoline_consumption="7"),
    ],
}
EXPECTED_FINDINGS = {
    "audit_primary_keys": "car_sales|1|2; feed|1|3; feed|3|2; feed|-|1",
    "audit_unique_keys": """car_brands|1|Aster|1|2; car_brands|2|Aster|1|2; car_models|1|City|1|2;
        car_models|2|City|1|2; car_colors|1|red|1|2; car_colors|4|red|1|2; car_customers|1|1|1|2;
        car_customers|2|1|1|2""",
    "audit_not_null": """car_brands|brand_name|3; car_models|model_name|3; car_models|brand_id|3;
        car_colors|color_name|3""",
    "audit_foreign_keys": """car_models|brand_id|9|1; car_sales|model_id|7|1;
        car_sales|customer_id|8|2; car_sales|color_id|9|1""",
    "audit_max_length": "car_brands|brand_name|5|31|30; car_customers|last_name|4|51|50",
    "audit_catalog_values": """car_brands|2|chk_origin_country_not_empty;
        car_brands|4|chk_brand_name_not_empty; car_models|2|chk_gasoline_positive;
        car_models|4|chk_model_name_not_empty; car_colors|2|chk_color_name_trim""",
    "audit_customer_names": "2|chk_name_present|-|-; 3|chk_names_not_empty| |-",
    "audit_sale_values": """2|chk_price_positive|0.00|0.0|2022-01-01;
        3|chk_discount_range|100.00|101.0|2022-01-01;
        4|chk_sale_date_not_future|100.00|0.0|2026-01-01""",
    "unused_dimension_rows": """car_brands|2; car_brands|3; car_brands|4; car_brands|5;
        car_models|2; car_models|3; car_colors|2; car_colors|3; car_colors|4; car_customers|2;
        car_customers|4""",
    "feed_row_outcomes": """1|loaded|1; 2|duplicate|1; 3|loaded|3; 4|no_color|-; 5|no_brand|-;
        6|malformed|-; 7|no_phone|-; 8|no_model|-""",
    "feed_reconciliation": """2022-01-01|3|1|0|1|1|250.00|100.00;
        2022-02-01|3|2|0|0|1|331.00|300.00; -|2|1|1|0|0|70.00|0.00""",
    "feed_avg_price_by_brand_year": "Aster|2022|100.00; Volta|2022|300.00",
    "feed_cast_failures": """1|discount|1|5%|True; 2|gasoline_consumption|-|6,5|False;
        2|price|-|-|False""",
    "feed_attribute_conflicts": """brand|Aster|-|-|Japan|-|-|-|8; brand|Aster|-|-|Peru|-|-|-|1;
        model|Aster|City|-|-|6.5|-|-|5; model|Aster|City|-|-|7.0|-|-|1;
        customer|-|-|+33-0199|-|-|Zoe|Elm|6; customer|-|-|+33-0199|-|-|Zoe|Oak|1""",
    "feed_missing_value_profile": """feed_staging|auto|8|1|0|0|0|4|15;
        feed_staging|gasoline_consumption|8|1|0|1|0|3|4; feed_staging|date|8|1|0|0|1|7|10;
        feed_staging|person_name|8|0|0|0|0|2|7; feed_staging|phone|8|0|1|0|0|3|8;
        feed_staging|discount|8|0|1|0|0|4|4; feed_staging|brand_origin|8|1|0|0|0|1|5;
        feed_arrivals|auto|4|0|0|0|0|2|15; feed_arrivals|gasoline_consumption|4|0|0|0|0|3|3;
        feed_arrivals|date|4|0|0|0|0|1|10; feed_arrivals|person_name|4|0|0|0|0|1|7;
        feed_arrivals|phone|4|0|0|0|0|2|8; feed_arrivals|discount|4|0|0|0|0|2|2;
        feed_arrivals|brand_origin|4|0|0|0|0|2|5""",
    "revision_price_gap": "Aster|2022|1|True|100.00|90.00|10.00; Volta|2022|1|False|300.00|-|-",
    "link_customer_phones": "+1|+1|3; +2|+1|3; +33-0199|+1|3",
}

SALES_TABLES = {
    BRANDS: [(1, "Aster", "Japan"), (2, "Volta", None)],
    MODELS: [(1, "City", 1, 6.0), (2, "Van", 1, 9.0), (3, "Mini", 2, None)],
    COLORS: [(1, "red"), (2, "blue")],
    CUSTOMERS: [(1, "Ann", "Lee", "1"), (2, "Bob", "Ray", "2"), (3, "Cy", "Fox", "3")],
    SALES: [
        make_sale(1, 1, 1, 1, "100", 0.0, date(2021, 1, 10)),
        make_sale(2, 1, 1, 2, "110", 0.0, date(2022, 1, 10)),
        make_sale(3, 3, 1, 1, "200", 20.0, date(2022, 1, 20)),
        make_sale(4, 2, 2, 1, "150", 25.0, date(2022, 2, 1)),
        make_sale(5, 3, 2, 2, "220", 0.0, date(2022, 2, 11)),
        make_sale(6, 1, 1, 1, "121", 0.0, date(2022, 2, 15)),
        make_sale(7, 9, 2, 1, None, 0.0, None),
        *(
            make_sale(n, 8, None, price=price)
            for n, price in enumerate(
                ["33.33", "33.34", "100", "101", "300", "300.01"], 10
            )
        ),
    ],
}
EXPECTED_REPORTS = {
    "sales_rollup": """0|-|-|-|6|2|901.00|150.17; 1|Japan|-|-|4|2|481.00|120.25;
        1|-|-|-|2|2|420.00|210.00; 2|Japan|Aster|-|4|2|481.00|120.25; 2|-|Volta|-|2|2|420.00|210.00;
        3|Japan|Aster|City|3|1|331.00|110.33; 3|Japan|Aster|Van|1|1|150.00|150.00;
        3|-|Volta|Mini|2|2|420.00|210.00""",
    "top_models_by_year": """2021|1|1|Aster|City|1|red; 2022|1|1|Aster|City|2|blue;
        2022|2|3|Volta|Mini|2|blue; 2022|3|2|Aster|Van|1|red""",
    "monthly_brand_trend": """Aster|2021-01-01|1|100.00|-|-|100.00;
        Aster|2022-01-01|1|110.00|-|100.00|110.00; Aster|2022-02-01|2|135.50|110.00|-|381.00;
        Volta|2022-01-01|1|200.00|-|-|200.00; Volta|2022-02-01|1|220.00|200.00|-|420.00""",
    "electric_share_by_year": """Japan|2021|1|0|0.00|6.0; Japan|2022|3|0|0.00|7.0;
        -|2022|2|2|100.00|-""",
    "discount_cost_by_brand_year": """Aster|2021|1|0|100.00|100.00|0.00;
        Aster|2022|3|1|381.00|431.00|50.00; Volta|2022|2|1|420.00|470.00|50.00""",
    "price_outliers": "10|8|2022|33.33|100.00; 15|8|2022|300.01|100.00",
    "customer_purchase_summary": """1|4|2|531.00|2021-01-10|2022-02-15|365;
        2|3|3|370.00|2022-02-01|2022-02-11|10; 3|0|0|0.00|-|-|-""",
    "brand_switching": "Aster|Aster|1|1|33.33; Aster|Volta|2|2|66.67; Volta|Aster|1|1|100.00",
    "car_counts_by_customer": """1|Ann Lee|Aster City|3; 1|Ann Lee|Volta Mini|1;
        2|Bob Ray|Aster Van|1; 2|Bob Ray|Volta Mini|1""",
}


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("faulty"), INVALID_TABLES)


def assert_rows_match_text(df, expected):
    """Compare `df` to text, ignoring row order: `;` separates rows, `|` values, and `-` is null."""
    rows = (
        "|".join("-" if value is None else str(value) for value in row)
        for row in collect_tuples(df)
    )
    assert sorted(rows) == sorted(row.strip() for row in expected.split(";"))


@pytest.mark.parametrize("name", EXPECTED_FINDINGS)
def test_audit_returns_expected_findings(spark, faulty_dir, name):
    assert_rows_match_text(QUERIES[name](spark, faulty_dir), EXPECTED_FINDINGS[name])


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_returns_expected_rows(spark, tmp_path, name):
    assert_rows_match_text(
        QUERIES[name](spark, write_folder(tmp_path, SALES_TABLES)),
        EXPECTED_REPORTS[name],
    )


def test_audit_summary_counts_each_invalid_row_once_per_rule(spark, faulty_dir):
    summary_df = QUERIES["audit_summary"](spark, faulty_dir)
    assert_rows_match_text(
        summary_df.filter("NOT passed").drop("passed"),
        """car_brands|not_null|5|1; car_brands|unique|5|2; car_brands|max_length|5|1;
        car_brands|chk_brand_name_not_empty|5|1; car_brands|chk_origin_country_not_empty|5|1;
        car_models|not_null|4|1; car_models|unique|4|2; car_models|foreign_key|4|1;
        car_models|chk_model_name_not_empty|4|1; car_models|chk_gasoline_positive|4|1;
        car_colors|not_null|4|1; car_colors|unique|4|2; car_colors|chk_color_name_trim|4|1;
        car_customers|unique|4|2; car_customers|max_length|4|1; car_customers|chk_name_present|4|1;
        car_customers|chk_names_not_empty|4|1; car_sales|primary_key|6|2; car_sales|foreign_key|6|3;
        car_sales|chk_price_positive|6|1; car_sales|chk_discount_range|6|1;
        car_sales|chk_sale_date_not_future|6|1""",
    )


def test_detects_functional_dependencies(spark, faulty_dir):
    distinct_counts = dict(
        brand=2, car=3, color=1, consumption=2, origin=1, phone=2, name=2
    )
    dependencies = {
        "brand": ["origin"],
        "car": ["brand", "color", "consumption", "origin"],
        "consumption": ["brand", "origin"],
        "phone": ["origin"],
    }
    pairs = [
        (a, b, b in dependencies.get(a, ()))
        for a in distinct_counts
        for b in distinct_counts
        if a != b
    ]
    expected = [
        (a, b, distinct_counts[a], 0 if holds else 1, holds) for a, b, holds in pairs
    ]
    assert_same_rows(QUERIES["feed_field_dependencies"](spark, faulty_dir), expected)


def test_price_index_ignores_model_mix_shift(spark, tmp_path):
    sale_specs = (
        [(1, "100", 1)] * 2 + [(2, "400", 1), (1, "110", 2)] + [(2, "440", 2)] * 2
    )
    sales = [
        make_sale(n, m, price=p, day=date(2022, month, 9))
        for n, (m, p, month) in enumerate(sale_specs)
    ]
    index_df = QUERIES["mix_adjusted_price_index"](
        spark, write_folder(tmp_path, {SALES: sales})
    )
    rounded_df = index_df.selectExpr(
        "sale_month", "sale_count", "round(price_index, 4)"
    )
    assert_rows_match_text(rounded_df, "2022-01-01|3|100.0; 2022-02-01|3|110.0")


def test_month_end_close_restates_only_changed_months(spark, tmp_path, target):
    def make_arrival(arrival_id, month, **overrides):
        return (arrival_id, datetime(2025, month, 9), *make_feed_row(**overrides))

    staging = [make_feed_row(id=n, price=10.0) for n in (1, 2)] + [
        make_feed_row(id=3, date="2022-10-01")
    ]
    arrivals = [
        make_arrival(5, 4, id=2, phone=None),
        make_arrival(6, 4, id=3, price=None, date="2022-11-05"),
        *[make_arrival(2, 1, id=1, price=30.0)] * 2,
        make_arrival(1, 1, id=1, price=99.0),
        make_arrival(3, 2, id=None),
    ]
    data_dir = write_folder(tmp_path, {STAGING: staging, ARRIVALS: arrivals})
    assert_rows_match_text(
        QUERIES["report_restatements"](spark, data_dir, target),
        """2025-01-01|2022-09-01|2|20.00|1|10.00; 2025-04-01|2022-09-01|1|30.00|2|20.00;
        2025-04-01|2022-10-01|0|-|1|19000.00; 2025-04-01|2022-11-01|1|-|0|-""",
    )
    assert_rows_match_text(
        target.read(closes.MONTH_END_REPORTS).filter("month(close_month) = 2"),
        "2025-02-01|2022-09-01|2|20.00|2|20.00; 2025-02-01|2022-10-01|1|19000.00|1|19000.00",
    )


def test_repair_merges_duplicates_remaps_keys_and_quarantines_invalid_rows(
    spark, tmp_path, target
):
    tables_with_duplicates = {
        MODELS: [*INVALID_TABLES[MODELS], (5, "City", 2, 7.0), (6, "Van", 2, None)],
        SALES: [
            *INVALID_TABLES[SALES],
            make_sale(6, model=5, color=4),
            make_sale(7, model=5, customer=None),
        ],
    }
    data_dir = write_folder(tmp_path, INVALID_TABLES | tables_with_duplicates)
    outcomes_df = QUERIES["repair_warehouse"](spark, data_dir, target)
    expected_merged = "car_brands|2|1; car_models|5|1; car_colors|4|1; car_sales|6|1"
    assert_rows_match_text(
        outcomes_df.filter("outcome = 'merged'").drop("outcome"), expected_merged
    )
    assert_rows_match_text(target.read(MODELS), "1|City|1|6.5; 6|Van|1|-")
    assert_same_rows(target.read(SALES), [make_sale(1), make_sale(7, customer=None)])
    reasons = ["chk_price_positive", "chk_discount_range", "chk_sale_date_not_future"]
    invalid_sales = zip(INVALID_TABLES[SALES][2:], [*reasons, "parent_quarantined"])
    assert_same_rows(
        target.read(repair.QUARANTINE[SALES]),
        [(*row, reason) for row, reason in invalid_sales],
    )
    assert_constraints_hold(Warehouse.in_namespace(target))

    repair.repair(Warehouse.in_namespace(target), warehouse_rules(TODAY), target)
    assert_rows_match_text(
        repair.read_repair_outcomes(target).groupBy("outcome").count(), "kept|7"
    )


def test_repair_does_not_publish_on_constraint_violation(spark, target):
    invalid_warehouse = make_warehouse(spark, colors=[(1, "red"), (1, "blue")])
    with pytest.raises(ValueError, match="primary_key"):
        repair.repair(invalid_warehouse, warehouse_rules(TODAY), target)
    assert not target.releases.published()
