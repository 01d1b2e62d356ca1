"""Test the full refresh and standard reports on a feed small enough to verify by hand."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from forecourt.plans import normalize
from forecourt.plans.feed import apply_arrivals
from forecourt.plans.refresh import REJECTED_ROWS, refresh, refresh_with_quarantine
from forecourt.reports import standard
from forecourt.reports.pack import refresh_and_report, report_pack
from forecourt.schemas import ARRIVALS, STAGING, WAREHOUSE_TABLES
from forecourt.sources.scratch import shared_folder
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse
from tests.samples import SMALL_FEED, TODAY, make_feed_row, message
from tests.support import (
    assert_constraints_hold,
    assert_same_rows,
    to_multiset,
    measure_shuffle_bytes,
    count_rows_read,
    make_table,
    collect_tuples,
)


def run(target, rows, **options):
    return refresh(make_table(target.spark, STAGING, rows), target, TODAY, **options)


def snapshot_warehouse(target):
    warehouse = Warehouse.in_namespace(target)
    return {table.name: to_multiset(warehouse[table]) for table in WAREHOUSE_TABLES}


def format_report_rows(report):
    return [" ".join(map(str, row)) for row in report.collect()]


def test_refresh_produces_expected_tables_and_reports(target, either_size):
    result = run(target, SMALL_FEED)
    assert [row.row_count for row in result.summary().collect()] == [3, 6, 5, 7, 7]
    assert_constraints_hold(Warehouse.in_namespace(target))

    warehouse = Warehouse.in_namespace(target)
    brands = [(1, "Aster", "Japan"), (2, "Nomad", None), (3, "Volta", "USA")]
    assert_same_rows(warehouse.brands, brands)
    colors = ["black", "blue", "green", "red", "white"]
    assert_same_rows(warehouse.colors, list(enumerate(colors, 1)))
    assert collect_tuples(warehouse.customers.filter("phone = '001-03'"))[0][1:3] == (
        "Dr.",
        "Kim Park",
    )
    assert format_report_rows(standard.missing_consumption_pct(warehouse)) == ["33.33"]
    assert format_report_rows(standard.avg_price_by_brand_year(warehouse)) == [
        "Aster 2021 17500.00",
        "Aster 2022 22000.01",
        "Nomad 2022 70000.00",
        "Volta 2022 41500.00",
    ]
    assert format_report_rows(standard.avg_price_by_month(warehouse)) == [
        "1 2022 22000.01",
        "2 2022 51000.00",
    ]
    assert collect_tuples(
        standard.cars_by_customer(warehouse).select("person", "cars")
    ) == [
        ("Ann Lee", "Aster City, Aster Trail X"),
        ("Ann Lee", "Aster City"),
        ("Bob Ray", "Aster City"),
        ("Dr. Kim Park", "Volta Model 3, Volta Model 3"),
        ("Sky Moss", "Nomad GT"),
    ]
    assert format_report_rows(standard.list_price_range_by_origin(warehouse)) == [
        "Japan 30000.01 20000.00",
        "USA 45000.00 40000.00",
        "None 70000.00 70000.00",
    ]
    assert format_report_rows(standard.customers_by_phone_prefix(warehouse)) == ["3"]
    assert format_report_rows(standard.customers_by_phone_prefix(warehouse, "+4")) == [
        "2"
    ]


def test_reports_with_required_origin_and_discounted_averages(target):
    result = run(target, SMALL_FEED, require_origin=True)
    assert [row.row_count for row in result.summary().collect()] == [2, 5, 5, 7, 6]
    warehouse = Warehouse.in_namespace(target)
    assert format_report_rows(standard.missing_consumption_pct(warehouse)) == ["40.00"]
    assert format_report_rows(
        standard.avg_price_by_brand_year(warehouse, discounted=True)
    ) == [
        "Aster 2021 15325.00",
        "Aster 2022 19600.00",
        "Volta 2022 40550.00",
    ]
    by_month = standard.avg_price_by_month(warehouse, discounted=True)
    assert format_report_rows(by_month) == ["1 2022 19600.00", "2 2022 40550.00"]


@pytest.mark.parametrize(
    ("change", "table", "rule", "count"),
    [
        ({"brand_origin": "Korea"}, "brands", "unique", 2),
        ({"brand_origin": None}, "brands", "unique", 2),
        ({"auto": " Aster City, red"}, "brands", "chk_brand_name_not_empty", 1),
        ({"auto": "Aster City, " + "r" * 21}, "colors", "max_length", 1),
        ({"gasoline_consumption": "7.0"}, "models", "unique", 2),
        (
            {"auto": "Aster Z", "gasoline_consumption": "0"},
            "models",
            "chk_gasoline_positive",
            1,
        ),
        ({"gasoline_consumption": "6,5"}, "models", "cast", 1),
        ({"person_name": None}, "customers", "chk_name_present", 1),
        ({"person_name": "Zoe"}, "customers", "chk_names_not_empty", 1),
        ({"phone": "+1-0101"}, "customers", "unique", 2),
        ({"price": 0.004}, "sales", "chk_price_positive", 1),
        ({"price": 1e8}, "sales", "cast", 1),
        ({"discount": "null"}, "sales", "cast", 1),
        ({"discount": "101"}, "sales", "chk_discount_range", 1),
        ({"date": "2026-01-01"}, "sales", "chk_sale_date_not_future", 1),
        ({"date": "2022-02-30"}, "sales", "cast", 1),
    ],
)
def test_single_invalid_row_blocks_publishing(target, change, table, rule, count):
    result = run(target, [*SMALL_FEED, make_feed_row(**change)])
    assert not result.published
    assert result.violations == {(table, rule): count}
    assert target.releases.published() == []


def test_strict_refresh_accepts_edge_case_rows(target):
    changes = [
        {"auto": "Orbit One, red", "brand_origin": " "},
        {"auto": "Aster City,red"},
        {"auto": "Aster, red"},
        {"phone": "NULL"},
        {"price": None, "date": None},
        {"discount": "null", "phone": None},
        {"discount": "100"},
    ]
    rows = [
        make_feed_row(id=row_id, **change) for row_id, change in enumerate(changes, 12)
    ]
    result = run(target, SMALL_FEED + rows)
    assert result.published
    assert [row.row_count for row in result.summary().collect()] == [5, 7, 5, 9, 11]
    assert collect_tuples(standard.avg_price_by_brand_year(result.tables))[2] == (
        "Aster",
        None,
        None,
    )
    assert ("Japan", Decimal("30000.01"), 19000) in collect_tuples(
        standard.list_price_range_by_origin(result.tables)
    )


def test_require_origin_keeps_all_sales_of_brand_with_origin_and_rejects_blank_origin(
    target,
):
    null_result = run(
        target, [*SMALL_FEED, make_feed_row(brand_origin=None)], require_origin=True
    )
    assert null_result.tables.sales.count() == 7
    blank_result = run(target, [make_feed_row(brand_origin=" ")], require_origin=True)
    assert blank_result.violations == {("brands", "chk_origin_country_not_empty"): 1}


def test_today_defaults_to_current_date(spark, target):
    feed = make_table(
        spark, STAGING, [make_feed_row(), make_feed_row(id=13, date="2999-01-01")]
    )
    assert refresh(feed, target).violations == {
        ("sales", "chk_sale_date_not_future"): 1
    }


def test_refresh_is_atomic_and_idempotent(spark, target, monkeypatch):
    run(target, SMALL_FEED)
    published = snapshot_warehouse(target)

    invalid_feed = make_table(
        spark, STAGING, [make_feed_row(price=-1.0, person_name="Zoe")]
    )
    assert collect_tuples(refresh_and_report(invalid_feed, target, TODAY)) == [
        (0, *[None] * 6)
    ]
    assert snapshot_warehouse(target) == published

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(normalize, "sale_rows", raise_interrupted)
        run(target, [make_feed_row()])
    assert snapshot_warehouse(target) == published

    run(target, [(-row[0], *row[1:]) for row in reversed(SMALL_FEED)])
    assert snapshot_warehouse(target) == published

    run(target, [make_feed_row()])
    assert [
        [row[0] for row in rows] for rows in snapshot_warehouse(target).values()
    ] == [[1]] * 5


def test_quarantine_stores_raw_row_with_rejection_reason(spark, target, either_size):
    cases = {
        "no_color": {"auto": "Aster City"},
        "bad_date": {"date": " soon "},
        "customers.max_length": {"phone": "9" * 26},
        "sales.chk_price_positive": {"price": -1.0},
        "brand_outvoted": {"brand_origin": "Atlantis"},
        "model_outvoted": {"gasoline_consumption": None},
        "customer_outvoted": {"person_name": "Abe Elm"},
    }
    rejected = [
        (*make_feed_row(id=n, **change), reason)
        for n, (reason, change) in enumerate(cases.items())
    ]
    feed = make_table(
        spark, STAGING, [make_feed_row(), *(row[:-1] for row in rejected)]
    )
    warehouse = refresh_with_quarantine(feed, target, TODAY)
    assert_same_rows(target.read(REJECTED_ROWS), rejected)
    assert [warehouse[table].count() for table in WAREHOUSE_TABLES] == [1] * 5


def test_conflicting_rows_keep_raw_values_and_count_toward_most_frequent_name(
    spark, target
):
    overrides = {"brand_origin": "Atlantis", "person_name": " Abe  Elm", "phone": "77 "}
    rejected = [
        (
            *make_feed_row(id=1, price=100.004, date="2020-1-2", **overrides),
            "brand_outvoted",
        ),
        (*make_feed_row(id=2, price=None, date=None, **overrides), "brand_outvoted"),
        (*make_feed_row(id=3, phone="77"), "customer_outvoted"),
    ]
    rows = [*(make_feed_row(id=n) for n in (4, 5, 6)), *(row[:-1] for row in rejected)]
    warehouse = refresh_with_quarantine(make_table(spark, STAGING, rows), target, TODAY)
    assert_same_rows(target.read(REJECTED_ROWS), rejected)
    assert [warehouse[table].count() for table in WAREHOUSE_TABLES] == [1] * 5


def test_car_is_loaded_only_if_it_has_an_accepted_row(spark, target, either_size):
    electric = {
        "auto": "Volta Mini, white",
        "gasoline_consumption": None,
        "brand_origin": None,
    }
    name_conflict = {"person_name": "Abe Elm"}
    accepted = [*[make_feed_row(id=1)] * 4, make_feed_row(id=None, **electric)]
    rejected = [
        *[
            (
                *make_feed_row(id=2, auto="Nomad GT, green", **name_conflict),
                "customer_outvoted",
            )
        ]
        * 2,
        (*make_feed_row(id=3, **electric, **name_conflict), "customer_outvoted"),
        (*make_feed_row(id=4, **electric, price=-1.0), "sales.chk_price_positive"),
        (*[None] * 9, "no_brand"),
    ]
    feed = make_table(spark, STAGING, [*accepted, *(row[:-1] for row in rejected)])
    warehouse = refresh_with_quarantine(feed, target, TODAY)
    assert_same_rows(target.read(REJECTED_ROWS), rejected)
    assert_same_rows(warehouse.brands, [(1, "Aster", "Japan"), (2, "Volta", None)])
    assert_same_rows(warehouse.models, [(1, "City", 1, 6.5), (2, "Mini", 2, None)])
    assert_same_rows(warehouse.colors, [(1, "red"), (2, "white")])
    assert warehouse.sales.count() == 2


def test_quarantine_scans_feed_once_for_all_car_dimensions(spark, target):
    row_count = 2000
    feed = make_table(spark, STAGING, [make_feed_row(id=n) for n in range(row_count)])
    rows_read = count_rows_read(
        spark, lambda: refresh_with_quarantine(feed, target, TODAY)
    )
    # Expect one scan each for cars, names, rejected rows and sales.
    assert row_count < rows_read < 4.5 * row_count


def test_apply_arrivals_shuffles_only_rows_with_duplicate_ids(spark, as_if_large):
    def make_row(row_id, letter):
        return make_feed_row(id=row_id, auto=letter * 1000)

    messages = [message(n, 1, id=n, auto="b" * 1000) for n in range(990, 2000)]
    messages += [message(-n, 2, id=n, auto="c" * 1000) for n in range(995, 1005)]
    staging = make_table(spark, STAGING, [make_row(n, "a") for n in range(1000)])
    arrivals = make_table(spark, ARRIVALS, messages)
    letters = "a" * 990 + "b" * 5 + "c" * 10 + "b" * 995
    assert_same_rows(
        apply_arrivals(staging, arrivals),
        [make_row(*pair) for pair in enumerate(letters)],
    )
    assert (
        measure_shuffle_bytes(spark, lambda: apply_arrivals(staging, arrivals))
        < 2000 * 1000 / 10
    )


def test_non_quarantined_rows_pass_strict_refresh(spark, target, odd_dir):
    feed = apply_arrivals(
        read_table(spark, odd_dir, STAGING), read_table(spark, odd_dir, ARRIVALS)
    )
    refresh_with_quarantine(make_table(spark, STAGING, SMALL_FEED), target, TODAY)
    refresh_with_quarantine(feed, target, TODAY)
    assert_constraints_hold(Warehouse.in_namespace(target))
    snapshot = snapshot_warehouse(target)
    rejected = target.read(REJECTED_ROWS).drop("reason")

    accepted = feed.join(rejected, "id", "left_anti")
    assert to_multiset(accepted) + to_multiset(rejected) == to_multiset(feed)
    assert refresh(accepted, target, TODAY).published
    assert snapshot_warehouse(target) == snapshot


def test_validation_and_price_reports_add_no_extra_scans(spark, target):
    row_count = 2000
    feed = make_table(
        spark, STAGING, [make_feed_row(price=n + 1.0) for n in range(row_count)]
    )
    # The parsed feed is scanned once each for cars, customers and sales.
    assert (
        row_count
        < count_rows_read(spark, lambda: refresh(feed, target, TODAY))
        < 3.5 * row_count
    )
    # Sales are scanned once per aggregation: by model, by month and by customer.
    warehouse = Warehouse.in_namespace(target)
    assert (
        row_count
        < count_rows_read(spark, lambda: report_pack(warehouse).collect())
        < 3.5 * row_count
    )


def test_invalid_sales_are_deduplicated_but_cast_failures_count_per_row(target):
    invalid_rows = [
        make_feed_row(price=-1.0, date=None),
        make_feed_row(gasoline_consumption="?", date="soon"),
    ]
    tolerated_rows = [
        (None,) * 9,
        make_feed_row(price=None),
        make_feed_row(price=-2.0, phone=None),
    ]
    assert run(target, (invalid_rows + tolerated_rows) * 2).violations == {
        ("sales", "chk_price_positive"): 1,
        ("sales", "cast"): 2,
        ("models", "cast"): 2,
    }


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_reports_with_shared_aggregates_match_standalone_reports(
    spark, request, folder
):
    warehouse = Warehouse.in_folder(spark, request.getfixturevalue(folder))
    reports = standard.all_reports(warehouse, discounted=True)
    avg_prices = standard.avg_price_by_brand_year(warehouse, discounted=True)
    assert collect_tuples(reports["avg_price_by_brand_year"]) == collect_tuples(
        avg_prices
    )
    price_ranges = standard.list_price_range_by_origin(warehouse)
    assert collect_tuples(reports["list_price_range_by_origin"]) == collect_tuples(
        price_ranges
    )


def test_long_car_list_is_split_into_bounded_chunks_without_loss(spark, target):
    cars = ["Aster City, red"] * 7 + ["Aster Van, red"] * 2 + ["Volta Mini, red"] * 14
    fleet_rows = [
        make_feed_row(id=n, auto=auto, price=n + 1.0) for n, auto in enumerate(cars)
    ]
    pack = refresh_and_report(
        make_table(spark, STAGING, fleet_rows), target, TODAY, cars_per_row=5
    )
    chunks = pack.filter("report = 4").orderBy("part").collect()
    assert [(row.part, row.amount) for row in chunks] == [
        (1, 5),
        (2, 5),
        (3, 5),
        (4, 5),
        (5, 3),
    ]
    [expected] = standard.cars_by_customer(Warehouse.in_namespace(target)).collect()
    assert ", ".join(row.cars for row in chunks) == expected.cars


def test_refresh_cleans_up_scratch_files(spark, target):
    scratch_dir = Path(shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    for feed in (SMALL_FEED, SMALL_FEED, [make_feed_row(price=-1.0)]):
        assert run(target, feed).summary().count() == 5
    assert set(scratch_dir.iterdir()) == paths_before
