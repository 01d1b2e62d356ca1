"""Tests for the output and idempotency of the incremental jobs."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from forecourt.incremental import (
    catalog,
    customers,
    daily,
    exports,
    queries,
    sales,
    staging,
)
from forecourt.plans.feed import parse_feed
from forecourt.schemas import (
    ARRIVALS,
    BRANDS,
    COLORS,
    CUSTOMERS,
    LINES,
    MODELS,
    SALES,
    STAGING,
)
from forecourt.sources.feed_files import HEADER
from forecourt.sources.releases import ReleaseStore
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse
from tests.samples import TODAY, make_feed_row, message, make_sale, write_folder
from tests.support import (
    assert_constraints_hold,
    assert_same_rows,
    make_table,
    make_warehouse,
)


def test_import_enforces_primary_key(spark, target, tmp_path, either_size):
    def make_record(row_id, auto):
        return (row_id, auto, *[None] * 7)

    target.append(
        STAGING,
        make_table(
            spark, STAGING, [make_record(1, "stored"), make_record(2, "stored")]
        ),
    )
    files = {
        "a.csv": [
            HEADER,
            "1,stored,,,,,,,",
            "2,other,,,,,,,",
            "3,new,,,,,,,",
            "4,x,,,,,,,",
            "",
        ],
        "b.csv": ['"+3","new",,,,,,,', "4,y,,,,,,,", "5,short"],
    }
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines))

    for _ in range(2):
        staging_df = staging.import_files(str(input_dir), target)
        assert_same_rows(
            staging_df,
            [make_record(1, "stored"), make_record(2, "stored"), make_record(3, "new")],
        )
        assert_same_rows(
            target.read(staging.REJECTED_LINES),
            [
                ("a.csv", "2,other,,,,,,,", "id_clash"),
                ("a.csv", "4,x,,,,,,,", "id_clash"),
                ("b.csv", "4,y,,,,,,,", "id_clash"),
                ("b.csv", "5,short", "wrong_field_count"),
            ],
        )


def test_upsert_can_overwrite_its_source_table(spark, target):
    target.append(
        STAGING, make_table(spark, STAGING, [make_feed_row(id=1), make_feed_row(id=2)])
    )
    null_id_message = message(9, 1, id=None)
    messages = [
        message(1, 5, id=2, price=None),
        message(2, 4, id=2),
        message(3, 1, id=3),
    ]
    arrivals_df = make_table(
        spark, ARRIVALS, [*messages, null_id_message, null_id_message]
    )
    for _ in range(2):
        staging.upsert(target.read(STAGING), arrivals_df, target)
        expected = [
            make_feed_row(id=1),
            make_feed_row(id=2, price=None),
            make_feed_row(id=3),
        ]
        assert_same_rows(target.read(STAGING), expected)
        assert_same_rows(
            target.read(staging.REJECTED_MESSAGES), [(*null_id_message, "no_id")]
        )


def test_purchase_is_removed_only_when_no_source_rows_remain(spark):
    existing_rows = [
        make_feed_row(id=1),
        make_feed_row(id=2),
        make_feed_row(id=3, price=5.0),
        make_feed_row(id=4, price=7.0),
    ]
    messages = [
        message(1, 1, id=1, price=6.0),
        message(2, 1, id=3, phone=None),
        message(3, 1, id=4, price=7.001, person_name="New Name"),
    ]
    arrivals_df = make_table(spark, ARRIVALS, messages)
    changes_df = staging.refresh_changes(
        make_table(spark, STAGING, existing_rows), arrivals_df
    )
    assert_same_rows(
        changes_df.select("change_type", "price"), [("added", 6), ("removed", 5)]
    )


def test_customer_upsert_is_idempotent_and_preserves_ids(spark, target):
    existing_rows = [
        (7, "Ann", None, "1"),
        (3, "Bob", "Ray", "2"),
        (4, None, None, None),
    ]
    target.append(CUSTOMERS, make_table(spark, CUSTOMERS, existing_rows))
    messages = [
        message(1, 1, phone="1", person_name="Ann Lee"),
        message(2, 2, phone="1", person_name="Unusable"),
        message(3, 1, phone=" 2", person_name="Bob  Ray"),
        message(4, 1, phone="3"),
    ]
    expected = [(7, "Ann", "Lee", "1"), *existing_rows[1:], (8, "Zoe", "Elm", "3")]
    for outcomes in (["kept", "kept", "updated", "inserted"], ["kept"] * 4):
        merged_df = customers.upsert(
            target.read(CUSTOMERS), make_table(spark, ARRIVALS, messages), target
        )
        assert [
            row.outcome for row in merged_df.orderBy("customer_id").collect()
        ] == outcomes
        assert_same_rows(target.read(CUSTOMERS), expected)


def test_reverted_name_starts_new_history_version(spark, target):
    names = ["Zoe Elm", "Zoe Elm", "Zoe Oak", "Zoe", "Zoe Elm"]
    messages = [
        message(day, day, phone="1", person_name=name)
        for day, name in enumerate(names, 1)
    ]
    customers.build_name_history(
        make_table(spark, ARRIVALS, messages[::-1] + messages), target
    )
    jan_1, jan_3, jan_5 = (datetime(2025, 1, day) for day in (1, 3, 5))
    assert_same_rows(
        target.read(customers.NAME_HISTORY),
        [
            ("1", 1, "Zoe", "Elm", jan_1, jan_3, 2),
            ("1", 2, "Zoe", "Oak", jan_3, jan_5, 1),
            ("1", 3, "Zoe", "Elm", jan_5, None, 1),
        ],
    )


def test_merging_duplicates_reassigns_sales_to_surviving_customer(spark, target):
    phones = ["+1-55", "00155x3", "-", "-"]
    customer_rows = [
        (n, f"First{n}", f"Last{n}", phone) for n, phone in enumerate(phones, 1)
    ]
    sale_rows = [
        make_sale(n, customer=customer_id)
        for n, customer_id in enumerate([2, 1, 4, None, 99])
    ]
    customers.merge_duplicates(
        make_warehouse(spark, customers=customer_rows, sales=sale_rows + sale_rows[:1]),
        target,
    )
    assert_same_rows(target.read(CUSTOMERS), [customer_rows[0], *customer_rows[2:]])
    assert_same_rows(target.read(SALES), [make_sale(0, customer=1)] * 2 + sale_rows[1:])


def test_catalog_merge_is_idempotent_and_preserves_existing_rows(spark, target):
    existing_rows = {
        BRANDS: [(5, "Aster", None), (9, "Aster", "Japan")],
        MODELS: [(20, "City", 9, 1.0)],
        COLORS: [(3, "red ")],
    }
    for table, rows in existing_rows.items():
        target.append(table, make_table(spark, table, rows))
    feed_rows = [
        make_feed_row(id=1),
        make_feed_row(id=2, auto="Aster Van, red"),
        make_feed_row(id=4, auto="Volta Mini"),
        make_feed_row(
            id=3, auto="Volta Mini", gasoline_consumption=None, brand_origin=None
        ),
    ]
    parsed_df = parse_feed(make_table(spark, STAGING, feed_rows), "id")
    for expected_inserts in (4, 0):
        assert (
            catalog.merge(parsed_df, Warehouse.in_namespace(target), target).count()
            == expected_inserts
        )
        assert_same_rows(
            target.read(BRANDS), [*existing_rows[BRANDS], (10, "Volta", None)]
        )
        new_models = [(21, "Van", 5, 6.5), (22, "Mini", 10, None)]
        assert_same_rows(target.read(MODELS), existing_rows[MODELS] + new_models)
        assert_same_rows(target.read(COLORS), [*existing_rows[COLORS], (4, "red")])


def test_sales_append_is_idempotent(spark, target):
    dimensions = make_warehouse(
        spark,
        brands=[(1, "Aster", None)],
        models=[(1, "City", 1, 6.5)],
        colors=[(1, "red")],
        customers=[(1, "Zoe", "Elm", "+33-0199")],
    )
    existing_sale = make_sale(40, price=None, day=None)
    target.append(SALES, make_table(spark, SALES, [existing_sale]))
    cases = {
        "held": {"price": None, "date": None},
        "new": {"price": 100.0, "date": "2022-1-1"},
        "no_id": {"id": None},
        "unknown_model": {"gasoline_consumption": "7"},
        "unknown_customer": {"phone": "0"},
        "sales.chk_discount_range": {"discount": "101"},
    }
    messages = [
        message(n, 1, **{"id": n, **overrides})
        for n, overrides in enumerate(cases.values())
    ]
    for expected_appended in ([make_sale(41)], []):
        appended_df = sales.append_new(
            make_table(spark, ARRIVALS, messages * 2), dimensions, target, TODAY
        )
        assert_same_rows(appended_df, expected_appended)
        assert_same_rows(target.read(SALES), [existing_sale, make_sale(41)])
        expected_rejected = [(*row, reason) for row, reason in zip(messages, cases)][2:]
        assert_same_rows(target.read(sales.REJECTED_SALES), expected_rejected)


def test_incremental_load_is_idempotent_and_satisfies_constraints(
    spark, target, odd_dir
):
    arrivals_df = read_table(spark, odd_dir, ARRIVALS)
    assert all(
        row.rows_added
        for row in daily.load_arrivals(arrivals_df, target, TODAY).collect()
    )
    assert not any(
        row.rows_added
        for row in daily.load_arrivals(arrivals_df, target, TODAY).collect()
    )
    assert_constraints_hold(Warehouse.in_namespace(target))


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(spark, target):
    target.append(MODELS, make_table(spark, MODELS, [(1, "Orphan", 1, None)]))
    target.append(
        SALES, make_table(spark, SALES, [make_sale(1, model=2, customer=1, color=1)])
    )
    daily.load_arrivals(make_table(spark, ARRIVALS, [message(1, 1)]), target, TODAY)
    assert_same_rows(target.read(BRANDS), [(2, "Aster", "Japan")])
    assert_same_rows(
        target.read(SALES).select(SALES.columns[:4]), [(1, 2, 1, 1), (2, 3, 2, 2)]
    )


CORRECTIONS = [
    message(1, 1, id=1, price=100.0, person_name="Zoe Old", brand_origin="Peru"),
    message(2, 2, id=2, price=100.0, gasoline_consumption="7"),
    message(3, 3, id=3, price=300.0),
    message(4, 4, id=4, price=400.0),
    message(5, 5, id=3, price=-1.0, person_name="Zoe Bad"),
    message(6, 6, id=4, price=450.0),
    message(7, 7, id=1, price=200.0, person_name="Zoe New", gasoline_consumption="8"),
]


def load(target, *arrival_ids):
    arrivals_df = make_table(
        target.spark, ARRIVALS, [CORRECTIONS[n - 1] for n in arrival_ids]
    )
    daily.load_arrivals(arrivals_df, target, TODAY)


def assert_fully_corrected(target):
    warehouse = Warehouse.in_namespace(target)
    columns = "price", "last_name", "origin_country", "gasoline_consumption"
    expected = [(price, "New", "Peru", 6.5) for price in (100, 200, 450)]
    assert_same_rows(
        warehouse.with_dimensions(warehouse.sales).select(*columns), expected
    )


@pytest.mark.parametrize(
    "deliveries",
    [[range(1, 8)], [[5, 6, 7], [1, 2, 3, 4]], [[2, 3, 4], [6, 1], [7, 5, 4]]],
    ids=["together", "newer first", "mixed"],
)
def test_load_result_is_independent_of_batching_and_message_order(target, deliveries):
    for arrival_ids in deliveries:
        load(target, *arrival_ids)
    assert_fully_corrected(target)


def test_next_run_completes_interrupted_load(target, monkeypatch, as_if_large):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(target, "append", raise_interrupted)
        load(target, 1, 2, 3, 4)
    load(target, 5, 6, 7)
    assert_fully_corrected(target)


def test_correction_preserves_sale_loaded_from_another_source(spark, target):
    existing_sale = make_sale(9, price="400", day=date(2022, 9, 9))
    tables = {
        BRANDS: [(1, "Aster", None)],
        MODELS: [(1, "City", 1, 1.0)],
        COLORS: [(1, "red")],
        CUSTOMERS: [(1, "Zoe", "Elm", "+33-0199")],
        SALES: [existing_sale],
    }
    target.start_from(
        {table: make_table(spark, table, rows) for table, rows in tables.items()}
    )
    load(target, 4)
    load(target, 6)
    assert_same_rows(
        target.read(SALES),
        [existing_sale, make_sale(10, price="450", day=existing_sale[-1])],
    )
    assert_same_rows(target.read(BRANDS), tables[BRANDS])


def test_rejects_record_with_byte_order_mark_on_any_line(spark, tmp_path):
    lines = ["\ufeff1,a,,,,,,,", "2,b,,,,,,,", "\ufeff3,c,,,,,,,"]
    data_dir = write_folder(
        tmp_path, {LINES: [(n, "a.csv", line) for n, line in enumerate(lines)]}
    )
    assert_same_rows(queries.import_feed_files(spark, data_dir).select("id"), [(2,)])


@pytest.mark.parametrize("years", [None, [None, 2022]])
def test_overwrite_clears_year_partition_with_no_remaining_sales(
    spark, tmp_path, years
):
    target = ReleaseStore(spark, str(tmp_path))
    exports.write_by_year(
        make_table(spark, SALES, [make_sale(1), make_sale(2, day=None)]), target
    )
    exports.write_by_year(
        make_table(spark, SALES, [make_sale(1), make_sale(2)]), target, years
    )
    assert_same_rows(exports.read_by_year(target), [make_sale(1), make_sale(2)])


def test_overwriting_one_year_preserves_other_partitions(spark, tmp_path):
    target = ReleaseStore(spark, str(tmp_path))
    rows = [make_sale(1, day=date(2021, 5, 5)), make_sale(2, day=None), make_sale(3)]
    exports.write_by_year(make_table(spark, SALES, rows * 2), target)
    assert_same_rows(exports.read_by_year(target), rows)
    files_2021 = exports.read_by_year(target, 2021).inputFiles()
    assert len(files_2021) == 1 and "year=2021" in files_2021[0]

    exports.write_by_year(
        make_table(spark, SALES, [make_sale(4)]), target, years=[2022]
    )
    assert_same_rows(exports.read_by_year(target), [*rows[:2], make_sale(4)])
    assert exports.read_by_year(target, 2021).inputFiles() == files_2021
    assert exports.read_by_year(target, 1999).isEmpty()
