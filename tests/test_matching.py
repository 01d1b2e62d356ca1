"""Tests for catalog suggestions, feed repair and customer matching. All names and typos are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import cycle
from os.path import dirname

import pytest

from forecourt.matching import identities, queries
from forecourt.matching.identities import match_customers
from forecourt.matching.repair import NAME_PARTS, repair_feed, with_name_parts
from forecourt.schemas import CUSTOMERS, MODELS, SALES
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import create_local_dataframe
from forecourt.warehouse import Warehouse
from tests.samples import make_sale
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    edit_distance,
    sql_rows,
    make_table,
    collect_tuples,
    make_warehouse,
)


@pytest.mark.parametrize("tables", ["dealer_dir", "odd_dir", "empty_dir"])
def test_catalog_suggestions_match_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    catalog_sql = (
        "SELECT brand_name || ' ' || model_name FROM car_models NATURAL JOIN car_brands"
    )
    catalog_names = {name for (name,) in sql_rows(data_dir, catalog_sql)} - {None}
    arrival_counts = Counter()
    for _, auto in sql_rows(
        data_dir, "SELECT DISTINCT arrival_id, auto FROM feed_arrivals"
    ):
        brand = (auto or "null").split(" ")[0]
        if brand != "null" and (
            model := auto.split(",")[0][len(brand) + 1 :].strip(" ")
        ):
            arrival_counts[f"{brand} {model}"] += 1

    def find_closest_match(name):
        # Prefilter by character set: each edit adds at most one character and removes at most one.
        candidates = (
            candidate
            for candidate in catalog_names
            if len(set(name) ^ set(candidate)) <= 4
        )
        distance, best_match = min(
            ((edit_distance(name, c), c) for c in candidates), default=(3, None)
        )
        return (best_match, distance) if distance <= 2 else (None, None)

    expected = [
        (name, n, *find_closest_match(name))
        for name, n in arrival_counts.items()
        if name not in catalog_names
    ]
    assert_same_rows(queries.suggest_catalog_matches(spark, data_dir), expected)


def repaired_cars(spark, auto_values, warehouse):
    feed_df = create_local_dataframe(
        spark, [(auto, None) for auto in auto_values], "auto string, person_name string"
    )
    return {
        row.auto: tuple(row[2:7]) for row in repair_feed(feed_df, warehouse).collect()
    }


def test_parses_car_descriptions_using_catalog(spark, either_size):
    warehouse = make_warehouse(
        spark,
        brands=[
            (n, brand, None)
            for n, brand in enumerate(["aster", "Aster ", "North Star", "North"], 1)
        ],
        models=[(1, "City", 2, None), (2, "Sport GT", 3, None), (3, None, 3, None)],
        colors=[(1, "Blue"), (2, "blue"), (3, "dark blue"), (4, ""), (5, None)],
    )
    cases = {
        "Aster City, blue": ("Aster", "City", "blue", None, False),
        "Aster City XL, teal, tow bar, mats": (
            "Aster",
            "City XL",
            "teal",
            "tow bar, mats",
            False,
        ),
        "North Star Sport GT, blue": ("North Star", "Sport GT", "blue", None, True),
        "north star Van, blue": ("North Star", "Van", "blue", None, True),
        "North Starling, blue": ("North", "Starling", "blue", None, False),
        " ASTER\tcity ,BLUE": ("Aster", "City", "blue", None, True),
        "AsterCity dark\xa0blue": ("Aster", "City", "dark blue", None, True),
        "Aster Blue, red": ("Aster", "Blue", "red", None, False),
        "Aster Blue": ("Aster", None, "blue", None, True),
        "Aster, red": ("Aster", None, "red", None, True),
        "Volta Mini": ("Volta", "Mini", None, None, False),
        "NULL": (None, None, None, None, True),
        None: (None, None, None, None, False),
    }
    assert repaired_cars(spark, cases, warehouse) == cases


def test_recovers_catalog_values_from_malformed_car_descriptions(spark, dealer_dir):
    sql = """
        SELECT min(brand_name), min(model_name) FROM car_models JOIN car_brands USING (brand_id)
        WHERE regexp_full_match(brand_name || '|' || model_name, '[^ ].*[^ ][|][^ ].*[^ ]')
        GROUP BY lower(brand_name || model_name) HAVING count(*) = 1"""
    rng = random.Random(7)
    templates = ["{} {}, {}", "{} {},{}", "{} {} {}", "{}{}, {}", " {}\t{} ,  {} "]
    expected = {}
    for brand, model in sorted(sql_rows(dealer_dir, sql)):
        car = (brand, model, rng.choice(["red", "dark blue", "pearl white"]))
        expected[
            rng.choice([str, str.lower, str.upper])(rng.choice(templates).format(*car))
        ] = car
    repaired = repaired_cars(spark, expected, Warehouse.in_folder(spark, dealer_dir))
    assert {auto: parts[:3] for auto, parts in repaired.items()} == expected


def test_name_parsing_extracts_titles_suffixes_nicknames_and_notes(spark):
    base_parts = {"first_name": "Ann", "last_name": "Lee", "name_repaired": True}
    cases = {
        "Ann de la Lee": {"first_name": "Ann", "last_name": "de la Lee"},
        "John van der berg": {"first_name": "John", "last_name": "van der berg"},
        "Maria de los santos": {"first_name": "Maria", "last_name": "de los santos"},
        "Peter Van Fleet": {"first_name": "Peter", "last_name": "Van Fleet"},
        "Naosuke Ii": {"first_name": "Naosuke", "last_name": "Ii"},
        "NAOSUKE II": {"first_name": "NAOSUKE", "last_name": "II"},
        "Ann Trade": {"first_name": "Ann", "last_name": "Trade"},
        "MacDonald": {"first_name": "MacDonald", "name_repaired": True},
        "Drew Mrsic": {"first_name": "Drew", "last_name": "Mrsic"},
        "Dr. Ann Lee, Jr.": base_parts | {"title": "Dr.", "suffix": "Jr."},
        'mrs Ann "Nan" Lee PhD': base_parts
        | {"title": "mrs", "nickname": "Nan", "suffix": "PhD"},
        "Ms.Ann\xa0Lee": base_parts | {"title": "Ms."},
        "Lee, Ann": base_parts,
        "AnnLee": base_parts,
        "Ann Lee II call after six": base_parts
        | {"suffix": "II", "note": "call after six"},
        "Lee Car Hire": {"business_name": "Lee Car Hire", "name_repaired": True},
        "Ann": {"first_name": "Ann", "name_repaired": True},
        " null ": {"name_repaired": True},
        None: {},
    }
    parsed_df = with_name_parts(
        create_local_dataframe(spark, [(name,) for name in cases], "person_name string")
    )
    actual = {
        row.person_name: {p: row[p] for p in NAME_PARTS if row[p]}
        for row in parsed_df.collect()
    }
    assert actual == cases


def test_preserves_tokens_used_as_names_elsewhere_in_feed(spark, either_size):
    valid_cases = {
        "Dr. Ken Ichi Ii": ("Ken", "Ichi Ii", None, None),
        "Mary Ann Fleet": ("Mary", "Ann Fleet", None, None),
        "MaryAnn": ("MaryAnn", None, None, None),
    }
    repair_cases = {
        "Ann Lee II": ("Ann", "Lee", "II", None),
        "Lee Car Hire": (None, None, None, "Lee Car Hire"),
        "AnnLee": ("Ann", "Lee", None, None),
    }
    context_names = [
        "Naosuke Ii",
        "Aiko Ii",
        "Tom Fleet",
        "Sue Fleet",
        "MaryAnn Lee",
        "MaryAnn Roy",
    ]
    feed_rows = [
        (name,)
        for name in [*valid_cases, *repair_cases, *context_names, *["Quick Hire"] * 50]
    ]
    parsed_df = with_name_parts(
        create_local_dataframe(spark, feed_rows, "person_name string")
    )
    parts_df = parsed_df.select(
        "person_name", "first_name", "last_name", "suffix", "business_name"
    )
    actual = {row[0]: row[1:] for row in collect_tuples(parts_df)}
    assert {
        name: actual[name] for name in valid_cases | repair_cases
    } == valid_cases | repair_cases


def test_repair_returns_one_row_per_staging_row_and_message(spark, odd_dir, empty_dir):
    sql = """SELECT 'feed_staging', id, auto, person_name FROM feed_staging
                   UNION SELECT 'feed_arrivals', arrival_id, auto, person_name FROM feed_arrivals"""
    rows = collect_tuples(queries.repair_packed_fields(spark, odd_dir))
    assert_same_rows([row[:4] for row in rows], sql_rows(odd_dir, sql))
    assert queries.repair_packed_fields(spark, empty_dir).isEmpty()


def test_long_strings_are_not_truncated(spark):
    long_text = " ".join(["word"] * 100_000)
    long_name = "A" * 300_000
    customer_rows = [
        (1, "Ann", long_name, "1"),
        (2, "Ann", f"{long_name[:1000]}B{long_name[1001:]}", "1"),
    ]
    customer_rows += [
        (3, "Bob", "c" * 201, "2"),
        (4, "Bob", "c" * 100 + "d" + "c" * 100, "2"),
    ]
    warehouse = make_warehouse(
        spark, brands=[(1, "North Star", None)], customers=customer_rows
    )
    row = (f"North Star {long_text}", f"Ann {long_name} {long_text}")
    feed_df = create_local_dataframe(spark, [row], "auto string, person_name string")
    parts_df = repair_feed(feed_df, warehouse).select(
        "brand_name", "model_name", "last_name", "note"
    )
    assert collect_tuples(parts_df) == [("North Star", long_text, long_name, long_text)]
    assert person_ids_by_customer(warehouse) == {1: 1, 2: 1, 3: 3, 4: 3}


def person_ids_by_customer(warehouse):
    return {
        row.customer_id: row.person_id for row in match_customers(warehouse).collect()
    }


def test_shared_phone_matches_name_variants_but_not_relatives(spark, either_size):
    cases = {
        (1, "Maren", "Holloway", "+1-555-0101"): 1,
        (2, "Dr.", "MAREN Holowlay Jr.", "+1-555-0101"): 1,
        (3, "Mrs.", "Maren Hollowya", "001.555.0101x7"): 1,
        (4, "Tobias", "Holloway", "+1-555-0101"): 4,
        (5, None, "Holloway", "+1-555-0101"): 5,
        (6, "Ines", "Calloway", "+1-555-0102"): 6,
        (7, " ", "Caloway", "+1-555-0102"): 6,
        (8, "Otto", "Brandt", "+1-555-0103"): 8,
        (9, None, None, "+1-555-0103"): 8,
        (10, None, None, None): 10,
        (11, None, None, None): 11,
        (12, "Mario", "Rossi", "+1-555-0104"): 12,
        (13, "Maria", "Rossi", "+1-555-0104"): 13,
        (14, "Jean-Paul", "Morel", "+1-555-0105"): 14,
        (15, "Jean-Luc", "Morel", "+1-555-0105"): 15,
        (16, "Tobais", "Holloway", "+1-555-0101"): 4,
    }
    expected = {row[0]: person_id for row, person_id in cases.items()}
    assert person_ids_by_customer(make_warehouse(spark, customers=cases)) == expected


def test_matching_across_phones_requires_rare_name_or_brand(spark, dealer_dir):
    base_warehouse = Warehouse.in_folder(spark, dealer_dir)
    names = [("Ottoline", "Quarrington"), ("Ottoline", "Quarringotn")] + [
        ("Sam", "Lee")
    ] * 40
    names += [("Pia", "Marchetti")] * 3 + [
        ("Pia", f"Other{n:03}x{n:03}") for n in range(60)
    ]
    customer_rows = [(-n, *name, f"+1-555-0{n:03}") for n, name in enumerate(names, 1)]
    sales = [make_sale(-n, model=-1, customer=-n) for n in (43, 44)]
    extra_rows = {
        CUSTOMERS: customer_rows,
        SALES: sales,
        MODELS: [(-1, "Rare", -1, None)],
    }
    person_ids = person_ids_by_customer(
        Warehouse.of(
            {
                t: base_warehouse[t].union(make_table(spark, t, r))
                for t, r in extra_rows.items()
            }
        )
    )
    merged = {
        customer_id: person_id
        for customer_id, person_id in person_ids.items()
        if customer_id != person_id < 0
    }
    assert merged == {-1: -2, -43: -44}


def test_common_name_matches_on_rare_model_or_multiple_phone_typos(spark, dealer_dir):
    base_warehouse = Warehouse.in_folder(spark, dealer_dir)
    rng = random.Random(10)
    # Synthetic phone numbers with one prefix: 60 unrelated, and 3 that differ by one middle digit.
    phones = [f"+999-{rng.randrange(10**9):09}" for _ in range(60)]
    phones += [f"+999-4{digit}7-90210" for digit in "158"]
    customer_rows = [(-n, "Sam", "Lee", phone) for n, phone in enumerate(phones, 1)]
    sales = [make_sale(-n, model=-1, customer=-n) for n in (1, 2)]
    extra_rows = {
        CUSTOMERS: customer_rows,
        SALES: sales,
        MODELS: [(-1, "Rare", -1, None)],
    }
    person_ids = person_ids_by_customer(
        Warehouse.of(
            {
                t: base_warehouse[t].union(make_table(spark, t, r))
                for t, r in extra_rows.items()
            }
        )
    )
    merged = {
        customer_id: person_id
        for customer_id, person_id in person_ids.items()
        if customer_id != person_id < 0
    }
    assert merged == {-1: -2, -61: -63, -62: -63}


def test_duplicate_names_add_limited_shuffle_overhead(spark):
    rng = random.Random(11)
    names = ["".join(rng.choices("bcdfghklmnprst", k=8)).title() for _ in range(50)]
    phones = [str(rng.randrange(10**14, 10**15)) for _ in range(50 * 50)]

    def measure_matching_shuffle(get_last_name_index):
        customer_rows = [
            (n, names[n % 50], names[get_last_name_index(n)], phone)
            for n, phone in enumerate(phones)
        ]
        return measure_shuffle_bytes(
            spark,
            lambda: match_customers(make_warehouse(spark, customers=customer_rows)),
        )

    duplicate_name_bytes = measure_matching_shuffle(lambda n: n % 50)
    unique_name_bytes = measure_matching_shuffle(lambda n: n // 50)
    assert duplicate_name_bytes < 2 * unique_name_bytes


@pytest.mark.parametrize("holders_in_one_row", [1, 100])
def test_matches_phone_typos_regardless_of_name_block_size(
    spark, monkeypatch, holders_in_one_row
):
    monkeypatch.setattr(identities, "_HOLDERS_IN_ONE_ROW", holders_in_one_row)
    phone_variants = [
        "555-417-90210",
        "555-417-90210",
        "555-457-90210",
        "555-83-62951",
        "555-83-62915",
    ]
    sequential_phones = ["555-200-7001", "555-200-7002", "555-200-7003"]
    customer_rows = [
        (n, "Sam", "Lee", phone)
        for n, phone in enumerate([*phone_variants, *sequential_phones, None])
    ]
    expected = dict(enumerate([0, 0, 0, 3, 3, 5, 6, 7, 8]))
    assert (
        person_ids_by_customer(make_warehouse(spark, customers=customer_rows))
        == expected
    )


def test_matches_duplicate_customer_registrations(spark, dealer_dir):
    warehouse = Warehouse.in_folder(spark, dealer_dir)
    rng = random.Random(8)
    eligible_df = warehouse.customers.filter(
        "first_name || last_name RLIKE '^[A-Za-z]{12,}$'"
    ).dropna()
    originals = rng.sample(sorted(collect_tuples(eligible_df)), 200)
    duplicates = []
    for customer_id, first, last, phone in originals:
        typo_index = rng.randrange(1, len(last))
        name = rng.choice(
            [
                (first, last[:typo_index] + last[typo_index + 1 :]),
                ("Dr.", f"{first} {last}"),
            ]
        )
        duplicates.append((-customer_id, *name, "00" + phone.replace("-", " ")))
    customers_df = warehouse.customers.union(make_table(spark, CUSTOMERS, duplicates))
    person_ids = person_ids_by_customer(
        Warehouse(
            lambda table: customers_df if table is CUSTOMERS else warehouse[table]
        )
    )
    assert all(person_ids[row[0]] == person_ids[-row[0]] for row in originals)
    assert len({person_ids[row[0]] for row in originals}) >= 198


# Minimum recall for each type of injected duplicate, at 4,000 and 40,000 customers.
# The duplicates have no sales, so the name is often the only matching signal.
MIN_RECALL = {
    "new number": (0.8, 0.6),
    "mistyped prefix": (0.95, 0.95),
    "no phone": (0.75, 0.55),
    "misspelt given name, new number": (0.5, 0.35),
    "misspelt family name, new number": (0.6, 0.4),
}


@pytest.mark.parametrize(("size", "folder"), [(0, "sf0.01"), (1, "sf0.1")])
def test_matching_changed_phones_meets_recall_and_precision_thresholds(
    spark, dealer_dir, size, folder
):
    warehouse = Warehouse.in_folder(spark, f"{dirname(dealer_dir)}/{folder}")
    rng = random.Random(9)
    eligibility_filter = "first_name || ' ' || last_name RLIKE r'^\\p{L}{5,} \\p{L}{5,}$' AND length(phone) > 12"
    customer_rows = sorted(
        collect_tuples(warehouse.customers.filter(eligibility_filter))
    )

    def randomize_phone(phone):
        return re.sub(r"\D", "", phone).lstrip("0")[:6] + f"{rng.randrange(10**10):010}"

    def add_typo(name):
        typo_index = rng.randrange(1, len(name) - 1)
        return name[:typo_index] + name[typo_index + 1 :]

    # Shuffle first names and regenerate phone numbers so that each row is a distinct person.
    first_names = rng.sample([row[1] for row in customer_rows], len(customer_rows))
    distinct_customers = [
        (row[0], first, row[2], randomize_phone(row[3]))
        for row, first in zip(customer_rows, first_names)
    ]
    perturbations = dict(
        zip(
            MIN_RECALL,
            [
                lambda first, last, phone: (first, last, randomize_phone(phone)),
                lambda first, last, phone: (first, last, f"{phone[:2]}7{phone[3:]}"),
                lambda first, last, phone: (first, last, None),
                lambda first, last, phone: (
                    add_typo(first),
                    last,
                    randomize_phone(phone),
                ),
                lambda first, last, phone: (
                    first,
                    add_typo(last),
                    randomize_phone(phone),
                ),
            ],
        )
    )
    cases = list(
        zip(
            cycle(perturbations),
            rng.sample(distinct_customers, max(400, len(customer_rows) // 40)),
        )
    )
    duplicates = [(-row[0], *perturbations[kind](*row[1:])) for kind, row in cases]
    customers_df = materialize(
        make_table(spark, CUSTOMERS, distinct_customers + duplicates)
    )
    person_ids = person_ids_by_customer(
        Warehouse(
            lambda table: customers_df if table is CUSTOMERS else warehouse[table]
        )
    )

    true_positives = Counter(
        kind for kind, row in cases if person_ids[row[0]] == person_ids[-row[0]]
    )
    recall = {
        kind: true_positives[kind] * len(perturbations) / len(cases)
        for kind in perturbations
    }
    precision = true_positives.total() / (
        len(person_ids) - len(set(person_ids.values()))
    )
    assert all(
        recall[kind] >= thresholds[size] for kind, thresholds in MIN_RECALL.items()
    ), recall
    assert precision >= 0.8, (precision, recall)


def test_matching_returns_one_row_per_customer(spark, odd_dir, empty_dir):
    rows = collect_tuples(queries.match_customer_identities(spark, odd_dir))
    assert_same_rows([row[:4] for row in rows], sql_rows(odd_dir, "FROM car_customers"))
    assert queries.match_customer_identities(spark, empty_dir).isEmpty()
