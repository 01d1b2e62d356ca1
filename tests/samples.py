"""Test data. All names, phone numbers and malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.schemas import (
    ARRIVALS,
    BRANDS,
    COLORS,
    CUSTOMERS,
    LINES,
    MODELS,
    SALES,
    STAGING,
    WAREHOUSE_TABLES,
)
from forecourt.sources.feed_files import HEADER

ALL_TABLES = (STAGING, ARRIVALS, LINES, *WAREHOUSE_TABLES)
TODAY = date(2025, 12, 31)

# Row 6 duplicates row 5 after casting. Rows 9, 10 and 11 are missing a phone, a color and a brand,
# respectively. Row 7's brand has no origin. The average price of rows 2 and 3 is a half-cent tie.
SMALL_FEED = [
    (
        1,
        "Aster City, red",
        "6.5",
        18000.0,
        "2021-03-10",
        "Ann Lee",
        "+1-0101",
        "10",
        "Japan",
    ),
    (
        2,
        "Aster City, blue",
        "6.5",
        20000.0,
        "2022-01-15",
        "Bob Ray",
        "+44-0102",
        "0",
        "Japan",
    ),
    (
        3,
        "Aster Trail X, red",
        "9.1",
        24000.01,
        "2022-01-20",
        "Ann Lee",
        " +1-0101 ",
        "20",
        "Japan",
    ),
    (
        4,
        "Volta Model 3, white",
        "null",
        45000.0,
        "2022-02-01",
        "Dr. Kim Park",
        "001-03",
        "",
        "USA",
    ),
    (
        5,
        "Volta Model 3, white",
        " NULL ",
        38e3,
        "2022-02-11",
        "Dr. Kim Park",
        "001-03",
        "5",
        "USA",
    ),
    (
        6,
        "Volta Model 3, white",
        None,
        38e3,
        "2022-02-11",
        "Dr. Kim Park",
        "001-03",
        "5.0",
        "USA",
    ),
    (
        7,
        "Nomad GT, black",
        "12",
        70000.0,
        "2022-02-28",
        "Sky Moss",
        "+1-0104",
        None,
        None,
    ),
    (
        8,
        "Aster City, red",
        "6.5",
        17000.0,
        "2021-12-31",
        "Ann Lee",
        "+7-0105",
        "15",
        "Japan",
    ),
    (9, "Volta Mini, green", "", 30000.0, "2022-05-05", "Lou Ash", "null", "0", "USA"),
    (10, "Aster Van", "11", 26000.0, "2022-06-06", "Eve Fox", "+1-0106", "0", "Japan"),
    (11, "null", None, 1000.0, "2022-07-07", "Max Oak", "+49-0107", "0", None),
]


def make_feed_row(**overrides):
    """Build a valid feed row consistent with SMALL_FEED, with optional column overrides."""
    row = (
        12,
        "Aster City, red",
        "6.5",
        19000.0,
        "2022-09-09",
        "Zoe Elm",
        "+33-0199",
        "0",
        "Japan",
    )
    return tuple((dict(zip(STAGING.columns, row)) | overrides).values())


def message(arrival_id, day, **overrides):
    """Wrap `make_feed_row` in an arrival message sent on the given day of January 2025."""
    return (arrival_id, datetime(2025, 1, day), *make_feed_row(**overrides))


def make_sale(
    sale_id,
    model=1,
    customer=1,
    color=1,
    price="100",
    discount=0.0,
    day=date(2022, 1, 1),
):
    return (sale_id, model, customer, color, price and Decimal(price), discount, day)


def write_parquet(path, table, rows):
    records = [dict(zip(table.columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_folder(output_dir, rows_by_table):
    """Write all eight tables as Parquet files, leaving unspecified tables empty."""
    for table in ALL_TABLES:
        write_parquet(
            output_dir / f"{table.full_name}.parquet",
            table,
            rows_by_table.get(table, []),
        )
    return str(output_dir)


# Maps each field to (typical values, edge cases).
_FIELD_VARIANTS = {
    "brand": (
        ["Aster", "Volta", "Nomad", "Žor"],
        ["", "null", "NULL", "B" * 31, "𠀋" * 30, "A,b"],
    ),
    "model": (
        ["City", "Trail X", "GT", "Öra"],
        ["", " ", " GT", "null", "M" * 51, "a\tb", 'q"\\'],
    ),
    "color": (
        ["red", "dark blue", "écru"],
        ["", " red", "red ", "null", "c" * 21, "￮", "𠀋"],
    ),
    "gap": ([", "], [",", " ", " , ", ", , ", ",\t"]),
    "extras": ([""], [", tow bar", ", ", ",x"]),
    "consumption": (
        ["6.5", "6.50", None, "null"],
        [
            "",
            " ",
            " NuLL ",
            "0",
            "-0",
            "-1",
            "6,5",
            "8.5d",
            "1e999",
            "NaN",
            "65e-1",
            "6.5\n",
            "٣",
        ],
    ),
    "price": (
        [18000.0, 20000.0, 20000.004, 24000.01],
        [
            None,
            0.0,
            -0.0,
            0.004,
            1.005,
            -2.675,
            1.0049999999999997,
            99999999.994,
            99999999.995,
        ]
        + [1e8, 1e300, 5e-324, math.nan, math.inf, -math.inf],
    ),
    "date": (
        ["2022-01-15", "2022-1-15", " 2022-02-28 ", "2024-12-05", "2025-12-31"],
        [
            None,
            "",
            " ",
            "2022-02-30",
            "0000-01-01",
            "0001-1-1",
            "1582-10-10",
            "9999-12-31",
        ]
        + [
            "2026-01-01",
            "2022-03",
            "2022-03-01T10",
            "22-03-01",
            "2022-03-01\n",
            "+2022-03-01",
        ],
    ),
    "name": (
        ["Ann Lee", " Ann  Lee ", "Bob Ray", "Dr. Kim Park"],
        [
            None,
            "",
            " ",
            "Zoe",
            "null",
            "Ann\tLee",
            "Ann\xa0Lee",
            "Ann " + "e" * 51,
            "𠀋 𠀋",
        ],
    ),
    "name part": (
        ["Ann", "Lee", "Bob", "Ray"],
        [None, "", "  ", "\t", "null", "x" * 51, 'a"\n,\\'],
    ),
    "phone": (
        [f"+1-555-{number}" for number in range(25)] + ["+1-555-0"] * 12,
        [
            None,
            "",
            " ",
            "null",
            " null ",
            "NULL",
            " +1-555-1",
            "001.555.1x9",
            "0x1",
            "9" * 26,
        ],
    ),
    "discount": (
        ["0", "5", "5.0", None, "20"],
        [
            "",
            " ",
            "null",
            "100",
            "100.01",
            "-0",
            "-5",
            "+.5",
            "5.",
            "1e1",
            "10%",
            "\t5",
            "0x10",
        ],
    ),
    "origin": (
        ["Japan"] * 5 + ["USA", None],
        ["", " ", "null", "Japan" + " " * 50, "J" * 51],
    ),
    "stored consumption": ([6.5, None], [0.0, -0.0, -1.0, math.nan, math.inf]),
    "stored price": (
        [
            Decimal(price)
            for price in ("18000", "20000", "20000.02", "24000.01", "19999.99")
        ],
        [None, *map(Decimal, ("0", "-0.01", "-7.77", "0.02", "200", "99999999.99"))],
    ),
    "stored discount": (
        [0.0, 5.0, 20.0, 33.3],
        [
            None,
            -0.0,
            -5.0,
            100.0,
            99.99999999999,
            100.01,
            5e-7,
            12.3456785,
            math.nan,
            math.inf,
        ],
    ),
    "stored date": (
        [
            date(2022, 1, 15),
            *(date(2021, 1, 1) + timedelta(47 * step) for step in range(31)),
        ],
        [
            None,
            date(1, 1, 1),
            date(1582, 10, 10),
            TODAY,
            date(2026, 1, 1),
            date(9999, 12, 31),
        ],
    ),
}


def make_edge_case_tables(seed=0):
    """Generate small versions of all eight tables with edge cases and duplicate rows and keys."""
    rng = random.Random(seed)

    def sample_value(field, edge_case_rate=0.12):
        typical_values, edge_cases = _FIELD_VARIANTS[field]
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_id(max_id):
        return maybe_null(rng.randint(-1, max_id))

    def random_feed_row(row_id):
        auto = f"{sample_value('brand')} {sample_value('model')}{sample_value('gap')}{sample_value('color')}{sample_value('extras')}"
        fields = ("consumption", "price", "date", "name", "phone", "discount", "origin")
        return (row_id, maybe_null(auto), *map(sample_value, fields))

    def make_csv_line(row):
        strings = [
            "" if value is None else str(value).replace("\n", "") for value in row
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in strings]
        fields = [
            q if "," in s or rng.random() < 0.3 else s for s, q in zip(strings, quoted)
        ]
        line = ",".join(fields)
        edge_cases = [None, "", " ", HEADER, line[:-9], line + ",", line + '"']
        edge_cases += [" +" + line, "9" * 19 + line]
        return rng.choice(edge_cases) if rng.random() < 0.2 else line

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 40
        return rng.sample(rows, len(rows))

    start = datetime(2025, 1, 1)
    lines = add_duplicates(
        [make_csv_line(random_feed_row(random_id(900))) for _ in range(300)]
    )
    sale_fields = ("stored price", "stored discount", "stored date")
    return {
        STAGING: [random_feed_row(row_id) for row_id in range(-5, 1200)],
        ARRIVALS: add_duplicates(
            [
                (
                    arrival_id,
                    start + timedelta(hours=rng.randint(0, 200)),
                    *random_feed_row(random_id(1500)),
                )
                for arrival_id in range(900)
            ]
        ),
        LINES: [(n, f"odd +%{n % 3}.csv", line) for n, line in enumerate(lines)],
        BRANDS: [
            (n, maybe_null(sample_value("brand", 0.4)), sample_value("origin", 0.4))
            for n in range(10)
        ],
        MODELS: [
            (
                n,
                maybe_null(sample_value("model", 0.3)),
                random_id(10),
                sample_value("stored consumption", 0.3),
            )
            for n in range(30)
        ],
        COLORS: [(n, maybe_null(sample_value("color", 0.5))) for n in range(9)],
        CUSTOMERS: [
            (
                n,
                sample_value("name part", 0.3),
                sample_value("name part", 0.3),
                sample_value("phone", 0.3),
            )
            for n in range(60)
        ],
        SALES: add_duplicates(
            [
                (
                    n,
                    random_id(30),
                    random_id(55),
                    random_id(7),
                    *map(sample_value, sale_fields),
                )
                for n in range(900)
            ]
        ),
    }
