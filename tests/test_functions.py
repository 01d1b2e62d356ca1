"""Test column functions against handwritten cases and Python reference implementations."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import casts, money, text
from forecourt.schemas import MONEY, MONEY_TOTAL
from forecourt.sources.tables import create_local_dataframe
from tests.support import settings


def apply(spark, column_fn, values, data_type="string"):
    """Evaluate `column_fn` on each value, returning tuples for a dict of multiple columns."""
    result = column_fn(F.col("value"))
    columns = list(result.values()) if isinstance(result, dict) else [result]
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    ).select(columns)
    return [tuple(row) if len(row) > 1 else row[0] for row in df.collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_split_car_splits_before_trimming(spark):
    cases = {
        "Aster Trail X, dark red": ("Aster", "Trail X", "dark red"),
        "Aster  City ,  red , tow bar": ("Aster", "City", "red"),
        " Aster City, red": ("", "Aster City", "red"),
        "North Star Sport, red": ("North", "Star Sport", "red"),
        "Aster City,red": ("Aster", "City", None),
        "Aster, red": ("Aster,", None, "red"),
        "Aster City, , red": ("Aster", "City", None),
        "null City, null": (None, None, "null"),
        "NULL": ("NULL", None, None),
        "": ("", None, None),
        None: (None, None, None),
    }
    assert_maps(spark, text.split_car, cases)


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(" ,,ab\t𠀋", max_size=10), min_size=30, max_size=60))
def test_split_functions_match_python_reference(spark, strings):
    def split_car(auto):
        brand = auto.split(" ")[0]
        parts = auto.split(", ") + [""]
        model = auto.split(",")[0][len(brand) + 1 :]
        return brand, model.strip(" ") or None, parts[1].strip(" ") or None

    def split_name(name):
        first, _, rest = name.strip(" ").partition(" ")
        return first, rest.strip(" ")

    assert apply(spark, text.split_car, strings) == [
        split_car(auto) for auto in strings
    ]
    assert apply(spark, text.split_name, strings) == [
        split_name(name) for name in strings
    ]


def test_clean_phone_null_literal_is_case_sensitive(spark):
    cases = {
        " +1-5 ": "+1-5",
        " null ": None,
        "NULL": "NULL",
        " ": None,
        "\t": "\t",
        None: None,
    }
    assert_maps(spark, text.clean_phone, cases)


def test_dial_digits_normalizes_phone_formats(spark):
    equivalent_phones = dict.fromkeys(
        ["+1-555-102", "001.555.102", "+1 (555) 102x9", "(0) 1555102"], "1555102"
    )
    assert_maps(
        spark,
        text.dial_digits,
        equivalent_phones | {"1X2": "12", "00x1": None, "٣": None, None: None},
    )


def test_to_number_parses_strictly(spark, either_mode):
    valid = {" 5 ": 5.0, "5.": 5.0, "+.5": 0.5, "-1E2": -100.0, "007": 7.0}
    invalid = [
        "",
        ".",
        "6,5",
        "8.5d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    assert_maps(spark, casts.to_number, valid | dict.fromkeys(invalid))
    assert math.copysign(1, apply(spark, casts.to_number, ["-0"])[0]) == 1


def test_to_integer_accepts_only_64_bit_integers(spark, either_mode):
    valid = {" +7 ": 7, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    assert_maps(
        spark,
        casts.to_integer,
        valid | dict.fromkeys([str(2**63), "1.0", "1e3", "", "1L"]),
    )


def test_to_day_accepts_only_valid_complete_dates(spark, either_mode):
    valid = {" 2024-2-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2022-03",
        "2022",
        "2022-03-01 10:00",
        "2022/03/01",
        "",
    ]
    assert_maps(spark, casts.to_day, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("target", [MONEY, MONEY_TOTAL], ids=str)
def test_to_decimal_rounds_to_15_significant_digits_then_cents(
    spark, either_mode, target
):
    rng = random.Random(1)
    values = [0.0, 5e-324, 99999999.994, 99999999.995, 1.234567890123456e23]
    values += [1e300, math.inf, math.nan]
    for _ in range(400):
        tie = (
            rng.choice([1, -1]) * (rng.randrange(10 ** rng.randint(1, 14)) + 0.5) / 100
        )
        values += [tie, math.nextafter(tie, 0), tie * (1 - 3e-14), tie * rng.random()]

    def reference_to_decimal(value):
        if not abs(value) < 1e36:
            return None
        with localcontext(prec=60):
            rounded = Decimal(f"{value:.15g}").quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10 ** (target.precision - 2) else None

    actual = apply(
        spark, lambda value: casts.to_decimal(value, target), values, "double"
    )
    assert [
        (v, a) for v, a in zip(values, actual) if a != reference_to_decimal(v)
    ] == []


def test_mean_price_avoids_double_rounding(spark, either_mode):
    trillion = 10**12
    cases = [
        ("20101.00", 20001),
        ("44000.01", 2),
        ("-44000.01", 2),
        (Decimal("1.005") * trillion - Decimal("0.01"), trillion),
        (Decimal("99999999.99") * trillion, trillion),
    ]
    df = create_local_dataframe(
        spark, [(Decimal(t), n) for t, n in cases], "total decimal(38,3), n long"
    )
    for total, count, mean in df.select(
        "*", money.mean_price(df.total, df.n)
    ).collect():
        cents = math.floor(abs(Fraction(total)) * 100 / count + Fraction(1, 2))
        assert mean == Decimal(cents).scaleb(-2).copy_sign(total)


def test_percentage_returns_null_for_zero_denominator(spark, either_mode):
    cases = {0: None, 3: Decimal("33.33"), 800: Decimal("0.13"), 1: Decimal(100)}
    assert_maps(spark, lambda total: money.percentage(F.lit(1), total), cases, "long")


def test_out_of_range_discounts_return_null(spark, either_mode):
    price = F.lit(Decimal("80.00"))
    invalid = dict.fromkeys([None, -1.0, 100.5, math.inf, math.nan])
    discounted_prices = {20.0: Decimal(64), 100.0: Decimal(0), 33.3: Decimal("53.36")}
    assert_maps(
        spark,
        lambda d: money.apply_discount(price, d),
        discounted_prices | invalid,
        "double",
    )
    list_prices = {20.0: 100.0, 0.0: 80.0, 100.0: None}
    assert_maps(
        spark, lambda d: money.undo_discount(price, d), list_prices | invalid, "double"
    )
