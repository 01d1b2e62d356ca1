"""Strict casts that return null for malformed values instead of failing the job.

Spark's built-in casts also accept strings such as `8.5d`, `NaN` or `2022-03`, so each string is
validated against a pattern before casting. Results are the same with ANSI mode on or off.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Accepted formats. Leading and trailing spaces are allowed, and years start at 1.
INTEGER_FORMAT = r"\A *[+-]?[0-9]+ *\z"
NUMBER_FORMAT = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
DAY_FORMAT = r"\A *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *\z"

# Reliable decimal precision of a double; further digits are floating-point representation error.
SIGNIFICANT_DIGITS = 15

# Floating-point error cannot affect rounding when the scaled value (value * 10**scale) is below
# this magnitude and within this distance of an integer.
_MAX_SAFE_MAGNITUDE = 1e11
_MAX_SAFE_ROUNDING_DISTANCE = 0.499


def to_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer."""
    return F.when(text.rlike(INTEGER_FORMAT), text.try_cast("long"))


def to_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional decimal point and exponent."""
    number = F.when(text.rlike(NUMBER_FORMAT), text.try_cast("double"))
    finite = F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))
    # Adding zero normalizes -0.0 to 0.0, so equal numbers also hash and print identically.
    return finite + 0.0


def to_day(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format."""
    return F.when(text.rlike(DAY_FORMAT), text.try_cast("date"))


def to_decimal(number: Column, target_type: DecimalType) -> Column:
    """Round a double to 15 significant digits, then half away from zero to `target_type`.

    For example, 1.0049999999999997 (1.005 with floating-point error) becomes 1.01. Returns null if
    the number is not finite or overflows `target_type`. Formatting a double is slow, so only very
    large values and those near a rounding tie go through a string; the rest are rounded
    arithmetically.
    """
    scaled = number * float(10**target_type.scale)
    rounded = F.rint(scaled)
    is_safe_to_round = (F.abs(scaled) < _MAX_SAFE_MAGNITUDE) & (
        F.abs(scaled - rounded) < _MAX_SAFE_ROUNDING_DISTANCE
    )
    arithmetic_result = rounded.try_cast("long") * F.lit(
        Decimal(1).scaleb(-target_type.scale)
    )
    formatted = F.format_string(f"%.{SIGNIFICANT_DIGITS - 1}e", number)
    return F.when(is_safe_to_round, arithmetic_result.try_cast(target_type)).when(
        F.abs(number) < math.inf, formatted.try_cast(target_type)
    )
