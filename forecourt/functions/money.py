"""Exact money arithmetic that rounds only once and is independent of row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from forecourt.functions.casts import to_decimal
from forecourt.schemas import MONEY

PERCENT = DecimalType(5, 2)
_EXACT_DISCOUNT = DecimalType(9, 6)


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimals. Return null if `denominator` is 0.

    Decimal `/` and `avg` already round, and double rounding can be off by a cent. `div` truncates
    instead, and a quotient truncated to three decimals rounds the same way as the exact value.
    """
    thousandth = F.lit(Decimal("0.001"))
    scaled_quotient = F.call_function(
        "div", numerator, F.when(denominator != 0, denominator) * thousandth
    )
    return F.round(scaled_quotient * thousandth, 2)


def mean_price(total: Column, count: Column) -> Column:
    """Compute the mean price from a decimal `total` and a `count`, rounded to the cent."""
    return _rounded_ratio(total, count).cast(MONEY)


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded to two decimals."""
    return _rounded_ratio(count * 100, total).cast(PERCENT)


def apply_discount(price: Column, discount: Column) -> Column:
    """Return the exact price after a percentage discount, or null unless 0 <= discount <= 100."""
    multiplier = (100 - to_decimal(discount, _EXACT_DISCOUNT)) * F.lit(Decimal("0.01"))
    return F.when(discount.between(0, 100), price * multiplier)


def undo_discount(price: Column, discount: Column) -> Column:
    """Convert a net price to its list price as a double, or null unless 0 <= discount < 100."""
    list_price = F.try_divide(price.cast("double"), 1 - discount / 100)
    return F.when((discount >= 0) & (discount < 100), list_price)
