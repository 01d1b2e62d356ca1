"""Parsing and cleaning functions for the feed's composite string columns.

Only U+0020 is treated as a space; tabs and non-breaking spaces are ordinary characters.
Splits use `substring_index`, which scans bytes, whereas `split_part` would run a regular
expression and build an array for every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's placeholder for a missing brand or phone. Case-sensitive: NULL is a real value.
NULL_TEXT = "null"


def is_blank(text: Column) -> Column:
    """Return true if the string is empty or only spaces, and null for null input."""
    return F.trim(text) == ""


def is_null_literal(text: Column) -> Column:
    """Return true if the string is "null", ignoring case and surrounding spaces."""
    return text.rlike(rf"(?i)\A *{NULL_TEXT} *\z")


def trim_to_null(text: Column) -> Column:
    """Trim the string, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def first_word(text: Column) -> Column:
    """Return the text before the first space (possibly empty), or all of it if there is none."""
    return F.substring_index(text, " ", 1)


def after_prefix(text: Column, prefix: Column) -> Column:
    """Return the rest of `text` after skipping the length of `prefix` plus one separator."""
    return F.substr(text, F.length(prefix) + 2)


def split_car(auto: Column) -> dict[str, Column]:
    """Parse `<brand> <model>, <color>` into brand_name, model_name and color_name.

    The string is split before trimming, so a leading space yields an empty brand. The second
    word of a two-word brand becomes part of the model. Any comma ends the model, but only a
    comma followed by a space starts a color. Fields after the color are ignored.
    """
    brand = F.nullif(first_word(auto), F.lit(NULL_TEXT))
    raw_color = F.substring_index(F.substring_index(auto, ", ", 2), ", ", -1)
    return {
        "brand_name": brand,
        "model_name": trim_to_null(
            after_prefix(F.substring_index(auto, ",", 1), brand)
        ),
        "color_name": trim_to_null(F.when(auto.contains(", "), raw_color)),
    }


def split_name(person_name: Column) -> dict[str, Column]:
    """Split a name into first_name (the first word) and last_name (the rest, possibly empty)."""
    name = F.trim(person_name)
    first_name = first_word(name)
    return {
        "first_name": first_name,
        "last_name": F.trim(after_prefix(name, first_name)),
    }


def clean_phone(phone: Column) -> Column:
    """Trim a phone number, preserving its formatting. Return null if it is missing."""
    return F.nullif(trim_to_null(phone), F.lit(NULL_TEXT))


def dial_digits(phone: Column) -> Column:
    """Normalize a phone number to the digits before any `x` extension, without leading zeros."""
    digits = F.regexp_replace(
        F.substring_index(phone, "x", 1), r"\A[^1-9]+|[^0-9]+", ""
    )
    return F.nullif(digits, F.lit(""))
