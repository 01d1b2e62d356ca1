"""Heuristic parsing of customer names, beyond the load's simple split on a space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import first_word, trim_to_null

# Name prefixes, name suffixes and keywords that identify a business.
TITLES = ("Dr", "Miss", "Mr", "Mrs", "Ms", "Mx", "Prof", "Rev", "Sir")
SUFFIXES = ("Jr", "Sr", "II", "III", "IV", "DDS", "DVM", "Esq", "MD", "PhD")
BUSINESS_WORDS = ("Cabs", "GmbH", "Inc", "Leasing", "LLC", "Ltd", "Motors", "Rentals")
# Business keywords that can also be last names.
TRADE_WORDS = ("Company", "Fleet", "Group", "Hire", "Motor", "School", "Trade")
# Particles that start a last name, either as a separate word or attached to it.
PARTICLES = (
    """al bin da das de del della den der di dos du el fitz la las le los mac mc ter van
    von""".split()
)

_TITLE = rf"(?i)(?<![^ ])((?:{'|'.join(TITLES)})(?:\.|(?= )))"
_PARTICLE = rf"(?i:{'|'.join(PARTICLES)})"
_NOT_AFTER_PARTICLE = rf"(?<! {_PARTICLE})"
# Match extras only after the second word, so a person's only last name is never stripped.
_TWO_WORDS = rf"\A(?:(?i:{'|'.join(TITLES)})\.? )?+[^ ]++ .*?"
_SUFFIX = rf"(?i:(?:{'|'.join(SUFFIXES)})\.?)(?![^ ,])"
_SUFFIXED = rf"({_TWO_WORDS})[ ,]++({_SUFFIX})(?:[ ,]++{_SUFFIX})*+"
_NICKNAME = r'"([^"]++)"'
_WORD_END = r"\.?(?![^ ,])"
_BUSINESS = rf"(?i) (?:{'|'.join(BUSINESS_WORDS)}){_WORD_END}"
_TRADE = (
    rf"(?i){_TWO_WORDS}{_NOT_AFTER_PARTICLE} (?:{'|'.join(TRADE_WORDS)}){_WORD_END}"
)
# Three or more trailing lowercase words, following a capitalized word other than the first.
_NOTE = rf"(?<= )\p{{Lu}}[^ ]*+ (?!{_PARTICLE} )(\p{{Ll}}++(?: \p{{Ll}}++){{2,}}+)\z"
_LAST_THEN_FIRST = r"\A([^,]++), ?([^,]++)\z"
_RUN_TOGETHER = rf"(?!{_PARTICLE}\p{{Lu}})(\p{{Lu}}\p{{Ll}}{{2,}}+)(\p{{Lu}}[^ ]++)"
# A word that looks like a suffix, a trade word or two concatenated names, but may be a single name.
_AMBIGUOUS_WORD = (
    rf"(?<![^ ])(?:(?i:{'|'.join((*SUFFIXES, *TRADE_WORDS))})|{_RUN_TOGETHER})(?![^ ])"
)
# Any whitespace sequence other than a single ASCII space.
_IRREGULAR_WHITESPACE = r"[\s\p{Z}](?:[\s\p{Z}]++|(?<! ))"


def _replace_if_matches(text: Column, pattern: str, replacement: str) -> Column:
    # Checking for a match first is several times faster when there is nothing to replace.
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace sequence to one space and trim. Return null if the result is empty."""
    return trim_to_null(_replace_if_matches(text, _IRREGULAR_WHITESPACE, " "))


def _found(text: Column, pattern: str, group: int = 1) -> Column:
    return trim_to_null(F.regexp_extract(text, pattern, group))


def is_simple_name(name: Column) -> Column:
    """Check for the common plain `First Last` form, so more expensive patterns can be skipped."""
    has_extras = first_word(name).isin(*TITLES) | F.substring_index(name, " ", -1).isin(
        *(word.capitalize() for word in (*TITLES, *BUSINESS_WORDS))
    )
    return name.rlike(r"\A\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++\z") & ~has_extras


def note(name: Column) -> Column:
    """Extract a trailing free-text note from a normalized name."""
    return _found(name, _NOTE)


def extract_ambiguous_words(name: Column) -> Column:
    """Extract the ambiguous words from a normalized name.

    These look like a suffix, a trade word or two concatenated names, but may be a single name.
    """
    return F.regexp_extract_all(name, F.lit(_AMBIGUOUS_WORD), 0)


def is_unambiguous_first_last(name: Column) -> Column:
    """Check whether a normalized name is two words that can only be a first and last name."""
    return (
        name.rlike(r"\A[^ ,]++ [^ ,]++\z")
        & ~name.rlike(_TITLE)
        & ~name.rlike(_BUSINESS)
    )


def extract_name_extras(name: Column, last_word_is_name: Column) -> dict[str, Column]:
    """Extract the title, quoted nickname, suffix and business flag from a normalized name.

    When `last_word_is_name` is true, the last word is known to be a name, even if it looks like a
    suffix or trade word.
    """
    has_trade_word = ~last_word_is_name & name.rlike(_TRADE)
    return {
        "title": _found(name, _TITLE),
        "nickname": _found(name, _NICKNAME),
        "suffix": F.when(~last_word_is_name, _found(name, _SUFFIXED, 2)),
        "is_business": (name.rlike(_BUSINESS) | has_trade_word).eqNullSafe(True),
    }


def strip_name_extras(name: Column, last_word_is_name: Column) -> Column:
    """Strip titles, nicknames and suffixes (see `extract_name_extras`) from a normalized name."""
    without_suffix = F.when(last_word_is_name, name).otherwise(
        F.regexp_replace(name, _SUFFIXED, "$1")
    )
    return trim_to_null(
        F.regexp_replace(without_suffix, f" ?{_NICKNAME}|{_TITLE} ?", "")
    )


def normalize_name_order(name: Column, last_word_is_name: Column) -> Column:
    """Convert `Last, First` and `FirstLast` (unless known to be a single name) to `First Last`."""
    reordered_name = _replace_if_matches(name, _LAST_THEN_FIRST, "$2 $1")
    split_name = _replace_if_matches(name, rf"\A{_RUN_TOGETHER}\z", "$1 $2")
    return F.when(last_word_is_name | name.contains(","), reordered_name).otherwise(
        split_name
    )
