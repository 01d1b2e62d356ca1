"""Helpers for combining SQL predicate strings, such as the warehouse rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[str]) -> str:
    """Combine `conditions` with OR. The predicate is false if there are no conditions."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all `columns` are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def first_matching_label(conditions: Mapping[str, str]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")
