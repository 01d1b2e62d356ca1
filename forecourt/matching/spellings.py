"""Normalize customer names and generate spelling variants for fuzzy matching."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import dial_digits, split_name
from forecourt.matching.repair import with_name_parts
from forecourt.operators.joins import lookup_join
from forecourt.operators.similarity import is_one_typo_apart, typo_keys
from forecourt.plans.feed import NAME_COLUMNS
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize

NAME_FIELDS = ("given", "family")

# Below this length, a one-letter difference (Li vs. Lu) means a different name rather than a typo.
_MIN_FUZZY_MATCH_LENGTH = 4


def _normalize_name(text: Column) -> Column:
    """Lowercase a name and strip spaces and punctuation, returning null if the result is empty."""
    return F.nullif(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")), F.lit(""))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Return each customer's phone digits and given and family names without titles, suffixes or notes.

    A business's first word is used as its given name. `called` is the first part of a hyphenated
    given name, which the customer may use as a short form.
    """
    parsed = with_name_parts(
        customers.select(
            "customer_id",
            dial_digits(F.col("phone")).alias("digits"),
            F.concat_ws(" ", *NAME_COLUMNS).alias("person_name"),
            F.expr("coalesce(trim(first_name), '') = '' AS lacks_given"),
        )
    )
    business_parts = split_name(F.col("business_name"))
    parsed = parsed.withColumns(
        {part: F.coalesce(business_parts[part], part) for part in NAME_COLUMNS}
    )
    given = F.expr("if(lacks_given, NULL, first_name)")
    family = F.expr("if(lacks_given, concat_ws('', first_name, last_name), last_name)")
    return parsed.select(
        "customer_id",
        "digits",
        _normalize_name(given).alias("given"),
        _normalize_name(F.substring_index(given, "-", 1)).alias("called"),
        _normalize_name(family).alias("family"),
    )


def _are_distinct_given_names() -> Column:
    """Check whether given names differ only in a final vowel (Mario, Maria) or are both common.

    These are not treated as typos, because relatives can match on every other field.
    """
    stems = [
        F.regexp_replace(column, r"[aeio]\z", "") for column in ("spelling", "meant")
    ]
    return (stems[0] == stems[1]) | F.expr(
        "bearers > 3 AND 10 * bearers > their_bearers"
    )


def _build_name_vocabulary(records: DataFrame, part: str) -> DataFrame:
    """Return each spelling of a name part with its count and more frequent candidate corrections."""
    counts = records.groupBy(F.col(part).alias("spelling")).agg(
        F.count("*").alias("bearers")
    )
    counts = materialize(counts.dropna())
    keyed = counts.withColumn("key", F.explode(typo_keys(F.col("spelling"))))
    typos = (
        keyed.join(keyed.toDF("meant", "their_bearers", "key"), "key")
        .filter(
            "bearers < their_bearers OR (bearers = their_bearers AND spelling < meant)"
        )
        .filter(
            f"greatest(length(spelling), length(meant)) >= {_MIN_FUZZY_MATCH_LENGTH}"
        )
        .filter(is_one_typo_apart(F.col("spelling"), F.col("meant")))
    )
    if part == "given":
        typos = typos.filter(~_are_distinct_given_names())
    corrections = F.expr(
        "collect_set((meant AS name, their_bearers AS bearers)) AS meant"
    )
    vocabulary = counts.join(
        typos.groupBy("spelling").agg(corrections), "spelling", "left"
    ).selectExpr(
        f"spelling AS {part}",
        f"bearers AS {part}_bearers",
        f"coalesce(meant, array()) AS {part}_meant",
    )
    return materialize(vocabulary)


def expand_name_variants(records: DataFrame) -> DataFrame:
    """Expand each `clean_customers` record into its original name, short form and one-typo variants.

    `as_given` and `as_family` hold the variant's name parts, each with its record count. `own` flags
    the original name. `doubt` counts the records with the suspected misspelling; the higher it is,
    the less likely that spelling is a typo.
    """
    jobs = (partial(_build_name_vocabulary, records, part) for part in NAME_FIELDS)
    enriched = records
    for part, vocabulary in zip(
        NAME_FIELDS, run_concurrently(records.sparkSession, *jobs)
    ):
        enriched = lookup_join(enriched, vocabulary, [part], keys_like=records)

    given, family = (
        f"({part} AS name, {part}_bearers AS bearers)" for part in NAME_FIELDS
    )
    short_given = "(called AS name, CAST(NULL AS BIGINT) AS bearers)"

    def build_variant(given_expr: str, family_expr: str, penalty_expr: str) -> str:
        return f"({given_expr} AS as_given, {family_expr} AS as_family, {penalty_expr} AS doubt)"

    variant_arrays = (
        f"array({build_variant(given, family, '0L')})",
        f"if(called <> given, array({build_variant(short_given, family, 'given_bearers')}), NULL)",
        f"transform(given_meant, meant -> {build_variant('meant', family, 'given_bearers')})",
        f"transform(family_meant, meant -> {build_variant(given, 'meant', 'family_bearers')})",
    )
    variants_expr = f"inline(array_distinct(flatten(array_compact(array({', '.join(variant_arrays)})))))"
    variants = enriched.selectExpr("customer_id", "digits", *NAME_FIELDS, variants_expr)
    return variants.withColumn("own", F.col("doubt") == 0)
