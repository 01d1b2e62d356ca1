"""Parse the nine loosely typed feed columns into clean, typed fields."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import text
from forecourt.functions.casts import to_day, to_decimal, to_number
from forecourt.functions.conditions import any_of
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import split_by_bloom_filter
from forecourt.operators.picking import latest
from forecourt.operators.sizing import is_small
from forecourt.schemas import MONEY, SENT_ORDER, STAGING
from forecourt.sources.tables import read_table

MODEL_KEY = ("brand_name", "model_name", "gasoline_consumption")
NAME_COLUMNS = ("first_name", "last_name")
MEASURES = ("price", "discount", "sale_date")

# Rows that match on these fields describe the same purchase, regardless of their IDs.
PURCHASE_KEY = (*MODEL_KEY, "color_name", "phone", *MEASURES)
FIELDS = (*PURCHASE_KEY, "origin_country", *NAME_COLUMNS)

# Conditions under which a parsed row is incomplete and produces no sale.
MISSING_FIELD_CONDITIONS = {
    "no_brand": "brand_name IS NULL",
    "no_model": "model_name IS NULL",
    "no_color": "color_name IS NULL",
    "no_phone": "phone IS NULL",
}

# Matches parsed rows that have the buyer's full name and phone.
HAS_BUYER = "phone IS NOT NULL AND first_name <> '' AND last_name <> ''"

# Maps each feed column to its malformed-value flag.
MALFORMED_FLAGS = {
    "gasoline_consumption": "bad_consumption",
    "price": "bad_price",
    "date": "bad_date",
    "discount": "bad_discount",
}


@cache
def _typed_fields() -> tuple[Column, ...]:
    """Build the typed field expressions. Cached because this takes hundreds of JVM calls."""
    fields = {
        **text.split_car(F.col("auto")),
        **text.split_name(F.col("person_name")),
        "phone": text.clean_phone(F.col("phone")),
        "origin_country": F.col("brand_origin"),
        "gasoline_consumption": to_number(F.col("gasoline_consumption")),
        "price": to_decimal(F.col("price"), MONEY),
        "discount": to_number(
            F.coalesce(text.trim_to_null(F.col("discount")), F.lit("0"))
        ),
        "sale_date": to_day(F.col("date")),
        "_consumption_text": F.col("gasoline_consumption"),
        "_has_price": F.isnotnull("price"),
        "_has_date": F.isnotnull("date"),
    }
    return tuple(expression.alias(name) for name, expression in fields.items())


@cache
def _validation_flags() -> dict[str, Column]:
    raw = F.col("_consumption_text")
    has_consumption = raw.isNotNull() & ~text.is_blank(raw) & ~text.is_null_literal(raw)
    flags = {
        "bad_consumption": F.isnull("gasoline_consumption") & has_consumption,
        "bad_price": F.expr("price IS NULL AND _has_price"),
        "bad_date": F.expr("sale_date IS NULL AND _has_date"),
        "bad_discount": F.isnull("discount"),
    }
    has_bad_measure = flags["bad_price"] | flags["bad_date"] | flags["bad_discount"]
    is_malformed = flags["bad_consumption"] | has_bad_measure
    is_complete = ~F.expr(any_of(MISSING_FIELD_CONDITIONS.values()))
    return flags | {
        "bad_measure": has_bad_measure,
        "malformed": is_malformed,
        "complete": is_complete,
        "is_purchase": is_complete & ~is_malformed,
    }


def parse_feed(feed: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Parse each feed row into FIELDS and non-null validation flags, keeping `passthrough_columns`.

    Missing-value handling varies by column. A blank or literal `null` consumption indicates an
    electric car, and a null or blank discount defaults to 0, but a blank date or a literal `null`
    discount is malformed. Malformed values become null instead of failing the job. The flags are:

    - bad_consumption, bad_price, bad_date, bad_discount: that value is malformed.
    - bad_measure: the price, date or discount is malformed.
    - malformed: any of the four values is malformed.
    - complete: the row has a brand, a model, a color and a phone.
    - is_purchase: the row is complete and not malformed.
    """
    typed = feed.select(*passthrough_columns, *_typed_fields())
    return typed.withColumns(_validation_flags()).drop(
        "_consumption_text", "_has_price", "_has_date"
    )


def read_parsed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the staging table in `data_dir`, keeping its `id` column."""
    return parse_feed(read_table(spark, data_dir, STAGING), "id")


def distinct_purchases(parsed: DataFrame) -> DataFrame:
    """Return the valid purchases in `parsed`, deduplicated on PURCHASE_KEY."""
    return (
        filter_without_pushdown(parsed, "is_purchase").select(*PURCHASE_KEY).distinct()
    )


def latest_versions(arrivals: DataFrame) -> DataFrame:
    """Return the most recently sent message for each ID, dropping messages with a null ID."""
    return latest(arrivals.filter("id IS NOT NULL"), ["id"], SENT_ORDER)


def latest_stored_versions(arrivals: DataFrame) -> DataFrame:
    """Compute `latest_versions` for a table that is cheap to rescan, shuffling only possible duplicates."""
    if is_small(arrivals):
        return latest_versions(arrivals)
    messages = arrivals.filter("id IS NOT NULL")
    possible_duplicates, unique = split_by_bloom_filter(
        messages, messages.groupBy("id").count().filter("count > 1"), ["id"]
    )
    return latest_versions(possible_duplicates).unionByName(unique)


def get_uncorrected_rows(staging: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the staging rows whose ID does not appear in `arrivals`.

    When both tables are large, their IDs are joined first, so full rows are shuffled only if they
    may have a correction.
    """
    arrival_ids = arrivals.select("id").distinct()
    if is_small(staging):
        return staging.join(arrival_ids, "id", "left_anti")
    if is_small(arrivals):
        return staging.join(F.broadcast(arrival_ids), "id", "left_anti")
    corrected_ids = arrival_ids.join(staging, "id", "left_semi")
    candidates, unmatched = split_by_bloom_filter(staging, corrected_ids, ["id"])
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    flagged = candidates.join(
        arrival_ids.withColumn("_sent", F.lit(True)), "id", "left"
    )
    return flagged.filter("_sent IS NULL").drop("_sent").unionByName(unmatched)


def apply_arrivals(staging: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the staging rows after upserting the latest message for each ID."""
    upserts = STAGING.conform(latest_stored_versions(arrivals))
    return get_uncorrected_rows(staging, arrivals).unionByName(upserts)
