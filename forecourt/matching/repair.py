"""Repair the car and name fields that the load's naive split parses incorrectly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import names
from forecourt.functions.text import (
    after_prefix,
    first_word,
    is_null_literal,
    split_car,
    split_name,
    trim_to_null,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.picking import latest
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

CAR_PARTS = ("brand_name", "model_name", "color_name", "extras", "car_repaired")
NAME_PARTS = (
    "title",
    "first_name",
    "nickname",
    "last_name",
    "suffix",
    "business_name",
    "note",
    "name_repaired",
)

# Segments of an `auto` value after splitting on commas or semicolons.
_AUTO_SEGMENTS = ("car", "color", "extras")


def _clean_text(column: str) -> Column:
    """Normalize whitespace, returning null for blank text or a case-insensitive "null" literal."""
    return F.when(
        ~is_null_literal(F.col(column)), names.normalize_whitespace(F.col(column))
    )


def _match_key(text: Column) -> Column:
    """Build a join key that ignores case and spaces."""
    return F.lower(F.replace(text, F.lit(" "), F.lit("")))


def _canonical_spellings(
    dimension: DataFrame, columns: Sequence[str], lower_case: bool = False
) -> DataFrame:
    """Pick one `known` spelling of `columns` per match_key, by expected case and then sort order."""
    cleaned = dimension.select(
        *(_clean_text(column).alias(column) for column in columns)
    ).dropna()
    name = F.concat(*columns)
    spelling = F.struct(*columns)
    has_unexpected_case = (name == F.lower(name)) != lower_case
    canonical = F.min_by(spelling, F.struct(has_unexpected_case, *columns)).alias(
        "known"
    )
    return cleaned.groupBy(_match_key(name).alias("match_key")).agg(canonical)


def _with_canonical_spelling(
    df: DataFrame, column: str, spellings: DataFrame
) -> DataFrame:
    """Add known_<column> with the canonical spelling of `column`, or null if there is no match."""
    keyed = df.withColumn("match_key", _match_key(F.col(column)))
    joined = lookup_join(keyed, spellings, ["match_key"]).drop("match_key")
    return joined.withColumnRenamed("known", f"known_{column}")


def _match_known_affixes(df: DataFrame, spellings: DataFrame, side: str) -> DataFrame:
    """Find each `car` value's longest whole-word prefix ("head") or suffix ("tail") in `spellings`."""
    # A match cannot have more words than the longest known name has characters.
    max_key_length = spellings.agg(F.max(F.length("match_key"))).first()[0] or 1
    max_words = F.least(F.regexp_count("car", F.lit(" ")) + 1, F.lit(max_key_length))
    affix_expr = f"substring_index(car, ' ', {'count' if side == 'head' else '-count'}) AS {side}"
    cars = df.select("car").dropna().distinct()
    candidates = cars.withColumn("count", F.explode(F.sequence(F.lit(1), max_words)))
    matches = _with_canonical_spelling(
        candidates.selectExpr("car", affix_expr), side, spellings
    ).dropna()
    return latest(matches, ["car"], [F.length(side)])


def repair_cars(autos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse each `auto` value into CAR_PARTS using the stored catalog.

    The color follows a comma, with or without a space; failing that, it is the known color at the
    end of the text. The text before it is matched to the catalog, ignoring case and spaces. If there
    is no match, the brand is the longest known brand prefix, or else the first word, and the rest
    is the model. Known names use their canonical spelling; missing parts stay null.
    """
    catalog = lookup_join(warehouse.models, warehouse.brands, ["brand_id"], "inner")
    cars = _canonical_spellings(catalog, ["brand_name", "model_name"])
    brands = _canonical_spellings(warehouse.brands, ["brand_name"])
    colors = _canonical_spellings(warehouse.colors, ["color_name"], lower_case=True)

    segments = F.split(_clean_text("auto"), "[,;]", len(_AUTO_SEGMENTS))
    df = autos.withColumns(
        {
            name: trim_to_null(F.get(segments, i))
            for i, name in enumerate(_AUTO_SEGMENTS)
        }
    )
    df = lookup_join(
        df, _match_known_affixes(df.filter("color IS NULL"), colors, "tail"), ["car"]
    )
    car_without_color = F.expr(
        "left(car, length(car) - if(color IS NULL, zeroifnull(length(tail)), 0))"
    )
    df = df.withColumns(
        {"car": trim_to_null(car_without_color), "color": F.coalesce("color", "tail")}
    )
    df = materialize(_with_canonical_spelling(df, "color", colors))

    df = _with_canonical_spelling(
        lookup_join(df, _match_known_affixes(df, brands, "head"), ["car"]), "car", cars
    )
    brand = F.coalesce("head", first_word(F.col("car")))
    model = trim_to_null(after_prefix(F.col("car"), brand))
    parts = {
        "brand_name": F.coalesce(
            "known_car.brand_name", "known_head.brand_name", brand
        ),
        "model_name": F.coalesce("known_car.model_name", model),
        "color_name": F.coalesce("known_color.color_name", "color"),
    }
    is_repaired = _differs_from(split_car(F.col("auto")))
    return (
        df.withColumns(parts)
        .withColumn("car_repaired", is_repaired)
        .select("auto", *CAR_PARTS)
    )


def find_name_words(feed: DataFrame) -> DataFrame:
    """Return each ambiguous `word` that the feed uses as a plain name more than half the time.

    Each distinct person_name counts once, so a fleet buyer's many rows do not bias the result.
    """
    name = F.col("name")
    cleaned = feed.select(_clean_text("person_name").alias("name"))
    occurrences = cleaned.withColumn(
        "word", F.explode(names.extract_ambiguous_words(name))
    ).distinct()
    name_rates = occurrences.groupBy("word").agg(
        F.avg(names.is_unambiguous_first_last(name).cast("int")).alias("share")
    )
    return materialize(name_rates.filter("share > 0.5").select("word"))


def with_name_parts(df: DataFrame, name_words: DataFrame | None = None) -> DataFrame:
    """Add the NAME_PARTS parsed from person_name. Businesses get a business_name and no personal names.

    A final word found in `name_words`, which defaults to `find_name_words(df)`, is not treated as a
    suffix, a business keyword or two concatenated names.
    """
    name_words = find_name_words(df) if name_words is None else name_words
    raw_name = F.col("person_name")
    name = F.col("_name")
    ends_in_name = F.isnotnull("_known")
    with_last_word = df.withColumn(
        "_end", F.substring_index(_clean_text("person_name"), " ", -1)
    )
    parsed = (
        lookup_join(
            with_last_word,
            name_words.selectExpr("word AS _end", "true AS _known"),
            ["_end"],
        )
        .withColumn("_plain", F.when(names.is_simple_name(raw_name), raw_name))
        .withColumn("_name", F.when(F.isnull("_plain"), _clean_text("person_name")))
        .withColumn("note", names.note(name))
        .withColumn(
            "_name",
            F.expr("rtrim(left(_name, length(_name) - zeroifnull(length(note))))"),
        )
        .withColumns(names.extract_name_extras(name, ends_in_name))
        .withColumn("business_name", F.expr("if(is_business, _name, NULL)"))
        .withColumn("_name", F.when(~F.col("is_business"), name))
        .withColumn("_name", names.strip_name_extras(name, ends_in_name))
        .withColumn(
            "_name",
            F.coalesce("_plain", names.normalize_name_order(name, ends_in_name)),
        )
        .withColumns(split_name(name))
        .withColumn("last_name", trim_to_null(F.col("last_name")))
        .withColumn("name_repaired", _differs_from(split_name(raw_name)))
    )
    return parsed.select(*df.columns, *NAME_PARTS)


def _differs_from(naive_parts: Mapping[str, Column]) -> Column:
    return F.array(*naive_parts) != F.array(*naive_parts.values())


def repair_feed(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add CAR_PARTS and NAME_PARTS to a feed with `auto` and person_name columns.

    car_repaired and name_repaired flag results that differ from the load's parsing. Car values
    repeat, so each distinct value is matched against the catalog only once.
    """
    autos = materialize(feed.select("auto").distinct())
    cars = materialize(repair_cars(autos, warehouse))
    with_cars = lookup_join(feed, cars, ["auto"], null_safe=["auto"])
    return with_name_parts(with_cars, find_name_words(feed))
