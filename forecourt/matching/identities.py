"""Customer entity resolution, needed because the load treats each phone as a separate customer.

Records with the same phone and name, allowing for a typo or a missing name part, are matched
deterministically. Records with different or missing phones are blocked by name and scored using
Fellegi and Sunter (1969): the match odds are multiplied by likelihood ratios for name, phone and
purchases. Each connected component of the match graph is one person.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.matching.spellings import (
    NAME_FIELDS,
    clean_customers,
    expand_name_variants,
)
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join, apply_bloom_filter
from forecourt.operators.similarity import is_one_typo_apart, typo_keys
from forecourt.operators.sizing import is_small
from forecourt.plans.feed import NAME_COLUMNS
from forecourt.session import run_concurrently
from forecourt.sources.scratch import keeping_result, materialize
from forecourt.sources.tables import union_by_name
from forecourt.warehouse import Warehouse

# Discount applied to the odds when names match only after correcting a typo.
_TYPO_WEIGHT = 0.3
# Smoothing pseudocount, so a name part that no other record has gets a nonzero frequency.
_UNSEEN_WEIGHT = 0.1
# A person rarely has more records than this, so further records with the name are other people.
_MAX_RECORDS_PER_PERSON = 4
# Length of the country or area prefix, and the probability that a new phone keeps it.
_AREA_DIGITS, _KEEPS_AREA = 3, 0.8
# Odds multiplier for phones that are one typo apart.
_PHONE_TYPO_LIKELIHOOD_RATIO = 1e6
# Lines on the same switchboard differ only in this many trailing digits.
_PHONE_SUFFIX_DIGITS = 3
# Fractions of a returning customer's purchases that repeat a brand or an exact model.
_LOYALTY_RATES = {"brand_id": 0.35, "model_id": 0.15}
# For names with up to this many records, phones are compared within a single row. More frequent
# names are distributed across tasks to avoid skew, with the same result.
_HOLDERS_IN_ONE_ROW = 2000


def _match_on_phone_and_name(name_variants: DataFrame) -> DataFrame:
    """Match each record to the lowest id with the same phone whose name is one of its variants.

    Relatives share a phone and a family name, so a record with a missing name part is matched only
    if the other records in its block agree on a single value for that part.
    """
    shared_phones = (
        name_variants.filter("own AND digits IS NOT NULL")
        .groupBy("digits")
        .count()
        .filter("count > 1")
    )
    blocks = lookup_join(
        name_variants, materialize(shared_phones), ["digits"], "left_semi"
    )
    for part in NAME_FIELDS:
        blocks = blocks.withColumn(f"by_{part}", F.explode(F.lit([True, False])))
    key_parts = (
        f"by_{part}, if(by_{part}, as_{part}.name, NULL)" for part in NAME_FIELDS
    )
    blocking_key = f"xxhash64({', '.join(key_parts)})"
    blocks = materialize(
        blocks.withColumn("block", F.expr(blocking_key)).drop("as_given", "as_family")
    )
    is_unambiguous = " AND ".join(
        f"(bool_or(by_{part}) OR min({part}) <=> max({part}))" for part in NAME_FIELDS
    )
    representatives = blocks.groupBy("digits", "block").agg(
        F.expr("min(if(own, customer_id, NULL)) AS other_id"),
        F.expr(f"count(*) > 1 AND {is_unambiguous} AS sure"),
    )
    matches = lookup_join(
        blocks, representatives.filter("sure"), ["digits", "block"], "inner"
    )
    return matches.filter("customer_id <> other_id").select("customer_id", "other_id")


def _with_name_odds(
    name_variants: DataFrame, size: int, phone_change_rate: float
) -> DataFrame:
    """Return the records for each shared name, with the match `odds` based on the name alone.

    The odds are the rate at which customers return with another phone, divided by the expected
    number of unrelated people with the name. `name` is a numeric id, cheaper to shuffle than text.
    """
    full_names = name_variants.withColumn(
        "name", F.expr("concat_ws(' ', as_given.name, '/', as_family.name)")
    )
    full_names = full_names.filter("name <> '/'")
    smoothed_counts = (
        f"coalesce(max(as_{part}.bearers) - 1 + {_UNSEEN_WEIGHT}D, {size})"
        for part in NAME_FIELDS
    )
    expected_collisions = f"greatest({' * '.join(smoothed_counts)} / {size}, count(*) - {_MAX_RECORDS_PER_PERSON})"
    shared_names = full_names.groupBy("name").agg(
        (phone_change_rate / F.expr(expected_collisions)).alias("odds"),
        F.expr("count(*) > 1 AND bool_or(own) AS shared"),
        (F.count("*") > _HOLDERS_IN_ONE_ROW).alias("crowded"),
    )
    shared_names = materialize(
        shared_names.filter("shared").withColumn("id", F.monotonically_increasing_id())
    )
    if not is_small(shared_names):
        full_names = apply_bloom_filter(full_names, shared_names, ["name"])
    candidates = lookup_join(full_names, shared_names, ["name"], "inner")
    odds = f"if(own, odds, odds * {_TYPO_WEIGHT} / doubt) AS odds"
    columns = ("id AS name", "crowded", "customer_id", "digits", "own", odds)
    return materialize(candidates.selectExpr(*columns))


def _block_by_attributes(profiles: DataFrame) -> DataFrame:
    """Return (customer_id, other_id, odds) for same-name pairs that could match on area and purchases.

    Records with a name are blocked by area, by each brand and model purchased, by both, and by name
    alone. A record enters a block if the block's maximum likelihood ratio could raise its odds to 1.
    Purchase evidence is bounded by the most informative shared brand or model, so every matching
    pair shares a block, and more common names are blocked on rarer attributes.
    """
    total_loyalty = sum(_LOYALTY_RATES.values())
    wildcard_key = "array((0L AS trait, 1D AS most))"
    area_key = f"array((xxhash64(profile.area) AS trait, {_KEEPS_AREA} / profile.share AS most))"
    key_arrays = (
        f"""transform(profile.{column}, choice -> (xxhash64('{column}', choice.{column}) AS trait,
            {1 - total_loyalty} + {total_loyalty} / size(profile.{column}) / choice.share AS most))"""
        for column in _LOYALTY_RATES
    )
    purchase_keys = (
        f"flatten(array_compact(array({wildcard_key}, {', '.join(key_arrays)})))"
    )
    exact_name_ids = F.collect_list(F.expr("if(own, customer_id, NULL)"))
    return (
        profiles.select("customer_id", "profile", F.inline("names"))
        .withColumn("area", F.expr(f"explode(concat({wildcard_key}, {area_key}))"))
        .withColumn("bought", F.expr(f"explode({purchase_keys})"))
        .filter("odds * area.most * bought.most >= 1")
        .withColumn("part", F.xxhash64("area.trait", "bought.trait"))
        .withColumn("written", exact_name_ids.over(Window.partitionBy("name", "part")))
        .withColumn("other_id", F.explode("written"))
        .filter("NOT own OR customer_id < other_id")
        .select("customer_id", "other_id", "odds")
    )


def _phone_blocking_keys(candidates: DataFrame) -> DataFrame:
    """Return (name, key, holder, in_run) for each phone typo key that same-name records may share.

    A name's phones are collected into one row so that keys that occur only once, as nearly all do,
    are never shuffled. A skewed name gets one row per phone prefix instead, and keeps all its keys.
    """
    phones = candidates.filter("digits IS NOT NULL").select(
        "name",
        "crowded",
        "digits",
        F.expr("(own, odds, customer_id, digits) AS holder"),
    )
    best_record = F.max("holder").alias("holder")
    partition_cols = ["name", "batch"]
    # Only skewed names can have enough records per phone to need pre-aggregation.
    pre_aggregated = (
        phones.filter("crowded").groupBy("name", "crowded", "digits").agg(best_record)
    )
    phone_groups = (
        union_by_name([phones.filter("NOT crowded"), pre_aggregated])
        .withColumn(
            "stem", F.expr(f"left(digits, length(digits) - {_PHONE_SUFFIX_DIGITS})")
        )
        .withColumn("batch", F.expr("if(crowded, stem, NULL)"))
        .repartition(*partition_cols)
        .groupBy(*partition_cols, "stem", "digits")
        .agg(best_record)
        .withColumn(
            "in_run", F.count("*").over(Window.partitionBy(*partition_cols, "stem")) > 2
        )
        .groupBy(*partition_cols)
        .agg(F.collect_list(F.struct("holder", "in_run")).alias("phone"))
    )
    return (
        phone_groups.withColumn(
            "keys", F.transform("phone", lambda phone: typo_keys(phone.holder.digits))
        )
        .withColumn("every", F.sort_array(F.flatten("keys")))
        .withColumn(
            "repeated", F.expr("filter(every, (key, at) -> key = get(every, at + 1))")
        )
        .select(*partition_cols, "repeated", F.inline(F.arrays_zip("phone", "keys")))
        .selectExpr(
            "name",
            "explode(if(batch IS NULL, array_intersect(keys, repeated), keys)) AS key",
            "phone.*",
        )
    )


def _block_by_phone(candidates: DataFrame) -> DataFrame:
    """Return (customer_id, other_id, odds, mistyped) for same-name pairs with phones one typo apart.

    Three or more phones under one name that differ only in their trailing digits are treated as a
    number range. Such a phone counts as a typo only if it shares a typo key with exactly one other.
    """
    keyed = materialize(
        _phone_blocking_keys(candidates)
        .withColumn("n", F.count("*").over(Window.partitionBy("name", "key")))
        .filter("n = 2 OR (n > 2 AND NOT in_run)")
        .select("name", "key", "holder")
    )
    return (
        keyed.toDF("name", "key", "a")
        .join(keyed.toDF("name", "key", "b"), ["name", "key"])
        .filter(
            F.expr("a < b AND b.own")
            & is_one_typo_apart(F.col("a.digits"), F.col("b.digits"))
        )
        .selectExpr(
            "a.customer_id", "b.customer_id AS other_id", "a.odds", "true AS mistyped"
        )
    )


def _generate_candidate_pairs(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return deduplicated (customer_id, other_id, odds, mistyped) pairs from both blocking passes."""
    pairs = union_by_name([_block_by_attributes(profiles), _block_by_phone(candidates)])
    grouped = pairs.groupBy("customer_id", "other_id")
    return grouped.agg(
        F.max("odds").alias("odds"), F.bool_or("mistyped").alias("mistyped")
    )


def _value_frequencies(rows: DataFrame, column: str) -> DataFrame:
    """Return each value of `column` with its relative frequency as `share`."""
    counts = materialize(rows.groupBy(column).count())
    total = counts.agg(F.sum("count")).first()[0]
    return counts.select(column, (F.col("count") / F.lit(total)).alias("share"))


def _build_profiles(
    records: DataFrame, warehouse: Warehouse, candidates: DataFrame
) -> DataFrame:
    """Return the `names` and `profile` of each customer in `candidates`.

    A profile holds the phone's area prefix and the brands and models purchased, each with its
    relative frequency among all customers or purchases.
    """
    phones = records.selectExpr(
        "customer_id", "digits", f"left(digits, {_AREA_DIGITS}) AS area"
    )
    sales = warehouse.sales.select("customer_id", "model_id").dropna().distinct()
    sales = materialize(
        lookup_join(
            sales, warehouse.models.select("model_id", "brand_id"), ["model_id"]
        )
    )

    area_frequencies, *purchase_frequencies = run_concurrently(
        records.sparkSession,
        partial(_value_frequencies, phones, "area"),
        *(partial(_value_frequencies, sales, column) for column in _LOYALTY_RATES),
    )
    # Repartition first: a customer has at most one row per model, and ids shuffle faster than arrays.
    purchases = sales.repartition("customer_id")
    for column, frequencies in zip(_LOYALTY_RATES, purchase_frequencies):
        value_with_share = F.when(F.isnotnull(column), F.struct(column, "share"))
        purchases = lookup_join(purchases, frequencies, [column], keys_like=sales)
        purchases = purchases.withColumn(column, value_with_share).drop("share")
    purchase_aggs = (
        F.when(F.count(c) > 0, F.collect_set(c)).alias(c) for c in _LOYALTY_RATES
    )

    names_agg = F.collect_list(F.struct("name", "own", "odds")).alias("names")
    profiles = (
        candidates.repartition("customer_id").groupBy("customer_id").agg(names_agg)
    )
    for attributes in (
        lookup_join(phones, area_frequencies, ["area"], "inner"),
        purchases.groupBy("customer_id").agg(*purchase_aggs),
    ):
        profiles = profiles.join(attributes, "customer_id", "left")
    profile = F.struct("digits", "area", "share", *_LOYALTY_RATES)
    return materialize(
        profiles.select("customer_id", "names", profile.alias("profile"))
    )


def _phone_likelihood_ratio() -> Column:
    return F.expr(f"""CASE WHEN mistyped THEN {_PHONE_TYPO_LIKELIHOOD_RATIO}
                 WHEN a.area = b.area THEN {_KEEPS_AREA} / a.share
                 WHEN a.area <> b.area THEN (1 - {_KEEPS_AREA}) / (1 - least(a.share, b.share))
                 ELSE 1 END""")


def _purchase_likelihood_ratio() -> Column:
    """Score shared brands and models, favoring rare ones and customers with few distinct cars."""
    terms = (
        f"""{loyalty_rate} / size(a.{column}) / size(b.{column}) * aggregate(
            array_intersect(a.{column}, b.{column}), 0D, (total, both) -> total + 1 / both.share)"""
        for column, loyalty_rate in _LOYALTY_RATES.items()
    )
    ratio = f"{1 - sum(_LOYALTY_RATES.values())} + {' + '.join(terms)}"
    return F.expr(f"if(a.brand_id IS NULL OR b.brand_id IS NULL, 1, {ratio})")


def _match_across_phones(
    name_variants: DataFrame, warehouse: Warehouse, phone_change_rate: float
) -> DataFrame:
    """Return the candidate pairs with different or missing phones whose match odds are at least 1."""
    records = name_variants.filter("own")
    candidates = _with_name_odds(
        name_variants, max(records.count(), 1), phone_change_rate
    )
    profiles = _build_profiles(records, warehouse, candidates)
    pairs = materialize(_generate_candidate_pairs(candidates, profiles))
    paired_ids = pairs.selectExpr(
        "explode(array(customer_id, other_id)) AS customer_id"
    )
    profiles = apply_bloom_filter(profiles.drop("names"), paired_ids, ["customer_id"])
    return (
        pairs.join(profiles.toDF("customer_id", "a"), "customer_id")
        .join(profiles.toDF("other_id", "b"), "other_id")
        .filter("(a.digits = b.digits) IS NOT TRUE")
        .filter(
            F.col("odds") * _phone_likelihood_ratio() * _purchase_likelihood_ratio()
            >= 1
        )
        .select("customer_id", "other_id")
    )


def match_customers(
    warehouse: Warehouse, phone_change_rate: float = 0.015
) -> DataFrame:
    """Return every stored customer with person_id, the lowest customer_id of the same person.

    record_count is the number of records for that person. same_phone and other_phone indicate how
    the record was matched. `phone_change_rate` is the fraction of records whose person also has a
    record with another phone; raising it improves recall but adds false matches on shared names.
    """
    spark = warehouse.customers.sparkSession
    with keeping_result(spark) as keep_result:
        name_variants = materialize(
            expand_name_variants(materialize(clean_customers(warehouse.customers)))
        )
        same_phone_matches, cross_phone_matches = run_concurrently(
            spark,
            lambda: _match_on_phone_and_name(name_variants),
            lambda: _match_across_phones(name_variants, warehouse, phone_change_rate),
        )
        edges = same_phone_matches.selectExpr("*", "true AS same").union(
            cross_phone_matches.selectExpr("*", "false")
        )
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr(
            "explode(array(customer_id, other_id)) AS node", "same"
        )
        match_flags = endpoints.groupBy("node").agg(
            F.expr("bool_or(same) AS same_phone"),
            F.expr("bool_or(NOT same) AS other_phone"),
        )
        components = keep_result(
            connected_components(edges.drop("same")).join(match_flags, "node")
        )
    return warehouse.customers.join(
        components, F.expr("customer_id = node"), "left"
    ).selectExpr(
        "customer_id",
        *NAME_COLUMNS,
        "phone",
        "coalesce(component, customer_id) AS person_id",
        "coalesce(size, 1) AS record_count",
        "same_phone IS TRUE AS same_phone",
        "other_phone IS TRUE AS other_phone",
    )
