"""Fuzzy string matching using equi-joins on blocking keys instead of all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hash_segments(
    df: DataFrame, num_segments: int, probes: Iterable[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per string and (number, longer, shift) probe, with a segment hash in `piece`.

    Each probe hashes what would be segment `number` of `num_segments` in an original string,
    assuming edits changed the length by `longer` and moved the segment by `shift` characters.
    """
    [column] = df.columns
    exploded = df.selectExpr(column, f"inline(array({', '.join(map(str, probes))}))")
    base_length = F.length(column) - F.col("longer")
    start, end = (
        F.floor(base_length * (F.col("number") + i) / num_segments).cast("int")
        for i in (0, 1)
    )
    segment_hash = F.xxhash64(
        base_length, "number", F.substr(column, start + F.col("shift") + 1, end - start)
    )
    return exploded.toDF(column, "number", "longer", "shift").select(
        column, segment_hash.alias("piece")
    )


def edit_distance_join(
    df: DataFrame, reference_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return (text, known, distance) for all pairs within `max_distance` edits.

    Both inputs must have a single column. Each reference string is split into max_distance + 1
    segments, so at least one stays intact, shifted by no more than the number of edits (Li, Deng,
    Wang and Feng, Pass-Join, VLDB 2012). Each input string therefore looks up a fixed number of
    substrings, and the edit distance is computed only for the resulting candidate pairs.
    """
    num_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    unshifted_probes = [(index, 0, 0) for index in range(num_segments)]
    # At least one intact segment has no more edits on each side than it has segments on that side.
    shifted_probes = [
        (index, length_diff, shift)
        for index, length_diff, shift in product(range(num_segments), offsets, offsets)
        if abs(shift) <= index and abs(length_diff - shift) <= max_distance - index
    ]
    return (
        _hash_segments(df.toDF("text"), num_segments, shifted_probes)
        .join(
            _hash_segments(reference_df.toDF("known"), num_segments, unshifted_probes),
            "piece",
        )
        .select(
            "text",
            "known",
            F.levenshtein("text", "known", max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def typo_keys(text: Column, num_segments: int = 20) -> Column:
    """Return a bounded array of blocking keys, each a hash of `text` with one part deleted.

    Strings share a key if they differ by one inserted, deleted or substituted character, or by one
    character moved up to two positions. Short strings delete each character in turn. Long strings
    delete overlapping segments, with boundaries computed for both their length and length - 1.
    """
    length = F.length(text)

    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(F.overlay(text, F.lit(""), position, F.lit(1)))

    def hash_without_segment(index: Column) -> Column:
        base_length = length - index % 2
        segment = F.floor(index / 2)
        start, end = (
            F.floor(base_length * (segment + i) / num_segments).cast("int")
            for i in (0, 1)
        )
        return F.xxhash64(
            base_length, F.left(text, start), F.right(text, base_length - end - 2)
        )

    char_keys = F.transform(F.sequence(F.lit(1), length + 1), hash_without_char)
    segment_keys = F.transform(
        F.sequence(F.lit(0), F.lit(2 * num_segments - 1)), hash_without_segment
    )
    # A string at the length threshold gets both key types, as a typo may shorten or lengthen it.
    key_arrays = F.array(
        F.when(length <= num_segments, char_keys),
        F.when(length >= num_segments, segment_keys),
    )
    return F.array_distinct(F.flatten(F.array_compact(key_arrays)))


def is_one_typo_apart(left: Column, right: Column) -> Column:
    """Check whether two unequal strings differ by exactly one typo, as defined by `typo_keys`.

    Compares only the suffixes from the first mismatch, because Spark's edit distance takes
    quadratic time even with a threshold.
    """

    def split_chars(text: Column) -> Column:
        return F.split(text, "")

    def is_single_typo_at(position: Column) -> Column:
        def suffixes_match(left_offset: int, right_offset: int) -> Column:
            return F.substr(left, position + left_offset) == F.substr(
                right, position + right_offset
            )

        left_chars, right_chars = (
            F.sort_array(split_chars(F.substr(t, position, F.lit(3))))
            for t in (left, right)
        )
        is_transposed = suffixes_match(3, 3) & (left_chars == right_chars)
        return (
            suffixes_match(1, 1)
            | suffixes_match(1, 0)
            | suffixes_match(0, 1)
            | is_transposed
        )

    char_matches = F.zip_with(
        split_chars(left), split_chars(right), lambda a, b: a.eqNullSafe(b)
    )
    return F.exists(
        F.array(F.array_position(char_matches, False).cast("int")), is_single_typo_at
    )
