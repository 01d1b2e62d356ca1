"""Skew-aware dimension lookups, and joins between a batch and a much larger stored table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.sizing import is_small

# Hot keys are the most frequent keys in a sample. They only affect how rows are distributed across
# tasks, so missing one does not change the join result.
_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLES = 10
_MAX_HOT_KEYS = 1000

_SALT = "_salt"

# A shuffle hash join avoids sorting the large side but cannot spill. It is used only when this
# many shuffle partitions of the dimension together pass the size check.
_HASH_JOIN_HEADROOM = 4

# A Bloom filter of 2^20 64-bit words has a 1% false positive rate at 5 million keys.
_BLOOM_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 3


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: Collection[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `dimension` on the join keys `on`, adding the dimension's non-key columns.

    The dimension should have one or a few rows per key. `how` is left, inner, left_semi or
    left_anti. Null keys never match, except in the `null_safe` columns, where null matches null.

    A dimension that passes the size check is broadcast. Otherwise both sides are shuffled, and
    hot keys, such as a fleet buyer, are salted across all partitions. Hot keys are detected
    eagerly by sampling `df` or, if given, `keys_like`: a DataFrame with the same keys that is
    cheaper to scan.
    """
    if is_small(dimension):
        return join_on(df, F.broadcast(dimension), on, how, null_safe)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot_hashes := _hot_key_hashes(df if keys_like is None else keys_like, on):
        df, dimension = _salt_hot_keys(df, dimension, on, hot_hashes, num_partitions)
        on = [*on, _SALT]
    if is_small(dimension, share=_HASH_JOIN_HEADROOM / num_partitions):
        dimension = dimension.hint("shuffle_hash")
    return join_on(df, dimension, on, how, null_safe).drop(_SALT)


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: Collection[str],
) -> DataFrame:
    """Equi-join on same-named columns, using null-safe equality for those in `null_safe`."""
    right_keys = {key: f"_their_{key}" for key in on}
    conditions = (
        f"`{key}` {'<=>' if key in null_safe else '='} `{right_keys[key]}`"
        for key in on
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_keys.values())


def _key_hash(reference_df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes `keys`, cast to their `reference_df` types to match across tables."""
    casts = (
        f"try_cast(`{key}` AS {reference_df.schema[key].dataType.simpleString()})"
        for key in keys
    )
    return f"xxhash64({', '.join(casts)})"


def _hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    sampled = df.selectExpr(f"{_key_hash(df, keys)} AS key_hash").sample(
        _SAMPLE_FRACTION, seed=0
    )
    frequent = (
        sampled.groupBy("key_hash").count().filter(f"count >= {_MIN_HOT_KEY_SAMPLES}")
    )
    return [
        row.key_hash for row in frequent.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def _salt_hot_keys(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    num_salts: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of `df` and replicate their dimension rows for every salt value.

    The salt is derived from the input partition ID. Unlike a random salt it is stable across task
    retries, and unlike a row hash it also distributes exact duplicates.
    """
    is_hot = F.expr(
        f"{_key_hash(df, keys)} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return df.withColumn(_SALT, row_salt), dimension.withColumn(
        _SALT, F.explode(all_salts)
    )


def split_by_bloom_filter(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `stored` into rows that may match `batch` on the keys `on` and rows that cannot.

    The batch keys are broadcast as a Bloom filter whose size is independent of the key count, so
    a large stored table is split map-side, before any shuffle.
    """
    key_hash = _key_hash(stored, on)
    word_index = f"shiftrightunsigned({key_hash}, {64 - _BLOOM_WORD_INDEX_BITS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = batch.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _set")
    )
    probes = stored.selectExpr("*", f"{word_index} AS _word", f"{bit_mask} AS _bits")
    joined = probes.join(F.broadcast(bloom_filter), "_word", "left")
    might_contain = "_set & _bits = _bits"
    candidates = joined.filter(might_contain)
    unmatched = joined.filter(f"({might_contain}) IS NOT TRUE")
    return candidates.select(*stored.columns), unmatched.select(*stored.columns)


def apply_bloom_filter(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all `stored` rows that match `batch` on the keys `on`, plus any false positives."""
    return stored if is_small(stored) else split_by_bloom_filter(stored, batch, on)[0]


def distinct_anti_join(
    batch: DataFrame, stored: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct `batch` rows with no null-safe match in `stored` on the keys `on`.

    Batch rows that share a key must be exact duplicates. The batch and the prefiltered stored keys
    are aggregated together, which, unlike an anti join, collapses hot keys on either side before
    the shuffle.
    """
    stored_keys = apply_bloom_filter(stored.select(*on), batch, on)
    value_aggs = (F.any_value(c, True).alias(c) for c in batch.columns if c not in on)
    combined = batch.unionByName(
        stored_keys.withColumn("_held", F.lit(True)), allowMissingColumns=True
    )
    grouped = combined.groupBy(*on).agg(F.count("_held").alias("_held"), *value_aggs)
    return grouped.filter("_held = 0").select(*batch.columns)
