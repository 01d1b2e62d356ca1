"""Partitions similarity search buckets into bounded-size tiles without materializing pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import materialize

TILE_KEYS = ["bucket", "low_block", "high_block"]


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return (bucket, id, pivot) for the `entries` (bucket, id) in buckets with multiple members.

    Buckets with identical members are deduplicated, keeping the lowest bucket ID. The pivot is the
    member with the minimum hash, so near-duplicates have few distinct pivots across their buckets.
    """
    id_hash = F.xxhash64(F.lit(0), "id")
    bucket_stats = entries.groupBy("bucket").agg(
        F.min_by("id", id_hash).alias("pivot"),
        F.count("*").alias("size"),
        F.bit_xor(id_hash).alias("members"),
    )
    by_members = bucket_stats.filter("size > 1").groupBy("pivot", "size", "members")
    pivots = materialize(
        by_members.agg(F.min("bucket").alias("bucket")).select("bucket", "pivot")
    )
    return materialize(lookup_join(entries, pivots, ["bucket"], "inner"))


def find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return (bucket, size, main, loose) for each bucket with more than one distinct `side`.

    `main` is the most frequent side, and `loose` is the number of members on other sides.
    """
    side_counts = members.groupBy("bucket", "side").count().groupBy("bucket")
    buckets = side_counts.agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "side")).alias("top")
    )
    stats = buckets.selectExpr(
        "bucket", "size", "top.side AS main", "size - top.count AS loose"
    )
    return materialize(stats.filter("loose > 0"))


def assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate `members` (bucket, id, side, ...) across tiles, adding `block` and `TILE_KEYS`.

    Each pair of bucket members with different `side` values is compared in exactly one tile (see
    `get_tile_pairs`). A bucket of up to `block_size` rows is a single tile. Larger buckets are
    hash-partitioned into blocks of about that size, and each tile covers a pair of blocks. Blocks
    of the main side are never paired with each other, so the cost of a large, already known
    cluster is linear in its size.
    """
    mixed_members = lookup_join(
        members, find_mixed_buckets(members), ["bucket"], "inner"
    ).selectExpr(
        "*",
        f"size > {block_size} AND side = main AS apart",
        f"ceil(loose / {block_size}) AS loose_blocks",
        f"if(size > {block_size}, ceil((size - loose) / {block_size}), 0) AS main_blocks",
    )
    block = "if(apart, loose_blocks + pmod(hash(id), main_blocks), pmod(hash(id), loose_blocks))"
    paired_blocks = "sequence(0, loose_blocks + if(apart, 0, main_blocks) - 1)"
    return mixed_members.selectExpr(
        "*", f"{block} AS block", f"explode({paired_blocks}) AS other"
    ).selectExpr(
        *members.columns,
        "block",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )


def get_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a boolean mask of the pairs to compare."""
    block = tile["block"].to_numpy()
    side = tile["side"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    pair_mask = side[left, None] != side[right]
    return left, right, np.triu(pair_mask) if low == high else pair_mask
