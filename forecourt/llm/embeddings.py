"""Clusters near-duplicate vectors by cosine similarity using spherical-cap filters.

1. Identical vectors are deduplicated into a single weighted point.
2. Each point is list-decoded to the filters it passes, and points are joined on filter key.
3. Points within half the threshold angle of a centroid form a ball. The triangle inequality
   guarantees they are all linked, so a dense cluster of any size needs no pairwise comparisons.
4. Points in different balls that share a filter are compared in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import to_list_array, flatten_lists, get_run_positions
from forecourt.llm.buckets import (
    TILE_KEYS,
    get_tile_pairs,
    find_shared_buckets,
    assign_tiles,
)
from forecourt.llm.hashing import mix64
from forecourt.llm.identity import deduplicate_by_key, remap_components
from forecourt.llm.product_codes import product_code, unit
from forecourt.llm.workers import prepare_workers
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import keeping_result, materialize

_DECODE_BATCH_SIZE = 256
# Allows for rounding in unit-vector dot products, so pairs exactly at the threshold are linked.
_ROUNDING_TOLERANCE = 1e-15


@dataclass(frozen=True)
class CapFilters:
    """Settings for linking vectors that share a filter and have cosine similarity >= `threshold`.

    Each vector passes at least `filters` filters in each of `codes` independent codes. The defaults
    are tuned for 0.98; a lower threshold needs more codes. `block_rows` only affects how the work
    is partitioned.
    """

    threshold: float = 0.98
    codes: int = 8
    filters: int = 4
    block_rows: int = 1024

    def passed(self, vectors: pa.Array, spaces: np.ndarray) -> pa.ListArray:
        """Return the keys of the filters each vector passes. Different `spaces` share no keys."""
        matrix = _to_unit_matrix(vectors)
        dimensions = flatten_lists(vectors)[1]
        keys, row_indices = [], []
        for dimension in np.unique(dimensions).tolist():
            rows = np.flatnonzero(dimensions == dimension)
            for seed in range(self.codes):
                code = product_code(dimension, self.filters, seed)
                filter_ids, counts = code.decode(matrix[rows, :dimension])
                keys.append(filter_ids * self.codes + seed)
                row_indices.append(np.repeat(rows, counts))
        keys = np.concatenate(keys)
        row_indices = np.concatenate(row_indices)
        keys = mix64(keys.view(np.uint64)).view(np.int64) ^ spaces[row_indices]
        return to_list_array(
            keys[np.argsort(row_indices)],
            np.bincount(row_indices, minlength=len(matrix)),
        )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix of L2-normalized rows, zero-padding shorter vectors."""
    values, sizes = flatten_lists(vectors)
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = values
    return unit(matrix)


def _with_vector_digest(vectors: DataFrame) -> DataFrame:
    """Return (id, vector, space, digest), with a null digest for rows that cannot be linked."""
    is_valid_expr = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    digest_expr = (
        "concat(hex(xxhash64(label, embedding)), ':', hex(xxhash64(embedding, label)))"
    )
    return vectors.selectExpr(
        "bigint(vec_id) AS id",
        "embedding AS vector",
        "xxhash64(label, size(embedding)) AS space",
        f"if({is_valid_expr}, {digest_expr}, NULL) AS digest",
    )


def _with_filters(points: DataFrame, cap_filters: CapFilters) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                filter_keys = cap_filters.passed(
                    chunk["vector"], chunk["space"].to_numpy()
                )
                yield chunk.append_column("filters", filter_keys)

    schema = points.withColumn("filters", F.lit(None).cast("array<long>")).schema
    return points.mapInArrow(decode_batches, schema).drop("space")


def _compute_pivot_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the mean direction of the points assigned to each pivot."""
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + pow(x, 2))) AS length"
    coordinates = assignments.selectExpr("*", norm_expr).selectExpr(
        "pivot", "length", "posexplode(vector)"
    )
    sums = coordinates.groupBy("pivot", "pos").agg(
        F.expr("sum(try_divide(col, length)) AS x")
    )
    return sums.groupBy("pivot").agg(
        F.expr("sort_array(collect_list((pos, x))).x AS centre")
    )


def _assign_balls(members: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Return (id, side, inside): each point with the smallest id and total weight of its ball.

    A point outside any ball gets its own id and weight.
    """

    @F.arrow_udf("boolean")
    def is_near(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        stacked = _to_unit_matrix(
            pa.chunked_array([vectors.cast(centroids.type), centroids])
        )
        cosines = np.einsum("ij,ij->i", *np.split(stacked, 2))
        return pa.array(cosines >= math.cos(math.acos(threshold) / 2) + 1e-12)

    pivots = members.groupBy("id").agg(
        F.expr("min_by(pivot, xxhash64(0, pivot)) AS pivot")
    )
    assignments = materialize(
        pivots.join(points.select("id", "weight", "vector"), "id")
    )
    ball = F.when(is_near("vector", "centre"), F.col("pivot")).alias("ball")
    memberships = lookup_join(
        assignments, _compute_pivot_centroids(assignments), ["pivot"], "inner"
    ).select("id", "weight", ball)
    memberships = materialize(memberships)
    balls = memberships.groupBy("ball").agg(
        F.min("id").alias("side"), F.sum("weight").alias("inside")
    )
    return lookup_join(memberships, materialize(balls), ["ball"]).selectExpr(
        "id", "coalesce(side, id) AS side", "coalesce(inside, weight) AS inside"
    )


def _share_smaller_filter(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that share a smaller filter key than this tile's and are counted there instead."""
    filters, sizes = flatten_lists(tile["filters"])
    is_smaller = filters < tile["bucket"][0].as_py()
    _, filter_idx, counts = np.unique(
        filters[is_smaller], return_inverse=True, return_counts=True
    )
    is_shared = counts[filter_idx] > 1
    incidence = np.zeros((len(tile), np.count_nonzero(counts > 1)), np.float32)
    incidence[
        get_run_positions(sizes)[0][is_smaller][is_shared],
        (np.cumsum(counts > 1) - 1)[filter_idx[is_shared]],
    ] = 1
    return incidence[left] @ incidence[right].T > 0


def _compare_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare the vectors in a tile and return (id, side, links, reaches) for each linked row.

    `links` is the total weight of the row's neighbours in this tile, and `reaches` identifies a
    ball in the same connected component.
    """
    left, right, is_candidate = get_tile_pairs(tile)
    vectors = _to_unit_matrix(tile["vector"])
    weights = tile["weight"].to_numpy()
    is_linked = is_candidate & (
        vectors[left] @ vectors[right].T >= threshold - _ROUNDING_TOLERANCE
    )
    if is_linked.any():
        is_linked &= ~_share_smaller_filter(tile, left, right)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_linked @ weights[right]
    link_counts[right] += weights[left] @ is_linked

    rows, columns = np.nonzero(is_linked)
    src = left[rows]
    dst = right[columns]
    root = np.arange(len(tile))
    while (root[src] != root[dst]).any():
        edge_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        root = root[root]
    result = {"id": tile["id"], "side": tile["side"], "links": link_counts}
    return pa.table({**result, "reaches": tile["side"].take(root)}).filter(
        link_counts > 0
    )


def _find_neighbourhoods(points: DataFrame, cap_filters: CapFilters) -> DataFrame:
    """Return (id, linked, component) for points that share a filter.

    The `linked` count includes the point's own weight.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile_vectors(tile, cap_filters.threshold)

    members = find_shared_buckets(points.selectExpr("explode(filters) AS bucket", "id"))
    balls = _assign_balls(members, points, cap_filters.threshold)
    ball_members = lookup_join(
        members.drop("pivot"), balls.drop("inside"), ["id"], "inner"
    )
    tiles = (
        assign_tiles(ball_members, cap_filters.block_rows)
        .join(points, "id")
        .groupBy(*TILE_KEYS)
    )
    matches = materialize(
        tiles.applyInArrow(compare_tile, "id long, side long, links long, reaches long")
    )

    cross_ball_counts = matches.groupBy("id").agg(F.sum("links").alias("outside"))
    link_counts = balls.join(cross_ball_counts, "id", "left").selectExpr(
        "id", "inside + coalesce(outside, 0) AS linked", "side AS component"
    )
    return remap_components(
        link_counts, connected_components(matches.select("side", "reaches"))
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, cap_filters: CapFilters = CapFilters()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each vector in (vec_id, embedding, label).

    Vectors with the same label and dimension are linked by double-precision cosine similarity.
    `n_links` counts direct neighbours, `component_id` is the smallest id in the connected
    component, and `kept` marks the vector with that id. There are no false positives. With the
    default filters, recall exceeds 99.9% at the threshold and is higher for more similar pairs.

    Rows are never linked if the label is null, or the vector is null, empty, zero or has a null or
    non-finite element. Rows with the same id are deduplicated to the first by label, then
    embedding. A row with a null id is kept, with no links and a null component.
    """
    prepare_workers(vectors.sparkSession)
    with keeping_result(vectors.sparkSession) as keep_result:
        rows = _with_vector_digest(
            deduplicate_by_key(vectors, "vec_id", ["label", "embedding"])
        )
        by_digest = rows.dropna(subset="digest").groupBy("digest")
        points = by_digest.agg(
            F.min("id").alias("id"),
            F.count("*").alias("weight"),
            F.first("space").alias("space"),
            F.first("vector").alias("vector"),
        )
        points = materialize(_with_filters(points, cap_filters))
        neighbourhoods = materialize(
            _find_neighbourhoods(points.drop("digest"), cap_filters)
        )
        components = lookup_join(
            points.select("digest", "id", "weight"), neighbourhoods, ["id"]
        ).selectExpr(
            "digest",
            "coalesce(linked, weight) AS linked",
            "coalesce(component, id) AS component",
        )
        return keep_result(
            lookup_join(rows.select("id", "digest"), components, ["digest"]).selectExpr(
                "id AS vec_id",
                "coalesce(linked - 1, 0) AS n_links",
                "coalesce(component, id) AS component_id",
                "coalesce(component = id, true) AS kept",
            )
        )
