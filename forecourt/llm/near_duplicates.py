"""Groups near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative with a SetSketch.
2. LSH banding of the sketch registers assigns similar sets to the same buckets.
3. Each member is compared with its bucket's pivot, which resolves most groups in linear time.
4. If a bucket still contains several groups, their members are compared in bounded tiles.

Each comparison first estimates the similarity from the sketches, then verifies it on the full
shingle sets. Bucket sizes are not capped, and a group's full set of pairs is never materialized.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import set_sketch
from forecourt.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    iter_slices_by_bytes,
    get_text_buffers,
)
from forecourt.llm.buckets import (
    TILE_KEYS,
    get_tile_pairs,
    find_mixed_buckets,
    find_shared_buckets,
    assign_tiles,
)
from forecourt.llm.hashing import WHITE_SPACE, hash_ngrams, hash_tokens
from forecourt.llm.identity import deduplicate_by_key, remap_components
from forecourt.llm.workers import prepare_workers
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import keeping_result, materialize

_WORD_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
_ROUNDING_TOLERANCE = 1e-9

# These limit memory use per task and do not affect results.
_PAIR_BATCH_SIZE = 1024
_TEXT_CACHE_BYTES = 2 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= `threshold`.

    `words` is the shingle size. Words are split on ASCII whitespace, with A-Z lowercased. A text
    with fewer words forms a single shingle. `block_rows` only affects how work is partitioned.
    """

    words: int = 5
    threshold: float = 0.8
    block_rows: int = 256

    def shingles(self, text: str) -> set[bytes]:
        """Return the full shingle set of a text."""
        words = text.encode().lower().split()
        width = min(self.words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(width)))))

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in a flat array, and per-text counts."""
        tokens, sizes = hash_tokens(pc.ascii_lower(texts), _WORD_CLASSES)
        hashes, counts = hash_ngrams(tokens, sizes, self.words)
        offsets = sizes_to_offsets(counts)
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return hashes[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))


def _decode_registers(column: pa.Array) -> np.ndarray:
    return get_text_buffers(column)[0].view("<u2").reshape(-1, set_sketch.NUM_REGISTERS)


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (id, n, digest, registers): the size, digest and sketch of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices_by_bytes(batch["text"]):
                hashes, sizes = config.hashed_shingles(batch["text"][chunk])
                hash_sets = np.split(hashes, np.cumsum(sizes[:-1]))
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk],
                        "n": sizes,
                        "digest": [
                            hashlib.blake2b(hash_set, digest_size=16).digest()
                            for hash_set in hash_sets
                        ],
                        "registers": [
                            row.tobytes() for row in set_sketch.sketch(hashes, sizes)
                        ],
                    }
                )

    return texts.mapInArrow(
        sketch_batches, "id long, n long, digest binary, registers binary"
    )


def _explode_band_keys(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    width = set_sketch.band_width(config.threshold)

    @F.arrow_udf("array<long>")
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        keys = set_sketch.band_keys(_decode_registers(registers), width)
        return to_list_array(keys.ravel(), np.full(*keys.shape))

    return sketches.select(
        F.explode(compute_band_keys("registers")).alias("bucket"), "id"
    )


def _find_candidate_pairs(
    tile: pa.Table, config: SimilarityConfig, banded: bool
) -> pa.Table:
    """Return the tile's rows that are in a candidate pair, each with the ids to compare it with.

    If `banded` is set, a pair is only considered in the first band where its sketches match.
    """
    left, right, pair_mask = get_tile_pairs(tile)
    sizes = tile["n"].to_numpy()
    shared_counts = tile["shared"].to_numpy()
    min_similarity = config.threshold - _ROUNDING_TOLERANCE
    max_overlap = np.minimum(shared_counts[left, None], shared_counts[right])
    can_match = max_overlap >= min_similarity * (
        sizes[left, None] + sizes[right] - max_overlap
    )
    rows, columns = np.nonzero(pair_mask & can_match)
    left_idx, right_idx = left[rows], right[columns]

    registers = _decode_registers(tile["registers"].combine_chunks())
    width = set_sketch.band_width(config.threshold)
    is_candidate = np.zeros(len(left_idx), bool)
    for pairs in np.array_split(
        np.arange(len(left_idx)), len(left_idx) // _PAIR_BATCH_SIZE + 1
    ):
        if banded:
            register_matches = registers[left_idx[pairs]] == registers[right_idx[pairs]]
            first_band = (
                set_sketch.split_into_bands(register_matches, width)
                .all(axis=2)
                .argmax(axis=1)
            )
            pairs = pairs[
                first_band == set_sketch.get_band_index(tile["bucket"][0].as_py())
            ]
        a, b = left_idx[pairs], right_idx[pairs]
        _, upper_bound = set_sketch.estimate_jaccard(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        is_candidate[pairs] = upper_bound >= min_similarity
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]

    candidate_ids = to_list_array(
        tile["id"].to_numpy()[right_idx], np.bincount(left_idx, minlength=len(tile))
    )
    with_candidates = tile.select([*TILE_KEYS, "id", "component"]).append_column(
        "partners", candidate_ids
    )
    return with_candidates.take(np.union1d(left_idx, right_idx))


def _verify_candidate_pairs(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return links (a, b) between components, verified by exact Jaccard similarity.

    Pairs that are already in the same component are skipped.
    """
    threshold = Fraction(str(config.threshold))
    id_to_row = {id_: row for row, id_ in enumerate(tile["id"].to_pylist())}
    components = tile["component"].to_numpy().copy()
    cache_size = max(2, _TEXT_CACHE_BYTES * len(tile) // tile["text"].nbytes)
    get_shingles = lru_cache(cache_size)(
        lambda row: config.shingles(tile["text"][row].as_py())
    )
    links = {"a": [], "b": []}
    for row, candidate_ids in enumerate(tile["partners"].to_pylist()):
        for other in map(id_to_row.get, candidate_ids):
            if components[row] == components[other]:
                continue
            overlap = len(get_shingles(row) & get_shingles(other))
            if overlap >= threshold * (
                len(get_shingles(row)) + len(get_shingles(other)) - overlap
            ):
                links["a"].append(components[row])
                links["b"].append(components[other])
                components[components == components[other]] = components[row]
    return pa.table(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _find_links(
    tiled: DataFrame, texts: DataFrame, config: SimilarityConfig, banded: bool
) -> DataFrame:
    """Compare sketches within each tile, then join texts to the candidates only and verify them."""

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_candidate_pairs(tile, config, banded)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, config)

    base_schema = ", ".join(f"{name} long" for name in (*TILE_KEYS, "id", "component"))
    candidates = tiled.groupBy(*TILE_KEYS).applyInArrow(
        find_candidates, f"{base_schema}, partners array<long>"
    )
    with_texts = candidates.join(texts.select("id", "text"), "id")
    return materialize(
        with_texts.groupBy(*TILE_KEYS).applyInArrow(verify_candidates, "a long, b long")
    )


def _find_pivot_links(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pivot_groups = members.selectExpr(
        "pivot AS bucket", "id", "int(id = pivot) AS side", "id AS component"
    ).distinct()
    sketches = candidates.selectExpr("id", "n", "n AS shared", "registers")
    tiled = assign_tiles(pivot_groups, config.block_rows).join(sketches, "id")
    return _find_links(tiled, candidates, config, banded=False)


def _count_shared_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (id, shared): the number of each text's shingles that occur in another component.

    This is an exact upper bound on any cross-component intersection. It prunes pages that share
    buckets only because of a common template, without comparing them pairwise.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        hashed_chunks = (
            config.hashed_shingles(batch[chunk])
            for chunk in iter_slices_by_bytes(batch)
        )
        return pa.concat_arrays(
            [
                to_list_array(hashes.view(np.int64), sizes)
                for hashes, sizes in hashed_chunks
            ]
        )

    shingles = materialize(
        texts.select(
            "id", "component", F.explode(hash_shingles("text")).alias("shingle")
        )
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("wide")
    )
    shared_shingles = lookup_join(
        shingles, materialize(shared_flags.filter("wide")), ["shingle"], "left_semi"
    )
    return shared_shingles.groupBy("id").agg(F.count("*").alias("shared"))


def _find_remaining_links(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find cross-component links between `members` (bucket, id, component) that share a bucket."""
    members = members.withColumn("side", F.col("component"))
    unresolved = materialize(
        lookup_join(members, find_mixed_buckets(members), ["bucket"], "left_semi")
    )
    texts = lookup_join(
        candidates, unresolved.select("id", "component").distinct(), ["id"], "inner"
    )
    with_counts = _count_shared_shingles(texts, config).join(
        candidates.drop("text"), "id"
    )
    eligible_docs = materialize(
        with_counts.filter(f"shared >= {config.threshold - _ROUNDING_TOLERANCE} * n")
    )
    eligible_members = lookup_join(
        unresolved, eligible_docs.select("id"), ["id"], "left_semi"
    )
    tiled = assign_tiles(eligible_members, config.block_rows).join(eligible_docs, "id")
    return _find_links(tiled, candidates, config, banded=True)


def _compute_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = docs.selectExpr("bigint(doc_id) AS id", "make_valid_utf8(text) AS text")
    with keeping_result(docs.sparkSession) as keep_result:
        sketches = materialize(_build_sketches(texts, config))
        by_digest = sketches.filter("n > 0").groupBy("digest")
        duplicate_sets = by_digest.agg(
            F.min("id").alias("first"), F.count("id").alias("copies")
        )
        duplicate_sets = materialize(duplicate_sets.filter("copies > 1").drop("copies"))
        with_representative = lookup_join(
            sketches, duplicate_sets, ["digest"]
        ).withColumn("first", F.expr("if(first < id, first, id)"))

        representatives = materialize(
            with_representative.filter("id = first AND n > 0").drop("digest", "first")
        )
        members = find_shared_buckets(_explode_band_keys(representatives, config))
        ids = materialize(members.select("id").distinct())
        candidate_sketches = lookup_join(representatives, ids, ["id"], "left_semi")
        candidates = materialize(
            candidate_sketches.join(lookup_join(texts, ids, ["id"], "left_semi"), "id")
        )

        pivot_components = connected_components(
            _find_pivot_links(members, candidates, config)
        )
        non_pivots = members.filter("id <> pivot").selectExpr(
            "bucket", "id", "id AS component"
        )
        non_pivots = remap_components(non_pivots, pivot_components)
        merged_components = connected_components(
            _find_remaining_links(non_pivots, candidates, config)
        )
        assignments = with_representative.selectExpr("id", "n", "first AS component")
        assignments = remap_components(
            remap_components(assignments, pivot_components), merged_components
        )
        return keep_result(
            assignments.selectExpr(
                "id AS doc_id",
                "n AS n_shingles",
                "component AS component_id",
                "id <=> component AS kept",
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each document in `docs` (doc_id, text).

    `component_id` is the smallest doc_id in the connected component, and that document is marked
    `kept`. Every link is verified exactly. The false negative rate is about 1 in 100,000 for pairs
    exactly at the threshold, and far lower for more similar pairs.

    Texts that are null or contain no words are never linked. Rows with the same id are deduplicated
    to the one with the minimum text. Rows with a null id are kept, with a null component. Invalid
    UTF-8 bytes are treated as U+FFFD.
    """
    return _compute_duplicate_groups(
        deduplicate_by_key(docs, "doc_id", ["text"]), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row of `docs`, with all columns, per group from `find_near_duplicate_groups`."""
    docs = deduplicate_by_key(docs, "doc_id", ["text"])
    duplicate_ids = (
        _compute_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("doc"), "doc_id")
    return lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("doc.*")
