"""Tests for set sketches, tiling and near-duplicate detection against exact brute-force results."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import set_sketch
from forecourt.llm.buckets import TILE_KEYS, get_tile_pairs, assign_tiles
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_components,
    with_clashing_columns,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows
from tests.support import settings as session_settings


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def sketch_sets(*sets):
    return set_sketch.sketch(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé\x00 \n\x0b\xa0", max_size=40), min_size=1))
def test_hashed_shingle_counts_match_exact_counts(texts):
    _, sizes = SimilarityConfig(words=3).hashed_shingles(pa.array(texts, pa.string()))
    assert sizes.tolist() == [len(shingles(text, 3)) for text in texts]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 300_000, np.uint64)
    for size, split in [(2, 1), (50, 20), (300_000, 7)]:
        left, right, union = sketch_sets(
            elements[:split], elements[split:size], elements[:size]
        )
        assert (set_sketch.merge(left, right) == union).all()


@pytest.mark.parametrize(
    ("common", "own"), [(170, (15, 15)), (17, (3, 0)), (100, (50, 250))]
)
def test_jaccard_estimate_is_accurate_and_upper_bound_holds(common, own):
    unions = np.random.default_rng(1).integers(
        0, 2**64, (300, common + sum(own)), np.uint64
    )
    left = sketch_sets(*unions[:, : common + own[0]])
    right = sketch_sets(*unions[:, own[0] :])
    sizes = (np.full(300, common + n_exclusive) for n_exclusive in own)
    estimate, upper_bound = set_sketch.estimate_jaccard(left, right, *sizes)
    exact_jaccard = common / unions.shape[1]
    assert abs(estimate.mean() - exact_jaccard) < 0.01 and estimate.std() < 0.03
    assert (
        exact_jaccard <= upper_bound.min() and upper_bound.max() < exact_jaccard + 0.2
    )


def test_cross_side_pairs_are_generated_once_in_bounded_tiles(spark):
    members = [(1, n, max(n, 600)) for n in range(640)] + [
        (2, n, n % 2) for n in range(5)
    ]
    members += [(3, n, 0) for n in range(300)]
    tiled = assign_tiles(
        create_local_dataframe(spark, members, "bucket long, id long, side long"), 16
    ).toPandas()
    pair_counts = Counter()
    for (bucket, *_), rows in tiled.groupby(TILE_KEYS):
        left, right, pair_mask = get_tile_pairs(pa.Table.from_pandas(rows))
        ids = rows["id"].to_numpy()
        pair_counts.update(
            (bucket, *sorted((ids[left[a]], ids[right[b]])))
            for a, b in np.argwhere(pair_mask)
        )
        assert len(rows) < 64
    pairs = combinations(members, 2)
    assert pair_counts == Counter(
        (a[0], a[1], b[1]) for a, b in pairs if a[0] == b[0] and a[2] != b[2]
    )
    assert len(tiled) < 6 * 640


def make_near_duplicate_texts():
    """Generate synthetic texts near the similarity threshold.

    Includes a dense cluster, a chain of edits, a shared template and pairs exactly at the threshold.
    """
    rng = random.Random(2)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = prose(rng.random(), 1)
        return " ".join(words)

    texts = [replace_random_words(prose(1, 150), rng.randint(1, 7)) for _ in range(150)]
    texts += [f"{prose(2, 80)} {prose(n, rng.randint(4, 30))}" for n in range(100, 160)]
    texts.append(prose(3, 100))
    for _ in range(20):
        texts.append(replace_random_words(texts[-1], 2))
    texts += [
        prose(4, 22),
        prose(4, 19),
        prose(5, 24),
        prose(5, 20),
        prose(6, 22),
        prose(6, 18),
    ]
    texts += [prose(7)] * 40 + [
        prose(7).upper(),
        "É a",
        "é A",
        "é a",
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "plans"), [(3, 85, {}), (5, 80, LARGE_TABLE_SETTINGS)]
)
def test_groups_match_brute_force(spark, width, percent, plans):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    groups = reference_components(range(len(texts)), edges)
    with session_settings(spark, plans):
        actual = find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(width, percent / 100, 32)
        )
    assert_same_rows(
        actual,
        [
            (n, len(shingle_sets[n]), group_id, n == group_id)
            for n, group_id in groups.items()
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(1, 100_000)
    expected_rows = [
        (1, long_text, "a"),
        (2, f"{prose(1, 50_000)} {prose(2, 50_000)}", "a"),
        (3, "a", None),
    ]
    expected_rows += [(None, long_text, "b"), (4, None, None), (5, None, None)]
    duplicate_rows = [
        (6, f"{long_text} more", "a"),
        (3, "a", None),
        (3, "b", None),
        (3, None, None),
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, duplicate_rows + expected_rows, DOCUMENTS_SCHEMA)
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert_same_rows(
        deduplicated_docs.select("doc_id", "text", "source"), expected_rows
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
