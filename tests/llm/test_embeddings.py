"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa

from forecourt.llm import product_codes
from forecourt.llm.embeddings import CapFilters, find_near_duplicate_vectors
from forecourt.llm.product_codes import unit
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_finds_all_codewords_above_threshold(monkeypatch):
    monkeypatch.setattr(product_codes, "WORDS", 9)
    product_code = product_codes.ProductCode(dimension=20, filters=5, seed=0)
    vectors = unit(np.random.default_rng(0).standard_normal((60, 20)))
    codes, counts = product_code.decode(vectors)
    for vector, matched_codes in zip(vectors, np.split(codes, np.cumsum(counts))):
        dot_products = reduce(np.add.outer, product_code.codebooks @ vector).ravel()
        threshold = min(product_code.height, np.sort(dot_products)[-5])
        assert (
            sorted(matched_codes) == np.flatnonzero(dot_products >= threshold).tolist()
        )


def test_pairs_at_threshold_share_a_filter_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(1)
    vectors = unit(rng.standard_normal((1000, 64)))
    base_filters, neighbor_filters = (
        CapFilters().passed(pa.array(list(batch)), np.zeros(1000, np.int64)).to_pylist()
        for batch in (vectors, random_vectors_at_cosine(rng, vectors, 0.98))
    )
    assert (
        sum(bool(set(a) & set(b)) for a, b in zip(base_filters, neighbor_filters))
        >= 999
    )
    assert not any(set(a) & set(b) for a, b in zip(base_filters, neighbor_filters[1:]))


def test_neighbor_counts_and_groups_match_brute_force(spark, either_size):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((150, 32)))
    chain = [base_vectors[:1]]
    for _ in range(8):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.985))
    cluster = random_vectors_at_cosine(
        rng, base_vectors[[1] * 250], rng.uniform(0.98, 1, (250, 1))
    )
    near_threshold = random_vectors_at_cosine(
        rng, base_vectors[2:80], rng.uniform(0.975, 0.985, (78, 1))
    )
    vectors = np.vstack(
        [base_vectors, *chain, cluster, cluster[:30], 3 * cluster[:9], near_threshold]
    ).astype("f4")
    vectors = rng.permutation(vectors)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = unit(vectors.astype("f8"))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    groups = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, group_id, n == group_id)
        for n, group_id in groups.items()
    ]
    vectors_df = create_local_dataframe(
        spark, zip(groups, vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, CapFilters(block_rows=64)), expected
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    matched_rows = [(30, [1.0, 0.0], 1), (31, [3e38, -0.0], 1), (32, [1e-44, 0.0], 1)]
    bad_id_rows = [matched_rows[0], (30, [2.0, 5.0], 1), (None, [1.0, 0.0], 1)]
    vectors_df = with_clashing_columns(
        create_local_dataframe(
            spark, unmatched_rows + matched_rows + bad_id_rows, VECTORS_SCHEMA
        )
    )
    expected = [(n, 0, n, True) for n, *_ in [*unmatched_rows, bad_id_rows[-1]]]
    expected += [(n, 2, 30, n == 30) for n, *_ in matched_rows]
    assert_same_rows(find_near_duplicate_vectors(vectors_df), expected)
    assert find_near_duplicate_vectors(
        create_local_dataframe(spark, [], VECTORS_SCHEMA)
    ).isEmpty()
