"""Spherical-cap filters from a random product code (Becker, Ducas, Gama, Laarhoven, SODA 2016).

A filter is a direction, and a unit vector passes it if their dot product exceeds the cap height.
The directions are all concatenations of one codeword from each of a few small random codebooks.
This gives four billion filters, but those a vector passes can be listed without exhaustive search.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from forecourt.llm.arrays import sizes_to_offsets, get_run_positions

BLOCKS = 4
WORDS = 256
_MIN_BLOCK_DIMENSIONS = 16


class ProductCode:
    """Filters for vectors of a given dimension. Every vector passes at least `filters` of them."""

    def __init__(self, dimension: int, filters: int, seed: int) -> None:
        rng = np.random.default_rng([seed, dimension])
        block_dim = max(_MIN_BLOCK_DIMENSIONS, -(-dimension // BLOCKS))
        rotation, _ = np.linalg.qr(rng.standard_normal((BLOCKS * block_dim, dimension)))
        codewords = unit(rng.standard_normal((BLOCKS, WORDS, block_dim))) / np.sqrt(
            BLOCKS
        )
        self.codebooks = codewords @ rotation.reshape(BLOCKS, block_dim, dimension)
        self.filters = filters
        _, top_scores = self._products(unit(rng.standard_normal((256, dimension))))
        self.height = float(np.quantile(self._reach(top_scores), 0.85))

    def _products(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-block vector-codeword dot products, and the top `filters` in descending order."""
        scores = vectors @ self.codebooks.transpose(0, 2, 1)
        top_scores = [
            np.partition(block, -self.filters)[:, -self.filters :] for block in scores
        ]
        return scores, np.sort(top_scores)[:, :, ::-1]

    def _reach(self, top_scores: np.ndarray) -> np.ndarray:
        """Return the maximum cap height at which each vector passes `filters` directions."""
        ranks = np.arange(1, self.filters + 1)
        # Prune by rank: at least i * j sums are >= the sum of the i-th and j-th best scores.
        left_idx, right_idx = np.nonzero(ranks[:, None] * ranks <= self.filters)
        top_sums = top_scores[0]
        for block in top_scores[1:]:
            top_sums = -np.sort(-(top_sums[:, left_idx] + block[:, right_idx]), axis=1)
        return top_sums[:, self.filters - 1]

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the filter ids each unit vector passes, and per-vector counts.

        The height is lowered for a vector that would pass fewer than `filters`, so that no region
        of the sphere is sparsely covered. A prefix is only extended by codewords whose best
        possible completion still reaches the height.
        """
        scores, top_scores = self._products(vectors)
        heights = np.minimum(self.height, self._reach(top_scores))
        max_loss = top_scores[:, :, 0].sum(axis=0) - heights + 1e-12
        vector_idx = np.arange(len(vectors))
        codes = np.zeros(len(vectors), np.int64)
        slack = max_loss
        for block, max_scores in zip(scores, top_scores[:, :, 0]):
            rows, codewords = np.divmod(
                np.flatnonzero(block >= (max_scores - max_loss)[:, None]), WORDS
            )
            losses = max_scores[rows] - block[rows, codewords]
            counts = np.bincount(rows)
            prefix_idx, offset = get_run_positions(counts[vector_idx])
            candidate_idx = sizes_to_offsets(counts)[vector_idx[prefix_idx]] + offset
            is_feasible = losses[candidate_idx] <= slack[prefix_idx]
            prefix_idx = prefix_idx[is_feasible]
            candidate_idx = candidate_idx[is_feasible]
            vector_idx = vector_idx[prefix_idx]
            codes = codes[prefix_idx] * WORDS + codewords[candidate_idx]
            slack = slack[prefix_idx] - losses[candidate_idx]
        return codes, np.bincount(vector_idx, minlength=len(vectors))


@lru_cache(maxsize=16)
def product_code(dimension: int, filters: int, seed: int) -> ProductCode:
    """Return a product code that is identical across tasks and cached per worker."""
    return ProductCode(dimension, filters, seed)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, scaling them first so that squaring cannot overflow."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
