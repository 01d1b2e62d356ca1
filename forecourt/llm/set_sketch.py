"""SetSketch (Ertl, VLDB 2021): a compact sketch that is both mergeable and locality-sensitive.

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantised to an exponent of `BASE` that fits in 16 bits. The probability that two sets
collide in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from forecourt.llm.hashing import STEP, mix64

NUM_REGISTERS = 256
BASE = 1.001
_RATE = 20.0
_CHUNK_SIZE = 1 << 18

_BAND_SHIFT = 55


def _compute_registers(
    elements: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute registers from ascending, exponentially spaced points drawn for each element.

    Each point updates a random register. An element stops drawing once a point exceeds all minima
    of its set, so most elements need only one draw.
    """
    minima = np.full((num_sets, NUM_REGISTERS), np.inf)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        count = 1 + num_drawn // 4
        draws = mix64(
            elements
            + np.arange(num_drawn, num_drawn + count, dtype=np.uint64)[:, None] * STEP
        )
        points = np.log(((draws >> 11).view(np.int64) + 0.5) * 2.0**-53) / (
            -_RATE * NUM_REGISTERS
        )
        points[0] += last_points
        for step in range(1, count):
            points[step] += points[step - 1]
        flat_indices = set_indices * NUM_REGISTERS + (
            draws.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1][active]
        num_drawn += count
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 0xFFFF).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def sketch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set. `elements` is the sets' concatenated 64-bit hashes."""
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    registers = np.zeros((len(sizes), NUM_REGISTERS), "<u2")
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        registers = merge(
            registers,
            _compute_registers(elements[chunk], set_indices[chunk], len(sizes)),
        )
    return registers


@cache
def band_width(threshold: float, miss: float = 1e-5) -> int:
    """Return the most registers per LSH band with a false-negative rate <= `miss` at `threshold`."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (NUM_REGISTERS // w) <= miss),
        default=1,
    )


def split_into_bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Reshape rows of registers to (row, band, register)."""
    num_bands = NUM_REGISTERS // width
    return registers[:, : num_bands * width].reshape(len(registers), num_bands, width)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key per row and band. Keys sort by band, which `get_band_index` recovers."""
    bands = split_into_bands(registers, width)
    hashes = np.zeros(bands.shape[:2], np.uint64)
    for position in range(width):
        hashes = mix64(hashes + STEP + bands[:, :, position])
    return np.arange(bands.shape[1]) << _BAND_SHIFT | (
        hashes >> (64 - _BAND_SHIFT)
    ).view(np.int64)


def get_band_index(key: int) -> int:
    """Return the band index of a key produced by `band_keys`."""
    return key >> _BAND_SHIFT


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood Jaccard estimate and an upper bound for each pair of sketches.

    The sets must be non-empty. The likelihood uses the number of registers in which each sketch is
    greater, which, given the set sizes, is more informative than the fraction of equal registers.
    The true similarity exceeds the bound for about one pair in a million, and never exceeds the
    ratio of the set sizes.
    """
    num_greater = (left > right).sum(axis=1)[:, None]
    num_less = (left < right).sum(axis=1)[:, None]
    u = (left_size / (left_size + right_size))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 65)
    size_ratio = np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    similarity = size_ratio[:, None] * grid

    def compute_prob_greater(fraction: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.log1p(-fraction * (BASE - 1) / BASE) / -np.log(BASE), 1e-12
        )

    p_greater = compute_prob_greater(u - v * similarity)
    p_less = compute_prob_greater(v - u * similarity)
    p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
    log_likelihood = num_greater * np.log(p_greater) + num_less * np.log(p_less)
    log_likelihood += (NUM_REGISTERS - num_greater - num_less) * np.log(p_equal)
    in_interval = log_likelihood >= log_likelihood.max(axis=1, keepdims=True) - 12
    upper_bound = np.minimum((in_interval * grid).max(axis=1) + grid[1], 1)
    return size_ratio * grid[log_likelihood.argmax(axis=1)], size_ratio * upper_bound
