"""Simple-8b encoding (Anh and Moffat, 2010): pack as many ids as fit into each 64-bit word.

The top four bits of a word select the layout of the other 60. Ids are encoded in word-aligned
blocks, so packing is vectorised across blocks and each block can be decoded independently.

An id slightly too wide to pack four per word would force wider slots on its neighbours too.
Instead, its low 15 bits stay in the word and its high bits are stored in a 16-bit escape entry,
along with its position in the block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import sizes_to_offsets, get_run_positions

# Ids per word and bits per id, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1024
_INLINE_BITS = 15
_ESCAPED_BITS = 6


class PackedIds(NamedTuple):
    """Encoded ids. Each offset array holds the start of every block, followed by the end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Find the selector that packs the most ids from each position without leaving its block."""
    num_blocks = -(-len(values) // BLOCK_IDS)
    remaining = np.tile(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), num_blocks)[
        : len(values)
    ]
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max, span = values, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        # Counts at most double, so two overlapping windows of the previous size cover the next.
        window_max = np.maximum(window_max[: span - count], window_max[count - span :])
        span = count
        fits = (window_max < 1 << width) & (remaining[: len(window_max)] >= count)
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find the position of each word's first id, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids with Simple-8b."""
    values = ids.astype(np.uint32)
    high_bits = values >> _INLINE_BITS
    escaped = np.flatnonzero((high_bits > 0) & (high_bits < 1 << _ESCAPED_BITS))
    escapes = (escaped % BLOCK_IDS) << _ESCAPED_BITS | high_bits[escaped]
    values[escaped] &= (1 << _INLINE_BITS) - 1

    selectors = _find_densest_selectors(values)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = np.empty(len(starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        positions = starts[word_indices]
        word = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            word |= values[positions + slot].astype(np.uint64) << int(
                slot * WIDTHS[selector]
            )
        words[word_indices] = word

    block_offsets = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    word_offsets = np.searchsorted(starts, block_offsets)
    escape_offsets = np.searchsorted(escaped, block_offsets)
    return PackedIds(words, word_offsets, escapes.astype("<u2"), escape_offsets)


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions [`start`, `stop`), decoding only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    id_offsets = sizes_to_offsets(COUNTS[selectors])
    ids = np.zeros(id_offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        positions = id_offsets[word_indices]
        word = words[word_indices]
        for slot in range(COUNTS[selector] if width else 0):
            ids[positions + slot] = (word >> slot * width) & ((1 << width) - 1)

    escape_offsets = packed.escape_offsets[start_block : stop_block + 1]
    escapes = packed.escapes[escape_offsets[0] : escape_offsets[-1]].astype(np.uint32)
    positions = get_run_positions(np.diff(escape_offsets))[0] * BLOCK_IDS + (
        escapes >> _ESCAPED_BITS
    )
    ids[positions] |= (escapes & ((1 << _ESCAPED_BITS) - 1)) << _INLINE_BITS
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]
