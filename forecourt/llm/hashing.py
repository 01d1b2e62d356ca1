"""Vectorized 64-bit hashing of tokens and token n-grams for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import sizes_to_offsets, get_run_positions, get_text_buffers

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_tokens(texts: pa.Array, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens in order, and the token count for each text.

    `class_table` maps each byte value to a class. A token is a maximal run of one nonzero class.
    """
    data, text_offsets = get_text_buffers(pc.binary_replace_slice(texts, 0, 0, " "))
    padded = data.tobytes() + b" " * 8
    byte_classes = np.frombuffer(padded.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    is_token = byte_classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_token]
    lengths = np.diff(boundaries)[is_token]

    # Read tokens in 8-byte chunks. The left shift discards any bytes past the end of the token.
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    token_idx, chunk_idx = get_run_positions(chunk_counts)
    remaining = (lengths[token_idx] - 8 * chunk_idx).astype(np.uint64)
    chunks = uint64_view[starts[token_idx] + 8 * chunk_idx] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining), sizes_to_offsets(chunk_counts)[:-1]
    )
    return hashes, np.diff(np.searchsorted(starts, text_offsets))


def hash_ngrams(
    token_hashes: np.ndarray, token_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of `width` tokens, and the n-gram count for each text.

    N-grams never span texts. A text with at least one but fewer than `width` tokens yields a single
    n-gram of all its tokens.
    """
    ngram_counts = np.where(
        token_counts > 0, np.maximum(token_counts - width + 1, 1), 0
    )
    text_idx, position = get_run_positions(ngram_counts)
    starts = sizes_to_offsets(token_counts)[text_idx] + position
    text_lengths = token_counts[text_idx]
    hashes = token_hashes[starts]
    for offset in range(1, width):
        hashes = mix64(hashes) + token_hashes.take(starts + offset, mode="clip") * (
            offset < text_lengths
        )
    return hashes, ngram_counts
