"""Encode texts word by word, caching token ids to avoid tokenising repeated words again."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import to_binary_array, iter_slices_by_bytes, get_text_buffers

_SLICE_BYTES = 8 << 20
_CACHE_BYTES = 32 << 20


def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word offsets in UTF-8 data, splitting at each text and each run of spaces or newlines.

    A word includes its leading whitespace. No split is made after a character that could be
    whitespace: a control character, or one whose lead byte is C2, E1, E2 or E3.
    """
    candidates = (
        np.flatnonzero(((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)) + 1
    )
    prev2 = data.take(candidates - 2, mode="clip")
    prev3 = data.take(candidates - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[(prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Caching wrapper for a word encoder. Tokens must never span word boundaries.

    Words are cached in first-seen order up to a fixed byte limit, with no eviction. Frequent words
    tend to appear early, and uncached words are simply re-encoded.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, words: pa.DictionaryArray) -> pa.ListArray:
        distinct = words.dictionary
        positions = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        uncached = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))

        ids = self._ids
        if len(uncached):
            ids = pa.concat_arrays(
                [ids, self._encode_words(uncached.cast(pa.large_string()))]
            )
        if self._words.nbytes + uncached.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        return ids.take(cache_indices[words.indices.to_numpy()])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A null text produces an empty list."""
        encoded = [self._ids[:0]]
        for chunk in iter_slices_by_bytes(texts, _SLICE_BYTES):
            data, text_offsets = get_text_buffers(texts[chunk])
            word_offsets = find_word_offsets(data, text_offsets)
            ids = self._ids_of(to_binary_array(data, word_offsets).dictionary_encode())
            token_offsets = ids.offsets.take(
                np.searchsorted(word_offsets, text_offsets)
            )
            encoded.append(pa.ListArray.from_arrays(token_offsets, ids.values))
        return pa.concat_arrays(encoded)
