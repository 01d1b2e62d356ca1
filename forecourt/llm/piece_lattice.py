"""Tokenizes text into SentencePiece BPE pieces with a suffix array and one pass over a lattice.

The words of a batch are concatenated and indexed by a suffix array. A binary search finds the range
of suffixes that start with each piece, which gives the edges of a lattice. The edges are sorted by
their end position within the word, and then relaxed.

Relaxing by summed scores would give a unigram segmentation, which differs from BPE. However, a
sequence of pieces is the BPE segmentation of its text if and only if every adjacent pair, encoded
in isolation, yields the same two pieces (Berglund and van der Merwe, 2023). An edge is therefore
accepted if it is compatible in this sense with the preceding piece, so the ids match SentencePiece.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from forecourt.llm.arrays import sizes_to_offsets, get_run_positions

_NO_MERGE_PRIORITY = np.iinfo(np.int32).max

# Relaxation is vectorized across words up to this length. The few longer words finish sequentially.
_LEVELS = 255
_EDGE_BATCH_SIZE = 50_000


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class SuffixArray:
    """A suffix array over 16-bit symbols, sorted by the first `depth` symbols of each suffix.

    Symbol 0 is the word separator and never occurs in a pattern.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        depth = -(-depth // 4) * 4
        padded = np.concatenate([symbols, np.zeros(depth, symbols.dtype)]).astype(">u2")
        four_grams = np.ndarray(len(padded) - 3, ">u8", padded, strides=(2,)).astype(
            np.uint64
        )
        # Prefix doubling: the ranks of two adjacent spans form the sort key of the combined span.
        keys, span = four_grams, 4
        while span < depth:
            ranks = np.unique(keys, return_inverse=True)[1]
            keys = ranks << 32
            keys[:-span] |= ranks[span:]
            span *= 2
        self.positions = np.argsort(keys[: len(symbols)])
        prefixes = np.ndarray(len(symbols), f"S{2 * depth}", padded, strides=(2,))
        self._prefixes = prefixes[self.positions]
        self._depth = depth

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of `positions` that matches each zero-padded row of `patterns`."""
        lower_keys = np.zeros((len(patterns), self._depth), ">u2")
        lower_keys[:, : patterns.shape[1]] = patterns
        upper_keys = np.where(lower_keys == 0, 0xFFFF, lower_keys).astype(">u2")
        key_dtype = self._prefixes.dtype
        return (
            np.searchsorted(self._prefixes, lower_keys.view(key_dtype).ravel(), "left"),
            np.searchsorted(
                self._prefixes, upper_keys.view(key_dtype).ravel(), "right"
            ),
        )


class PieceLattice:
    """A BPE tokenizer over a vocabulary of pieces by id. Higher-scoring pieces are merged first."""

    def __init__(self, pieces: Mapping[int, str], scores: np.ndarray) -> None:
        self._size = len(scores)
        self._alphabet = np.unique(to_code_points("".join(pieces.values())))
        self._longest = max(map(len, pieces.values()))
        priorities = np.unique(-scores, return_inverse=True)[1].tolist()
        piece_to_id = {piece: id_ for id_, piece in pieces.items()}

        merges = sorted(
            (
                piece_to_id[piece[:split_idx]] * self._size
                + piece_to_id[piece[split_idx:]],
                priorities[id_],
            )
            for piece, id_ in piece_to_id.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in piece_to_id and piece[split_idx:] in piece_to_id
        )
        merges.append((self._size**2, _NO_MERGE_PRIORITY))
        self._merge_keys, self._priorities = np.array(merges).T.copy()

        # For each piece and merge step: the next merge's priority, and the first and last symbols.
        steps = np.zeros((self._size, self._longest, 3), np.int32)
        reachable = []
        for piece, id_ in piece_to_id.items():
            if history := _trace_merges(piece, piece_to_id, priorities):
                steps[id_, : len(history)] = history
                reachable.append(id_)
        self._next, self._first, self._last = steps.reshape(-1, 3).T.copy()
        self._ids = np.array(sorted(reachable, key=pieces.get))
        self._lengths = np.zeros(self._size, np.int64)
        self._lengths[self._ids] = [len(pieces[id_]) for id_ in self._ids]
        self._patterns = np.zeros((len(self._ids), self._longest), np.uint16)
        piece_symbols = self._symbols(
            to_code_points("".join(pieces[id_] for id_ in self._ids))
        )
        self._patterns[get_run_positions(self._lengths[self._ids])] = piece_symbols

    def _symbols(self, characters: np.ndarray) -> np.ndarray:
        """Map each character to its 1-based alphabet index, or 0 if it is out of vocabulary."""
        indices = np.searchsorted(self._alphabet, characters)
        is_known = self._alphabet.take(indices, mode="clip") == characters
        return np.where(is_known, indices + 1, 0).astype(np.uint16)

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and return True where no cross-boundary merge takes priority."""
        pairs, inverse = np.unique(left * self._size + right, return_inverse=True)
        left = pairs // self._size * self._longest
        right = pairs % self._size * self._longest
        active_pairs = np.arange(len(pairs))
        compatible = np.zeros(len(pairs), bool)
        while len(active_pairs):
            boundary_keys = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            idx = np.searchsorted(self._merge_keys, boundary_keys)
            boundary_rank = np.where(
                self._merge_keys[idx] == boundary_keys,
                self._priorities[idx],
                _NO_MERGE_PRIORITY,
            )
            left_rank = self._next[left]
            right_rank = self._next[right]
            # Break score ties in favour of the leftmost merge.
            boundary_intact = (boundary_rank >= left_rank) | (
                boundary_rank > right_rank
            )
            finished = (left_rank == _NO_MERGE_PRIORITY) & (
                right_rank == _NO_MERGE_PRIORITY
            )
            compatible[active_pairs[boundary_intact & finished]] = True
            is_active = boundary_intact & ~finished
            left_first = left_rank <= right_rank
            left = (left + left_first)[is_active]
            right = (right + ~left_first)[is_active]
            active_pairs = active_pairs[is_active]
        return compatible[inverse]

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every piece occurrence."""
        suffix_array = SuffixArray(symbols, self._longest)
        low, high = suffix_array.ranges(self._patterns)
        pattern_idx, offset = get_run_positions(high - low)
        return suffix_array.positions[low[pattern_idx] + offset], self._ids[pattern_idx]

    def _last_pieces(self, symbols: np.ndarray) -> np.ndarray:
        """Return the last piece id of the word prefix ending at each position, or -1 if none."""
        starts, pieces = self._edges(symbols)
        ends = starts + self._lengths[pieces]
        positions = np.arange(1, len(symbols) + 1)
        depth = (positions - np.maximum.accumulate(positions * (symbols == 0)))[
            ends - 1
        ]
        level = np.minimum(depth, _LEVELS).astype(np.uint8)
        order = np.argsort(level, kind="stable")
        *edges_by_level, overflow_edges = np.split(
            order, np.cumsum(np.bincount(level, minlength=_LEVELS))[:_LEVELS]
        )

        last_piece = np.full(len(symbols) + 1, -1)
        for edges in filter(len, edges_by_level):
            prev_piece = last_piece[starts[edges]]
            piece = pieces[edges]
            accepted = prev_piece < 0
            accepted[~accepted] = self._compatible(
                prev_piece[~accepted], piece[~accepted]
            )
            last_piece[ends[edges[accepted]]] = piece[accepted]
        overflow_edges = overflow_edges[np.argsort(ends[overflow_edges])]
        for offset in range(0, len(overflow_edges), _EDGE_BATCH_SIZE):
            edges = overflow_edges[offset : offset + _EDGE_BATCH_SIZE]
            self._relax_in_turn(last_piece, starts[edges], ends[edges], pieces[edges])
        return last_piece

    def _relax_in_turn(
        self,
        last_piece: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Relax edges sequentially, after checking each against all possible preceding pieces."""
        low = np.searchsorted(ends, starts)
        high = np.searchsorted(ends, starts, "right")
        edges, offset = get_run_positions(high - low)
        resolved = np.flatnonzero(last_piece[starts] >= 0)
        prev_pieces = np.concatenate(
            [last_piece[starts[resolved]], pieces[low[edges] + offset]]
        )
        edges = np.concatenate([resolved, edges])
        compatible = self._compatible(prev_pieces, pieces[edges])
        prev_pieces, edges = prev_pieces[compatible], edges[compatible]
        transitions = (
            column.tolist()
            for column in (prev_pieces, starts[edges], ends[edges], pieces[edges])
        )
        for prev_piece, start, end, piece in zip(*transitions):
            if last_piece[start] == prev_piece:
                last_piece[end] = piece

    def split(self, characters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Split the concatenated words in `characters` into pieces.

        Returns one value per character: the id of the piece that ends there, -1 if the piece
        continues, or -2 if the character is out of vocabulary.
        """
        positions = np.arange(len(characters)) + np.repeat(np.arange(len(sizes)), sizes)
        symbols = np.zeros(sizes_to_offsets(sizes + 1)[-1], np.uint16)
        symbols[positions] = self._symbols(characters)
        last_piece = self._last_pieces(symbols)

        piece_ids = np.where(symbols == 0, -2, -1)
        ends = np.flatnonzero(symbols == 0)
        while len(ends := ends[last_piece[ends] >= 0]):
            piece_ids[ends - 1] = last_piece[ends]
            ends = ends - self._lengths[last_piece[ends]]
        return piece_ids[positions]


def _trace_merges(
    piece: str, piece_to_id: Mapping[str, int], priorities: list[int]
) -> list[tuple[int, int, int]]:
    """Return (next merge priority, first symbol, last symbol) for each step of merging `piece`.

    The list is empty if BPE can never produce the piece.
    """
    parts, history = list(piece), []
    while True:
        merged_ids = (piece_to_id.get(a + b) for a, b in zip(parts, parts[1:]))
        candidates = (
            (priorities[id_], idx)
            for idx, id_ in enumerate(merged_ids)
            if id_ is not None
        )
        best_priority, idx = min(candidates, default=(_NO_MERGE_PRIORITY, 0))
        history.append((best_priority, piece_to_id[parts[0]], piece_to_id[parts[-1]]))
        if best_priority == _NO_MERGE_PRIORITY:
            return history if len(parts) == 1 else []
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
