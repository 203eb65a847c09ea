"""Batch SentencePiece tokenization using a suffix array.

Texts are concatenated and their suffixes sorted up to the maximum piece length. Two binary searches
per piece then find all its occurrences, which form the edges of a lattice. Edges are sorted by
position and relaxed in that order, vectorized across all independent spans in the batch.

For a unigram model, relaxation keeps the highest-scoring path (Viterbi). BPE scores are merge
priorities instead, so maximizing their sum would produce different ids from those used in training.
However, a path is the BPE encoding if and only if each adjacent pair of pieces, encoded together,
yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). An
edge is therefore accepted if it can follow the preceding piece, which leaves one edge per position.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from epilake.llm.common.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)

NO_PIECE, UNKNOWN = -1, -2

_CHARACTERS_AT_ONCE = 1 << 18
_PAIR_CACHE_SIZE = 1_048_573


class Lattice:
    """A vocabulary indexed for segmentation. ``pieces`` maps each piece string to its id."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray, by_merges: bool):
        alphabet = sorted(piece for piece in pieces if len(piece) == 1)
        symbols = {
            character: symbol_id for symbol_id, character in enumerate(alphabet, 1)
        }
        pieces = {
            piece: pieces[piece]
            for piece in sorted(pieces)
            if symbols.keys() >= set(piece)
        }
        self._merges = _MergeChecker(pieces, scores) if by_merges else None
        if self._merges:
            pieces = self._merges.buildable
        self._symbol_of = np.zeros(0x110000, np.min_scalar_type(len(alphabet) + 1))
        self._symbol_of[list(map(ord, alphabet))] = list(symbols.values())
        self._depth = max(map(len, pieces))
        piece_symbols = np.zeros((len(pieces), self._depth), self._symbol_of.dtype)
        for row, piece in zip(piece_symbols, pieces):
            row[: len(piece)] = [symbols[character] for character in piece]
        self._lowest = _sort_keys(piece_symbols)
        self._highest = _sort_keys(
            np.where(piece_symbols, piece_symbols, len(alphabet) + 1)
        )
        is_bigram = piece_symbols[:, 1:] > 0
        self._bigrams = np.unique(
            _pack_pair(
                piece_symbols[:, :-1][is_bigram], piece_symbols[:, 1:][is_bigram]
            )
        )
        self._ids = np.array(list(pieces.values()), np.int32)
        self._lengths = np.zeros(len(scores), np.int32)
        self._lengths[self._ids] = list(map(len, pieces))
        self._scores = scores

    def segment(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each character, or ``NO_PIECE`` or ``UNKNOWN``.

        Texts are split into independent spans at bigrams that occur in no piece, since no piece
        can cross them. This keeps the suffix array small even for very long texts.
        """
        symbols = self._symbol_of[code_points]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            _search_sorted(self._bigrams, _pack_pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segmentation = np.empty(len(symbols), np.int32)
        span_lengths = np.diff(boundaries)
        for span_slice in iter_bounded_slices(span_lengths, _CHARACTERS_AT_ONCE):
            char_slice = slice(
                boundaries[span_slice.start], boundaries[span_slice.stop]
            )
            segmentation[char_slice] = self._best_paths(
                symbols[char_slice], span_lengths[span_slice]
            )
        return segmentation

    def _occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every occurrence of every piece."""
        padded = np.concatenate([symbols, np.zeros(self._depth - 1, symbols.dtype)])
        suffixes = _sort_keys(
            np.lib.stride_tricks.sliding_window_view(padded, self._depth)
        )
        suffix_array = np.argsort(suffixes, kind="stable")
        lower_bounds = np.searchsorted(suffixes, self._lowest, "left", suffix_array)
        counts = (
            np.searchsorted(suffixes, self._highest, "right", suffix_array)
            - lower_bounds
        )
        return suffix_array[concat_ranges(lower_bounds, counts)], np.repeat(
            self._ids, counts
        )

    def _best_paths(self, symbols: np.ndarray, span_lengths: np.ndarray) -> np.ndarray:
        position = concat_ranges(np.zeros_like(span_lengths), span_lengths).astype(
            np.min_scalar_type(span_lengths.max())
        )
        starts, pieces = self._occurrences(symbols)
        fits_in_span = (
            self._lengths[pieces]
            <= (np.repeat(span_lengths, span_lengths) - position)[starts]
        )
        starts = starts[fits_in_span]
        pieces = pieces[fits_in_span]
        order = np.argsort(position[starts], kind="stable")
        edge_counts = np.bincount(position[starts])
        last_piece = self._relax(
            len(symbols), starts[order], pieces[order], edge_counts
        )

        segmentation = np.where(symbols > 0, NO_PIECE, UNKNOWN)
        ends = np.cumsum(span_lengths)
        ends = ends[symbols[ends - 1] > 0]
        while len(ends):
            starts = ends - self._lengths[last_piece[ends]]
            segmentation[starts] = last_piece[ends]
            ends = starts[position[starts] > 0]
        return segmentation

    def _relax(
        self, size: int, starts: np.ndarray, pieces: np.ndarray, edge_counts: np.ndarray
    ) -> np.ndarray:
        """Relax position-sorted edges and return the last piece of the best path to each offset."""
        last_piece = np.zeros(size + 1, np.int32)
        best_score = np.full(size + 1, -np.inf)
        for position, (lo, hi) in enumerate(pairwise(lengths_to_offsets(edge_counts))):
            start, piece = starts[lo:hi], pieces[lo:hi]
            end = start + self._lengths[piece]
            if self._merges:
                accepted = (
                    self._merges.can_follow(last_piece[start], piece)
                    if position
                    else slice(None)
                )
            else:
                score = self._scores[piece] + (best_score[start] if position else 0)
                accepted = score > best_score[end]
                best_score[end[accepted]] = score[accepted]
            last_piece[end[accepted]] = piece[accepted]
        return last_piece


class _MergeChecker:
    """Checks whether BPE leaves two adjacent pieces unchanged when they are encoded together.

    Records each piece's merge trace: the score of each merge and the first and last parts before
    it. Replaying two traces together shows whether a merge across their boundary takes priority.
    A piece whose text does not encode to itself is excluded from ``buildable`` and never emitted.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        max_length = max(map(len, pieces))
        self.buildable = {}
        self._next_score = np.full((len(scores), max_length), -np.inf)
        self._first, self._last = np.zeros((2, len(scores), max_length), np.int32)
        merge_rules = []
        for piece, piece_id in pieces.items():
            for step, (parts, score) in enumerate(
                _trace_bpe_merges(piece, pieces, scores)
            ):
                self._first[piece_id, step] = pieces[parts[0]]
                self._last[piece_id, step] = pieces[parts[-1]]
                self._next_score[piece_id, step] = score
            if len(parts) == 1:
                self.buildable[piece] = piece_id
            for split_idx in range(1, len(piece)):
                if piece[:split_idx] in pieces and piece[split_idx:] in pieces:
                    merge_rules.append(
                        (pieces[piece[:split_idx]], pieces[piece[split_idx:]], piece_id)
                    )
        left, right, merged = np.array(sorted(merge_rules), np.int64).reshape(-1, 3).T
        self._joins = _pack_pair(left, right)
        self._join_scores = np.append(scores[merged], -np.inf)
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is valid under BPE, using a fixed-size cache of recent results."""
        pairs = _pack_pair(left, right)
        entries = self._verdicts[pairs % _PAIR_CACHE_SIZE]
        if (is_cache_miss := entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_cache_miss], return_inverse=True)
            new_entries = new_pairs << 1 | self._replay(
                new_pairs >> 24, new_pairs & 0xFFFFFF
            )
            self._verdicts[new_pairs % _PAIR_CACHE_SIZE], entries[is_cache_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each pair's boundary. Highest score wins, then leftmost."""
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_idx = (left[active], left_step[active])
            right_idx = (right[active], right_step[active])
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            boundary_pair = _pack_pair(self._last[left_idx], self._first[right_idx])
            boundary_score = self._join_scores[
                _search_sorted(self._joins, boundary_pair)
            ]
            is_valid[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                is_valid[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid


def _trace_bpe_merges(
    text: str, pieces: Mapping[str, int], scores: np.ndarray
) -> list[tuple[list[str], float]]:
    """Run BPE on a short text, returning ``(parts, score)`` before each merge and after the last."""
    parts, steps = list(text), []
    while True:
        candidates = map("".join, pairwise(parts))
        merge_scores = [
            scores[pieces[candidate]] if candidate in pieces else -np.inf
            for candidate in candidates
        ]
        steps.append((parts, best_score := max(merge_scores, default=-np.inf)))
        if best_score == -np.inf:
            return steps
        idx = merge_scores.index(best_score)
        parts = [*parts[:idx], parts[idx] + parts[idx + 1], *parts[idx + 2 :]]


def _sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode rows of symbols as byte strings that preserve their sort order."""
    big_endian = np.ascontiguousarray(rows, rows.dtype.newbyteorder(">"))
    return big_endian.view(f"S{rows.shape[1] * rows.itemsize}").ravel()


def _pack_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 24 | second


def _search_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    indices = np.searchsorted(sorted_values, targets)
    return np.where(np.append(sorted_values, -1)[indices] == targets, indices, -1)
