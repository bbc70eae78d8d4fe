"""Vectorised BPE merging for a batch of words.

BPE repeatedly merges a word's lowest-ranked pair, leftmost first on ties, until no mergeable pair remains. Here the
symbols of all words are stored in one flat array. Each round computes the segmented minimum of the pair ranks, applies
the merges to all words at once, and compacts the arrays by removing merged-away symbols and finished words.

A round merges every occurrence of a word's lowest rank from left to right, stopping early only when a merge creates
a pair that takes priority. The result is identical to merging one pair at a time, but the number of rounds is roughly
the number of distinct pairs in a word, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

MERGED_AWAY = -1

_SYMBOL_BITS = 31
_SENTINEL_KEY = np.iinfo(np.int64).max


def _keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << _SYMBOL_BITS | right


class BatchMerger:
    """Merges adjacent symbols whose concatenation is a vocabulary piece, in descending order of ``scores``."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        self._no_piece = len(scores)
        self._ranks = np.unique(np.negative([*scores, -np.inf]), return_inverse=True)[
            1
        ].astype(np.int32)
        pairs = {
            _keys(ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pair_keys, self._pair_pieces = np.array(
            sorted({**pairs, _SENTINEL_KEY: 0}.items())
        ).T.copy()
        neighbours = {
            _keys(ids[left], ids[right])
            for piece in ids
            for left, right in pairwise(piece)
        }
        self._neighbour_keys = np.array([*sorted(neighbours), _SENTINEL_KEY])

    def merge(self, symbols: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Return each piece's id at the position of its first character, and ``MERGED_AWAY`` at all other positions.

        ``symbols`` holds single-character ids, and ``word_starts`` holds the start offset of each word.
        """
        pieces, positions = np.full(len(symbols), MERGED_AWAY), np.arange(len(symbols))
        symbols = symbols.astype(np.int64)
        is_last = self._word_ends(symbols, word_starts)
        candidates = self._joined(symbols, np.roll(symbols, -1), is_last)
        while len(symbols):
            word_ends = np.flatnonzero(is_last) + 1
            lengths = np.diff(word_ends, prepend=0)
            ranks = self._ranks[candidates]
            min_ranks = np.minimum.reduceat(ranks, word_ends - lengths).repeat(lengths)
            is_active = min_ranks < self._ranks[self._no_piece]
            pieces[positions[~is_active]] = symbols[~is_active]

            merge_idx = _without_overlaps(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            merged = candidates[merge_idx]
            follows_merge = np.diff(merge_idx, prepend=-3) == 2
            prev_symbols = np.where(
                follows_merge, np.roll(merged, 1), symbols[merge_idx - 1]
            )
            left_candidates = self._joined(prev_symbols, merged, is_last[merge_idx - 1])
            right_candidates = self._joined(
                merged, symbols.take(merge_idx + 2, mode="clip"), is_last[merge_idx + 1]
            )
            creates_priority_pair = (
                np.minimum(self._ranks[left_candidates], self._ranks[right_candidates])
                <= min_ranks[merge_idx]
            )
            should_merge = _mask_through_first(
                creates_priority_pair, word_ends.searchsorted(merge_idx, "right")
            )

            merge_idx = merge_idx[should_merge]
            symbols[merge_idx], is_last[merge_idx], candidates[merge_idx] = (
                merged[should_merge],
                is_last[merge_idx + 1],
                right_candidates[should_merge],
            )
            has_left = np.flatnonzero(~is_last[merge_idx - 1])
            candidates[(merge_idx - 1 - follows_merge[should_merge])[has_left]] = (
                left_candidates[should_merge][has_left]
            )
            is_active[merge_idx + 1] = False
            symbols, is_last, candidates, positions = (
                values[is_active]
                for values in (symbols, is_last, candidates, positions)
            )
        return pieces

    def _word_ends(self, symbols: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
        """Return a mask of the last symbol of each word.

        Words are also split between characters that are never adjacent in any piece, which shortens long words.
        """
        keys = _keys(symbols, np.roll(symbols, -1))
        is_last = self._neighbour_keys[self._neighbour_keys.searchsorted(keys)] != keys
        is_last[word_starts - 1] = True
        return is_last

    def _joined(
        self, left: np.ndarray, right: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Look up the piece id that each symbol pair merges into, or ``_no_piece`` if it cannot merge."""
        keys = _keys(left, right)
        idx = self._pair_keys.searchsorted(keys)
        return np.where(
            (self._pair_keys[idx] == keys) & ~is_boundary,
            self._pair_pieces[idx],
            self._no_piece,
        )


def _without_overlaps(pairs: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs by keeping every other position in each consecutive run, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    )
    return pairs[(pairs - run_starts) % 2 == 0]


def _mask_through_first(is_marked: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of each group's elements up to and including the first marked one. ``groups`` must be sorted."""
    num_marked_before = np.cumsum(is_marked) - is_marked
    return num_marked_before == np.maximum.accumulate(
        np.where(np.diff(groups, prepend=-1) > 0, num_marked_before, 0)
    )
