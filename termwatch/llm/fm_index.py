"""A bidirectional FM-index (Lam et al., 2009) with vectorized left and right pattern extension.

A pattern is represented by its suffix array *intervals*: the rank of the first suffix that starts with it, the same
rank for the reversed pattern in the reversed text, and its occurrence count. The intervals of n patterns are stored
in an array of shape (3, n).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np

LEFT, RIGHT = -1, 1
RANK, MIRRORED_RANK, SIZE = range(3)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a sentinel 0 that occurs nowhere else."""
    ranks = text.astype(np.int64)
    prefix_length = 1
    base = max(len(text), int(text.max()) + 1)
    while True:
        keys = ranks * base + np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) > 0)
        if ranks[order[-1]] == len(text) - 1:
            return order
        prefix_length *= 2


class _WaveletMatrix:
    """The Burrows-Wheeler transform stored as a wavelet matrix, whose size is logarithmic in the alphabet size.

    Each level stably sorts the symbols by the next bit. Its table maps a position and a bit value to the
    corresponding position in the next level.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self.levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_zero = (symbols >> bit) & 1 == 0
            zero_ranks = np.append(0, np.cumsum(is_zero))
            self.levels.append(
                (
                    bit,
                    np.stack(
                        [
                            zero_ranks,
                            zero_ranks[-1] + np.arange(len(zero_ranks)) - zero_ranks,
                        ],
                        1,
                    ).ravel(),
                )
            )
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        unique_symbols, first_indices, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self.to_rank = np.zeros(alphabet_size, np.int64)
        self.to_rank[unique_symbols] = np.cumsum(counts) - counts - first_indices


class BidirectionalIndex:
    """Bidirectional FM-index over a text with symbols in the range 1 to ``alphabet_size - 1``."""

    def __init__(self, text: np.ndarray, alphabet_size: int) -> None:
        forward_text = np.append(text, 0)
        reversed_text = np.append(text[::-1], 0)
        self._suffixes = build_suffix_array(forward_text)
        self._spelt = _spelt(forward_text)
        self._transforms = {
            LEFT: _WaveletMatrix(forward_text[self._suffixes - 1], alphabet_size),
            RIGHT: _WaveletMatrix(
                reversed_text[build_suffix_array(reversed_text) - 1], alphabet_size
            ),
        }

    def empty_patterns(self, count: int) -> np.ndarray:
        """Return the intervals of ``count`` empty patterns, the initial state of every search."""
        return np.repeat([[0], [0], [len(self._suffixes)]], count, axis=1)

    def extend(
        self, intervals: np.ndarray, symbols: np.ndarray, side: int
    ) -> np.ndarray:
        """Extend each pattern by its symbol on ``side`` and return the new intervals; size 0 means no match."""
        start, stop, opposite_start = _orient_intervals(intervals, side)
        for bit, next_positions in self._transforms[side].levels:
            is_one, size = (symbols >> bit) & 1, stop - start
            start = next_positions[2 * start + is_one]
            stop = next_positions[2 * stop + is_one]
            # Occurrences that continue with a smaller symbol come first in the opposite direction's interval.
            opposite_start = opposite_start + is_one * (size - stop + start)
        return self._intervals(start, stop, opposite_start, symbols, side)

    def branch(
        self, intervals: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pattern indices, symbols and intervals of all one-symbol extensions that occur in the text."""
        start, stop, opposite_start = _orient_intervals(intervals, side)
        pattern_indices = np.arange(len(start))
        symbols = np.zeros(len(start), np.int64)
        for bit, next_positions in self._transforms[side].levels:
            start, stop = (
                next_positions.reshape(-1, 2).take(bounds, axis=0).ravel()
                for bounds in (start, stop)
            )
            sizes = stop - start
            non_empty = np.flatnonzero(sizes)
            parents, is_one = non_empty >> 1, non_empty & 1
            pattern_indices = pattern_indices[parents]
            symbols = symbols[parents] | is_one << bit
            start, stop, opposite_start = (
                start[non_empty],
                stop[non_empty],
                opposite_start[parents] + is_one * sizes[2 * parents],
            )
        return (
            pattern_indices,
            symbols,
            self._intervals(start, stop, opposite_start, symbols, side),
        )

    def locate(self, intervals: np.ndarray) -> np.ndarray:
        """Return the start offset of one occurrence of each pattern."""
        return self._suffixes[intervals[RANK]]

    def occurrences(self, pattern: np.ndarray) -> np.ndarray:
        """Return all start offsets of ``pattern``. Binary search keeps the step count low even for long patterns."""
        pattern_bytes = _spelt(pattern)

        def get_prefix(suffix_start: int) -> bytes:
            return self._spelt[4 * suffix_start : 4 * suffix_start + len(pattern_bytes)]

        start, stop = (
            bisect(self._suffixes, pattern_bytes, key=get_prefix)
            for bisect in (bisect_left, bisect_right)
        )
        return self._suffixes[start:stop]

    def _intervals(
        self,
        start: np.ndarray,
        stop: np.ndarray,
        opposite_start: np.ndarray,
        symbols: np.ndarray,
        side: int,
    ) -> np.ndarray:
        rank = start + self._transforms[side].to_rank[symbols]
        return np.stack(
            [rank, opposite_start, stop - start]
            if side == LEFT
            else [opposite_start, rank, stop - start]
        )


def _spelt(symbols: np.ndarray) -> bytes:
    """Encode each symbol as four big-endian bytes, which preserves sort order."""
    return symbols.astype(">u4").tobytes()


def _orient_intervals(
    intervals: np.ndarray, side: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds of the interval searched when extending on ``side``, and the start of the opposite one."""
    search_row, opposite_row = (
        (RANK, MIRRORED_RANK) if side == LEFT else (MIRRORED_RANK, RANK)
    )
    return (
        intervals[search_row],
        intervals[search_row] + intervals[SIZE],
        intervals[opposite_row],
    )
