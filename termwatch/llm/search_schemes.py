"""Find words at edit distance 1 using search schemes on a bidirectional FM-index.

The words are indexed as a single text with a delimiter around each. A single edit leaves one half of a word intact,
so two searches are needed. One matches the left half exactly, up to its delimiter, then reverses direction and
extends across the right half with one error. The other is symmetric.

The *edit position* is the first position at which the two words differ. Each query covers a range of edit
positions, so a pair of words is reported once even if several edits transform one into the other.

Queries advance in lockstep, one character per step, so a single very long word would stall the whole batch. If its
exact half leaves only a few candidates, in-text verification is used instead (Renders, Depuydt and Fostier, 2022).
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from termwatch.llm.fm_index import LEFT, RIGHT, SIZE, BidirectionalIndex
from termwatch.llm.pieces import to_code_points

_DELIMITER, _FIRST_LETTER = 1, 2
_SEARCH_BATCH_SIZE = 8_192
_LONG_WORD, _FEW_WORDS = 500, 64


@dataclass(frozen=True)
class SearchQueries:
    """Queries for words of length ``lengths`` that differ from ``words`` by one edit in ``[firsts, stops)``."""

    words: pa.Array
    lengths: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


def find_single_edit_matches(
    words: pa.Array, queries: SearchQueries
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matches among the distinct ``words`` as parallel arrays of query and word indices."""
    scheme = _SearchScheme(words, queries)
    for direction, mask in ((RIGHT, queries.firsts > 0), (LEFT, queries.firsts == 0)):
        query_ids = np.flatnonzero(mask)
        for start in range(0, len(query_ids), _SEARCH_BATCH_SIZE):
            yield from scheme.run(
                query_ids[start : start + _SEARCH_BATCH_SIZE], direction
            )


class _SearchScheme:
    def __init__(self, words: pa.Array, queries: SearchQueries) -> None:
        (code_points, offsets), (query_points, query_offsets) = to_code_points(
            words
        ), to_code_points(queries.words)
        alphabet, symbols = np.unique(
            np.concatenate([code_points, query_points]), return_inverse=True
        )
        self._text, self._word_starts = _join_with_delimiters(
            symbols[: len(code_points)] + _FIRST_LETTER, offsets
        )
        self._asked, self._starts = _join_with_delimiters(
            symbols[len(code_points) :] + _FIRST_LETTER, query_offsets
        )
        self._index = BidirectionalIndex(self._text, len(alphabet) + _FIRST_LETTER)
        self._word_lengths = np.diff(offsets)
        self._asked_lengths = np.diff(query_offsets)
        self._lengths = queries.lengths
        # A substitution removes one character and adds one; a deletion only removes and an insertion only adds.
        length_diff = self._lengths - self._asked_lengths
        self._takes = length_diff <= 0
        self._adds = length_diff >= 0
        self._firsts, self._lasts = queries.firsts, np.minimum(
            queries.stops - 1, queries.lengths - self._adds
        )

    def run(
        self, query_ids: np.ndarray, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Match the exact part of each query, then extend in ``direction``, trying the edit at every position."""
        query_ids = yield from self._finish_long_words(
            query_ids[self._firsts[query_ids] <= self._lasts[query_ids]], direction
        )
        start_pos, end_pos = (
            (self._firsts, self._lasts)
            if direction == RIGHT
            else (self._lasts, self._firsts)
        )
        initial_intervals = self._index.empty_patterns(len(query_ids))
        query_ids, intervals = self._match_rest(
            query_ids, start_pos[query_ids], initial_intervals, -direction
        )
        positions = start_pos[query_ids]
        while len(query_ids):
            parents, edit_intervals = self._edits(
                query_ids, positions, intervals, direction
            )
            hit_ids, hit_intervals = self._match_rest(
                query_ids[parents], positions[parents], edit_intervals, direction
            )
            yield hit_ids, self._word_starts.searchsorted(
                self._index.locate(hit_intervals)
            )

            is_active = positions != end_pos[query_ids]
            query_ids = query_ids[is_active]
            positions = positions[is_active] + direction
            intervals = intervals[:, is_active]
            intervals = self._index.extend(
                intervals,
                self._asked[self._beside(query_ids, positions, -direction)],
                direction,
            )
            has_match = intervals[SIZE] > 0
            query_ids = query_ids[has_match]
            positions = positions[has_match]
            intervals = intervals[:, has_match]

    def _finish_long_words(
        self, query_ids: np.ndarray, direction: int
    ) -> Generator[tuple[np.ndarray, np.ndarray], None, np.ndarray]:
        """Yield the matches of queries resolved by in-text verification, and return the remaining query ids."""
        is_pending = np.ones(len(query_ids), bool)
        for row in np.flatnonzero(self._lengths[query_ids] >= _LONG_WORD):
            query_id = query_ids[row]
            word = self._asked[self._starts[query_id] - 1 :][
                : self._asked_lengths[query_id] + 2
            ]
            if direction == RIGHT:
                text_positions = (
                    self._index.occurrences(word[: self._firsts[query_id] + 1]) + 1
                )
            else:
                text_positions = self._index.occurrences(
                    word[self._lasts[query_id] + self._takes[query_id] + 1 :]
                )
            if len(text_positions) <= _FEW_WORDS:
                candidate_ids = (
                    self._word_starts.searchsorted(
                        text_positions[text_positions > 0], "right"
                    )
                    - 1
                )
                matches = candidate_ids[
                    [
                        self._is_hit(query_id, word[1:], word_id)
                        for word_id in candidate_ids
                    ]
                ]
                is_pending[row] = False
                yield np.full(len(matches), query_id), matches
        return query_ids[is_pending]

    def _is_hit(self, number: int, word: np.ndarray, word_id: int) -> bool:
        """Check whether query ``number`` matches the indexed word ``word_id``. ``word`` includes its end delimiter."""
        if self._word_lengths[word_id] != self._lengths[number]:
            return False
        candidate = self._text[self._word_starts[word_id] :][
            : self._lengths[number] + 1
        ]
        mismatches = word[: len(candidate)] != candidate[: len(word)]
        pos = mismatches.argmax()
        in_range = (
            mismatches[pos] and self._firsts[number] <= pos <= self._lasts[number]
        )
        return in_range and np.array_equal(
            word[pos + self._takes[number] :], candidate[pos + self._adds[number] :]
        )

    def _edits(
        self,
        query_ids: np.ndarray,
        positions: np.ndarray,
        intervals: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent pattern index and new interval of each edit that changes the character at ``positions``."""
        cursors = self._starts[query_ids] + positions
        adds_char = self._adds[query_ids]
        deletions = np.flatnonzero(
            ~adds_char
            & (self._asked[cursors] != self._asked.take(cursors + 1, mode="clip"))
        )
        branches, symbols, extended = self._index.branch(
            intervals[:, adds_char], direction
        )
        additions = np.flatnonzero(adds_char)[branches]
        is_edit = (symbols >= _FIRST_LETTER) & (
            symbols != self._asked[cursors[additions]]
        )
        return np.concatenate([deletions, additions[is_edit]]), np.hstack(
            [intervals[:, deletions], extended[:, is_edit]]
        )

    def _match_rest(
        self,
        query_ids: np.ndarray,
        positions: np.ndarray,
        intervals: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and intervals of queries that match from the edit to the delimiter in ``direction``."""
        cursors = self._beside(query_ids, positions, direction)
        matches = [(query_ids[:0], intervals[:, :0])]
        while len(query_ids):
            symbols = self._asked[cursors]
            intervals = self._index.extend(intervals, symbols, direction)
            has_match = intervals[SIZE] > 0
            is_end = symbols == _DELIMITER
            finished = np.flatnonzero(has_match & is_end)
            active = np.flatnonzero(has_match & ~is_end)
            if len(finished):
                matches.append((query_ids[finished], intervals.take(finished, axis=1)))
            query_ids = query_ids[active]
            cursors = cursors[active] + direction
            intervals = intervals.take(active, axis=1)
        return tuple(np.concatenate(parts, axis=-1) for parts in zip(*matches))

    def _beside(
        self, query_ids: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the query text offsets adjacent to the edits at ``positions``, in ``direction``."""
        return (
            self._starts[query_ids]
            + positions
            + (self._takes[query_ids] if direction == RIGHT else -1)
        )


def _join_with_delimiters(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a delimiter before, between and after the words; return the text and each word's new start offset."""
    return np.insert(symbols, offsets, _DELIMITER), offsets[:-1] + np.arange(
        1, len(offsets)
    )
