"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A *run* is a maximal span of words that repeats with some minimal period. Runs are detected online, using sparse
dynamic programming over the diagonals of the text's self-match matrix. Each previous occurrence of a word
increments the match length of the diagonal at that lag. A diagonal that is not extended has ended, and is emitted
as a run immediately if it is long enough. No shuffle is required.

Two lossless pruning rules keep the computation sparse. Every bigram in a run occurs several times, so texts are
split at rarer bigrams. And where a few words are so frequent that visiting all their occurrences would take
quadratic time, each word is only compared with occurrences that could be one minimal period earlier.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termwatch.llm.pieces import Pieces, split_on_whitespace
from termwatch.llm.workers import apply_text_udf

_RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, n_dropped long, collapsed string"
_RUNS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
)
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)

# Above this mean number of previous occurrences per word, pruning them is cheaper than visiting them all.
_HIGH_OCCURRENCE_THRESHOLD = 32

# Previous occurrences of a word, as (lag, known length of the match ending at that occurrence).
Occurrences = Iterable[tuple[int, int]]


class PeriodicRun(NamedTuple):
    """A run's zero-based start index, length and minimal period, all in words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run must repeat at least three times")


def with_periodic_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds(), output: str = "periodic"
) -> DataFrame:
    """Add a struct column with each text's ``n_words``, ``runs``, ``n_dropped`` word count and ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. Runs may overlap or nest, and are sorted by start and
    then period. Words after the first period of a run are dropped along with their leading whitespace; the rest of
    the text is unchanged. A null or empty text has no runs and an empty collapsed text.
    """
    return docs.withColumn(
        output,
        apply_text_udf(
            docs.sparkSession, partial(find_runs, rule=rule), _RESULT_SCHEMA
        ),
    )


def find_runs(texts: pa.Array, rule: RunThresholds) -> pa.StructArray:
    """Compute the ``with_periodic_runs`` result struct for a batch of texts."""
    words = split_on_whitespace(texts)
    runs = [[] for _ in range(len(texts))]
    for text_idx, start, stop in _find_candidate_spans(words, rule):
        codes, span_offset = words.codes[start:stop], start - int(
            words.bounds[text_idx]
        )
        counts = np.unique(codes, return_counts=True)[1]
        is_dense = counts @ (counts - 1) > 2 * _HIGH_OCCURRENCE_THRESHOLD * len(codes)
        occurrences = (nearest_occurrences if is_dense else all_occurrences)(
            codes, len(codes) // rule.min_repeats
        )
        runs[text_idx] += (
            run._replace(start=span_offset + run.start)
            for run in detect_runs(occurrences, rule)
        )

    n_dropped = np.zeros(len(texts), np.int64)
    collapsed = []
    for text_idx, text_runs in enumerate(runs):
        if text_runs:
            text_runs.sort(key=lambda run: (run.start, run.period))
            n_dropped[text_idx], collapsed_text = _collapse_runs(
                texts[text_idx].as_py(), text_runs
            )
            collapsed.append(collapsed_text)
    columns = {
        "n_words": words.counts,
        "runs": pa.array(runs, _RUNS_ARROW_TYPE),
        "n_dropped": n_dropped,
        "collapsed": pc.replace_with_mask(
            texts, n_dropped > 0, pa.array(collapsed, texts.type)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def detect_runs(
    occurrences_per_word: Iterable[Occurrences], rule: RunThresholds
) -> Iterator[PeriodicRun]:
    """Yield each run as soon as the word after it is read, given the previous occurrences of every word."""
    active: dict[int, int] = {}
    min_extra_repeats = rule.min_repeats - 1
    for pos, occurrences in enumerate(chain(occurrences_per_word, [()])):
        ended = active
        active = {
            lag: ended.pop(lag, known_len - 1) + 1 for lag, known_len in occurrences
        }
        if ended:
            # Multiples of a period end at the same position and cover the same words, so keep only the smallest.
            min_periods: dict[int, int] = {}
            for lag, match_len in ended.items():
                if (
                    match_len >= min_extra_repeats * lag
                    and match_len + lag >= rule.min_words
                ):
                    min_periods[match_len + lag] = min(
                        lag, min_periods.get(match_len + lag, lag)
                    )
            yield from (
                PeriodicRun(pos - length, length, period)
                for length, period in min_periods.items()
            )


def all_occurrences(codes: np.ndarray, max_lag: int) -> Iterator[Occurrences]:
    """For each word, yield all its previous occurrences within ``max_lag`` words."""
    positions_by_word = defaultdict(deque)
    for pos, word in enumerate(codes.tolist()):
        positions = positions_by_word[word]
        while positions and pos - positions[0] > max_lag:
            positions.popleft()
        yield [(pos - prev_pos, 1) for prev_pos in positions]
        positions.append(pos)


def nearest_occurrences(codes: np.ndarray, max_lag: int) -> Iterator[Occurrences]:
    """For each word, yield at most one previous occurrence per power-of-two lag range, which still finds every run.

    Within a run, an n-gram that spans a full minimal period last occurred exactly one period earlier. So for lags
    up to n = 1, 2, 4 and so on, only the latest occurrence of the n-gram ending at the current word matters.
    """
    ngram_ids = codes.astype(np.int64)
    width = 1
    match_chunks = [np.empty((3, 0), np.int64)]
    while width < 2 * max_lag:
        order = np.argsort(ngram_ids, kind="stable")
        is_repeat = np.diff(ngram_ids[order]) == 0
        lags = np.diff(order)
        is_candidate = is_repeat & (width // 2 < lags) & (lags <= min(width, max_lag))
        match_chunks.append(
            np.stack([order[1:] + width - 1, lags, np.full(len(lags), width)])[
                :, is_candidate
            ]
        )
        ngram_ids[order] = np.append(0, np.cumsum(~is_repeat))
        ngram_ids = ngram_ids[:-width] * len(codes) + ngram_ids[width:]
        width = 2 * width
    matches = np.hstack(match_chunks)
    matches = matches[:, np.argsort(matches[0])]
    for start, stop in pairwise(
        matches[0].searchsorted(np.arange(len(codes) + 1)).tolist()
    ):
        yield zip(*matches[1:, start:stop].tolist())


def _find_candidate_spans(
    words: Pieces, rule: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, stop) for each span that is long enough, with frequent enough bigrams, for a run."""
    text_indices = words.owners
    codes = words.codes.astype(np.int64)
    vocab_size = len(words.distinct)
    _, bigram_ids, counts = np.unique(
        (text_indices[1:] * vocab_size + codes[1:]) * vocab_size + codes[:-1],
        False,
        True,
        True,
    )
    is_frequent = (counts[bigram_ids] >= rule.min_repeats - 1) & (
        text_indices[1:] == text_indices[:-1]
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_long = ends + 1 - starts >= max(rule.min_words, rule.min_repeats)
    return zip(
        text_indices[starts[is_long]].tolist(),
        starts[is_long].tolist(),
        (ends[is_long] + 1).tolist(),
    )


def _collapse_runs(text: str, runs: Sequence[PeriodicRun]) -> tuple[int, str]:
    """Collapse each run to its first period, returning the number of dropped words and the remaining text."""
    word_ends = [0, *(word.end() for word in _WORD_PATTERN.finditer(text))]
    segments, n_dropped, cursor = [], 0, 0
    for start, stop in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        if stop > cursor:
            segments.append(text[word_ends[cursor] : word_ends[start]])
            n_dropped = n_dropped + stop - max(start, cursor)
            cursor = stop
    return n_dropped, "".join(segments) + text[word_ends[cursor] :]
