"""Brute-force reference implementations of spelling groups and periodic runs."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").translate(_LOWER_CASE))


def find_spelling_groups(
    words: Iterable[str], min_letters: int = 7, min_count: int = 2, ratio: int = 10
) -> list[dict]:
    """Group spelling variants by enumerating every single-character edit of every word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_letters and n >= min_count
    }
    letters, rows = {"", *"".join(counts)}, {}
    for word, n in counts.items():
        splits = [
            (word[:pos], word[pos + n_deleted :])
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors = (
            {left + letter + right for left, right in splits for letter in letters}
            & counts.keys()
        ) - {word}
        correction = min(
            neighbors, key=lambda neighbor: (-counts[neighbor], neighbor), default=None
        )
        correction = (
            correction if correction and counts[correction] >= ratio * n else None
        )
        rows[word] = {
            "word": word,
            "form": correction,
            "root": word,
            "n": n,
            "n_near": len(neighbors),
            "form_n": counts.get(correction),
        }
    for row in rows.values():
        while rows[row["root"]]["form"]:
            row["root"] = rows[row["root"]]["form"]
    return list(rows.values())


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def find_periodic_runs(
    words: Sequence[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Compare the text with itself at every period. Return (start, length, period) runs sorted by start and period."""
    word_to_id, runs = {}, []
    word_ids = np.array(
        [word_to_id.setdefault(word, len(word_to_id)) for word in words]
    )
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, word_ids[period:] != word_ids[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for run_index in np.flatnonzero(
            lengths >= max(min_words, min_repeats * period)
        ):
            run = word_ids[
                boundaries[run_index] : boundaries[run_index] + lengths[run_index]
            ]
            if not any(
                (run[shorter_period:] == run[:-shorter_period]).all()
                for shorter_period in range(1, period)
            ):
                runs.append((int(boundaries[run_index]), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(
    words: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    repeated_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in repeated_positions]
