"""Vectorized splitting of text batches into words or pre-tokens.

Most pieces in a batch are duplicates, so pieces are dictionary-encoded. Each distinct piece is processed once, and
the results are mapped back to the texts without creating a Python object per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.normalizers import Replace
from xxhash import xxh3_64_intdigest

# The pre-tokenization regex of byte-level BPE vocabularies; ``pre_tokenize`` returns exactly its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

OTHER, SPACE, LETTER, NUMBER = range(4)
_LAST_PLANE_WITH_LETTERS = 3
# Start and stop code points of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, three Han ranges.
_UNSPACED_BLOCKS = np.array(
    [
        0xE00,
        0xF00,
        0x1000,
        0x10A0,
        0x1780,
        0x1800,
        0x3040,
        0x3100,
        0x3400,
        0xA000,
        0xF900,
        0xFB00,
        0x20000,
        0x40000,
    ]
)


@dataclass(frozen=True)
class Pieces:
    """Texts as dictionary-encoded pieces: text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of pieces in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def totals(self, piece_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's pieces, given one integer per distinct piece."""
        return np.diff(sizes_to_offsets(piece_values[self.codes])[self.bounds])

    def histograms(self, piece_bins: np.ndarray, num_bins: int) -> np.ndarray:
        """Count each text's pieces per bin, given the bin index of each distinct piece."""
        flat_indices = self.owners * num_bins + piece_bins[self.codes]
        return np.bincount(flat_indices, minlength=len(self.counts) * num_bins).reshape(
            -1, num_bins
        )

    def chained(self, piece_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of each text's pieces, given one list per distinct piece."""
        lists = piece_lists.take(self.codes)
        return pa.ListArray.from_arrays(
            lists.offsets.to_numpy()[self.bounds], lists.values
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert the texts to Python strings, avoiding the overhead of an Arrow scalar per element."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    """Combine the hashes of adjacent words into bigram hashes, using SplitMix64 mixing."""
    mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


@cache
def _code_point_classes() -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, since Python's Unicode version may differ."""
    code_points = [*range(0xD800), *range(0xE000, (_LAST_PLANE_WITH_LETTERS + 1) << 16)]
    characters = "".join(map(chr, code_points))
    char_classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (SPACE, r"\S+"),
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
    ):
        char_classes[
            list(
                map(ord, Replace(Regex(negated_pattern), "").normalize_str(characters))
            )
        ] = char_class
    return char_classes


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class (``SPACE``, ``LETTER``, ``NUMBER`` or ``OTHER``) for each byte of valid UTF-8."""
    table = _code_point_classes()
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[non_ascii] = table[code_points][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return char_classes


def pre_tokenize(texts: pa.Array, uncut: np.ndarray | None = None) -> Pieces:
    """Split texts into the matches of ``SPLIT_PATTERN``. Texts flagged in the ``uncut`` mask are not split."""
    data, offsets = to_utf8_bytes(texts)
    char_classes = classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of each non-trailing whitespace run; if it is a space, it prefixes the next piece.
    last_whitespace = np.flatnonzero(
        (char_classes == SPACE) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_split[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[data[matches + step] == byte]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True

    if uncut is not None:
        for text_idx in np.flatnonzero(uncut):
            is_split[offsets[text_idx] + 1 : offsets[text_idx + 1]] = False
    starts = np.flatnonzero(is_split)
    return _build_pieces(data, starts, np.searchsorted(starts, offsets))


def split_on_whitespace(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace, discarding the whitespace."""
    data, offsets = to_utf8_bytes(texts)
    return _extract_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )[0]


def split_before_spaces(texts: pa.Array) -> Pieces:
    """Split texts before each run of spaces. Concatenating the pieces restores the original text."""
    data, offsets = to_utf8_bytes(texts)
    is_space = data == 0x20
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_space[1:] & ~is_space[:-1]
    is_split[offsets] = True
    starts = np.flatnonzero(is_split)
    return _build_pieces(data, starts, np.searchsorted(starts, offsets))


def split_alphanumeric_words(texts: pa.Array) -> tuple[Pieces, np.ndarray]:
    """Return the runs of letters and digits, and the byte offset of each within its text.

    In scripts written without spaces, every character is treated as a word.
    """
    data, offsets = to_utf8_bytes(texts)
    boundaries = np.concatenate([offsets, *_find_unspaced_characters(data)])
    words, starts = _extract_runs(
        data, offsets, classify_bytes(data) >= LETTER, boundaries
    )
    return words, starts - offsets[words.owners]


def _find_unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of characters in ``_UNSPACED_BLOCKS``. All are 3 or 4 bytes long."""
    starts = np.flatnonzero(data >= 0xE0)
    first, second, third = (data[starts + step].astype(np.int64) for step in range(3))
    is_four_bytes = first >= 0xF0
    code_points = (
        (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    ) << 6 * is_four_bytes
    is_unspaced = _UNSPACED_BLOCKS.searchsorted(code_points, "right") % 2 == 1
    return starts[is_unspaced], (starts + 3 + is_four_bytes)[is_unspaced]


def _extract_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray, boundaries: np.ndarray
) -> tuple[Pieces, np.ndarray]:
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return (
        _build_pieces(
            data[mask],
            sizes_to_offsets(stops - starts),
            np.searchsorted(starts, offsets),
        ),
        starts,
    )


def _build_pieces(data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray) -> Pieces:
    all_pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = all_pieces.dictionary_encode()
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), bounds)


class PieceCache:
    """LRU cache of ``compute`` results for up to ``capacity`` pieces, each at most ``max_bytes`` long.

    Entries are stored in Arrow arrays, which use a sixth of the memory of a dict.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        capacity: int = 1 << 19,
        max_bytes: int = 48,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._known = pa.record_batch(
            {"piece": pa.array([], pa.large_string()), "value": compute([])}
        )

    def lookup(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the value for each of ``distinct_pieces``, computing it on a cache miss."""
        positions = pc.index_in(self._known["piece"], distinct_pieces)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_pieces)), hits)
        computed = self._compute(to_python_strings(distinct_pieces.take(misses)))
        values = pa.concat_arrays(
            [self._known["value"].filter(positions.is_valid()), computed]
        )
        order = np.empty(len(distinct_pieces), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(distinct_pieces))
        values = values.take(order)

        is_cacheable = pc.less_equal(pc.binary_length(distinct_pieces), self._max_bytes)
        recent_entries = pa.record_batch(
            {"piece": distinct_pieces, "value": values}
        ).filter(is_cacheable)
        self._known = pa.concat_batches(
            [recent_entries, self._known.filter(positions.is_null())]
        )[: self._capacity]
        return values
