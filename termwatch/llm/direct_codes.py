"""Token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant bits first, up to its last non-zero chunk. Level ``k`` stores chunk
``k`` of every id that has one. A continuation bitmap marks the ids with further chunks, and the number of set bits
before an id (its rank) is its position in the next level. A rank directory returns that number in constant time, so
random access to a token takes a few small reads and does not decode neighbouring tokens.

Files are little-endian, with the following layout:

=========  ========================================================================================
header     ``DAC1``, the number of levels (uint32) and the number of documents (uint64)
shapes     per level, the chunk width in bits and the number of chunks (uint64 each)
documents  per document, its id (int64), a non-null id flag (one byte) and its token count (uint32)
levels     the packed chunks; then, except in the last level, the continuation bitmap and the number
           of its set bits before every 512th bit (uint32 each)
=========  ========================================================================================
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

DEFAULT_WIDTHS = (8, 4, 4, 8, 8)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_MAGIC = b"DAC1"
_HEADER_STRUCT = struct.Struct("<4sIQ")
_SHAPE_STRUCT = struct.Struct("<QQ")
_RANK_STRUCT = struct.Struct("<I")
_RANK_BLOCK_BYTES = 64


def validate_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the chunk widths pack evenly into bytes and total 32 bits."""
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) != 32:
        raise ValueError("chunk widths must be 1, 2, 4 or 8 bits and add up to 32")


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return np.packbits(chunks, bitorder="little")
    chunks_per_byte = 8 // width
    packed = chunks[::chunks_per_byte].copy()
    for slot in range(1, chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return packed


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return np.unpackbits(packed, bitorder="little")
    return np.stack(
        [(packed >> shift) & ((1 << width) - 1) for shift in range(0, 8, width)], axis=1
    ).ravel()


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    block_offsets = np.arange(0, len(bitmap), _RANK_BLOCK_BYTES)
    popcounts = np.add.reduceat(np.bitwise_count(bitmap), block_offsets, dtype=np.int64)
    return (np.cumsum(popcounts) - popcounts).astype("<u4")


class CodeWriter:
    """Buffers and writes the documents of one file, using about three bytes of memory per token."""

    def __init__(self, widths: Sequence[int] = DEFAULT_WIDTHS) -> None:
        self.n_documents = self.n_tokens = 0
        self._widths = widths
        self._documents: list[np.ndarray] = []
        self._chunks: list[list[np.ndarray]] = [[] for _ in widths]
        self._continuations: list[list[np.ndarray]] = [[] for _ in widths]

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Buffer ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        self._documents.append(documents)
        self.n_documents += len(documents)
        self.n_tokens += len(ids)
        for width, chunks, continuations in zip(
            self._widths, self._chunks, self._continuations
        ):
            if not len(ids):
                break
            chunks.append(ids.astype(np.uint8) & ((1 << width) - 1))
            ids = ids >> width
            continuations.append(ids != 0)
            ids = ids.compress(continuations[-1])

    def write(self, file: pa.NativeFile) -> None:
        """Write the buffered data to ``file``, omitting empty levels."""
        n_levels = sum(1 for chunks in self._chunks if chunks)
        file.write(_HEADER_STRUCT.pack(_MAGIC, n_levels, self.n_documents))
        for level in range(n_levels):
            file.write(
                _SHAPE_STRUCT.pack(
                    self._widths[level], sum(map(len, self._chunks[level]))
                )
            )
        for documents in self._documents:
            file.write(documents.tobytes())
        for level in range(n_levels):
            file.write(_pack(np.concatenate(self._chunks[level]), self._widths[level]))
            if level + 1 < n_levels:
                bitmap = _pack(np.concatenate(self._continuations[level]), 1)
                file.write(bitmap)
                file.write(_build_rank_directory(bitmap))


@dataclass(frozen=True)
class _Level:
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeReader:
    """Random-access reader that fetches only the bytes needed for a requested token range."""

    def __init__(self, file: pa.NativeFile) -> None:
        magic, n_levels, self._n_documents = _HEADER_STRUCT.unpack(
            file.read_at(_HEADER_STRUCT.size, 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a file of directly addressable codes")
        shapes = list(
            _SHAPE_STRUCT.iter_unpack(
                file.read_at(n_levels * _SHAPE_STRUCT.size, _HEADER_STRUCT.size)
            )
        )
        self.n_tokens = shapes[0][1] if shapes else 0
        self._file = file
        self._documents_at = _HEADER_STRUCT.size + n_levels * _SHAPE_STRUCT.size
        self._levels: list[_Level] = []
        end = chunks_offset = (
            self._documents_at + self._n_documents * DOCUMENT_DTYPE.itemsize
        )
        for width, count in shapes:
            end = chunks_offset + (count * width + 7) // 8
            bitmap_bytes = (count + 7) // 8
            self._levels.append(_Level(width, chunks_offset, end, end + bitmap_bytes))
            chunks_offset = (
                end
                + bitmap_bytes
                + len(range(0, bitmap_bytes, _RANK_BLOCK_BYTES)) * _RANK_STRUCT.size
            )
        if file.size() != end:
            raise ValueError(f"the file has {file.size()} bytes instead of {end}")

    def documents(self) -> np.ndarray:
        """Return the ``DOCUMENT_DTYPE`` records in the order their tokens are stored."""
        return np.frombuffer(
            self._file.read_at(
                self._n_documents * DOCUMENT_DTYPE.itemsize, self._documents_at
            ),
            DOCUMENT_DTYPE,
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {stop} are not among the file's {self.n_tokens}"
            )
        return self._values(0, start, stop) if start < stop else np.empty(0, np.uint32)

    def _values(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._fields(level.chunks_at, level.width, start, stop).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            continued_indices = np.flatnonzero(
                self._fields(level.bitmap_at, 1, start, stop).view(bool)
            )
            if len(continued_indices):
                next_start = self._rank(level, start)
                values[continued_indices] |= (
                    self._values(
                        depth + 1, next_start, next_start + len(continued_indices)
                    )
                    << level.width
                )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        """Count the ids before ``position`` that continue into the next level."""
        block, bit_offset = divmod(position, 8 * _RANK_BLOCK_BYTES)
        (block_rank,) = _RANK_STRUCT.unpack(
            self._file.read_at(
                _RANK_STRUCT.size, level.ranks_at + block * _RANK_STRUCT.size
            )
        )
        return block_rank + int(
            self._fields(level.bitmap_at, 1, position - bit_offset, position).sum()
        )

    def _fields(
        self, section_offset: int, width: int, start: int, stop: int
    ) -> np.ndarray:
        first_byte, first_slot = divmod(start, 8 // width)
        packed = self._file.read_at(
            (stop * width + 7) // 8 - first_byte, section_offset + first_byte
        )
        return _unpack(np.frombuffer(packed, np.uint8), width)[
            first_slot : first_slot + stop - start
        ]
