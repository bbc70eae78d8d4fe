"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file.

A pre-token starts as a linked list of single bytes. The adjacent pair with the lowest rank is merged first, with
ties going to the leftmost pair. Rescanning for that pair after every merge takes quadratic time, so one long run
of letters or digits can stall a task. Candidate pairs are kept in a priority queue (``RankQueue``) instead, which
makes encoding close to linear in the length of the pre-token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.llm.pieces import PieceCache, sizes_to_offsets, pre_tokenize
from termwatch.llm.vocabularies import (
    BYTE_BPE_RANKS,
    TOKEN_IDS_TYPE,
    parse_ranks,
    resolve_vocabulary_path,
)
from termwatch.llm.workers import (
    PerWorker,
    bounded_slices,
    apply_text_udf,
    prepare_workers,
)

_WORD_BITS = 256
_BIT_MASKS = [1 << bit for bit in range(_WORD_BITS)]


class RankQueue:
    """A priority queue of linked-list positions, with one bucket per merge rank indexed by a two-level bitmap.

    A leaf bit is set while its bucket is non-empty, and a summary bit is set while its leaf word is non-zero.
    Two find-first-set operations therefore locate the lowest queued rank.
    """

    def __init__(self, rank_count: int) -> None:
        self._buckets: defaultdict[int, list[int]] = defaultdict(list)
        self._leaves = [0] * (rank_count // _WORD_BITS + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue the pair starting at ``position`` with priority ``rank``."""
        word_index = rank // _WORD_BITS
        heappush(self._buckets[rank], position)
        self._leaves[word_index] |= _BIT_MASKS[rank % _WORD_BITS]
        self._summary |= 1 << word_index

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the lowest ``(rank, position)`` until the queue is empty, including entries pushed during iteration."""
        buckets, leaves = self._buckets, self._leaves
        while summary := self._summary:
            word_index = (summary & -summary).bit_length() - 1
            leaf = leaves[word_index]
            lowest_bit = leaf & -leaf
            rank = word_index * _WORD_BITS + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                leaves[word_index] = leaf ^ lowest_bit
                if leaf == lowest_bit:
                    self._summary = summary & (summary - 1)
            yield rank, position


class BytePairCodec:
    """A BPE encoder and decoder for one rank file. A token's rank is also its id."""

    def __init__(self, rank_file: bytes) -> None:
        self._ranks = parse_ranks(rank_file)
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._queue = RankQueue(len(self._tokens))
        self._cache = PieceCache(
            lambda pieces: pa.array(
                (self.merge(piece.encode()) for piece in pieces), TOKEN_IDS_TYPE
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces = pre_tokenize(texts)
        return pieces.chained(self._cache.lookup(pieces.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(piece)
        if (token_id := get_rank(piece)) is not None:
            return [token_id]

        # Symbols are indexed by their first byte's position. ``pair_ranks`` holds the rank of each paired with the next.
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        pair_ranks = [
            get_rank(piece[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)

        for rank, start in self._queue.drain():
            if pair_ranks[start] != rank:
                continue  # Stale entry: one of the two symbols has been merged since it was pushed.
            right_start = next_pos[start]
            stop = next_pos[start] = next_pos[right_start]
            prev_pos[stop] = start
            pair_ranks[right_start] = None
            pair_ranks[start] = right_rank = (
                get_rank(piece[start : next_pos[stop]]) if stop < size else None
            )
            if right_rank is not None:
                push(right_rank, start)
            if start:
                prev_start = prev_pos[start]
                pair_ranks[prev_start] = left_rank = get_rank(piece[prev_start:stop])
                if left_rank is not None:
                    push(left_rank, prev_start)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids


def with_token_ids(
    docs: DataFrame, rank_file: str = BYTE_BPE_RANKS, output_col: str = "ids"
) -> DataFrame:
    """Add an array of token ids for each text, empty for null or empty text. Special tokens are not recognised."""
    codec = _get_codec(docs, rank_file)
    return docs.withColumn(
        output_col,
        apply_text_udf(
            docs.sparkSession, lambda texts: codec.get().encode(texts), "array<int>"
        ),
    )


def with_decoded_bytes(
    df: DataFrame,
    ids_col: str = "ids",
    rank_file: str = BYTE_BPE_RANKS,
    output_col: str = "decoded",
) -> DataFrame:
    """Add the bytes decoded from ``ids_col``, or null if the array is null or has a null or unknown id.

    The result is binary because a token sequence may end in the middle of a multi-byte character.
    """
    prepare_workers(df.sparkSession)
    codec = _get_codec(df, rank_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in bounded_slices(
                batch.value_lengths().fill_null(0).to_numpy()
            ):
                yield codec.get().decode(batch[batch_slice])

    return df.withColumn(output_col, F.arrow_udf(decode, "binary")(ids_col))


def with_round_trip(
    docs: DataFrame, rank_file: str = BYTE_BPE_RANKS, output_col: str = "tokens"
) -> DataFrame:
    """Add a struct of each text's token ``ids`` and the bytes ``decoded`` from them, using a single Python UDF."""
    codec = _get_codec(docs, rank_file)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["ids", "decoded"]
        )

    return docs.withColumn(
        output_col,
        apply_text_udf(
            docs.sparkSession, encode_and_decode, "ids array<int>, decoded binary"
        ),
    )


def _get_codec(df: DataFrame, rank_file: str) -> PerWorker[BytePairCodec]:
    return PerWorker(df.sparkSession, BytePairCodec, resolve_vocabulary_path(rank_file))
