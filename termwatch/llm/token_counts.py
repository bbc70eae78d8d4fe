"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens. The first tier is a broadcast hash table with the token counts
of the corpus's most frequent pre-tokens. Misses fall back to the second tier, a per-worker cache in front of the
tokenizer library. Documents are never shuffled, and no row is ever keyed or shuffled by pre-token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from termwatch.llm.corpus import sanitize_text
from termwatch.llm.pieces import to_utf8_bytes
from termwatch.llm.vocabularies import (
    BYTE_BPE_TOKENIZER,
    HuggingFaceTokenizer,
    resolve_vocabulary_path,
)
from termwatch.llm.workers import (
    PerWorker,
    apply_text_udf,
    prepare_workers,
    text_slices,
)

MAX_TABLE_ENTRIES = 1 << 20
_KEY_BYTES = 16
_SUMMARY_SCHEMA = "pieces array<string>, counts array<long>"

# Odd multipliers with well-mixed bits, one for each half of a key.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class TokenCountTable:
    """An open-addressing hash table that maps pre-tokens of up to 15 bytes to their token counts.

    Each slot takes 17 bytes and the load factor is at most 0.5, so the largest table is 36 MB. Keys store the
    pre-token itself rather than its hash, so lookups have no false positives.
    """

    def __init__(self, pieces: pa.Array, lengths: np.ndarray) -> None:
        keys = _keys(pieces)
        if len(keys) > MAX_TABLE_ENTRIES or not _fits_key(pieces).all():
            raise ValueError(
                f"a table holds up to {MAX_TABLE_ENTRIES} pre-tokens shorter than {_KEY_BYTES} bytes"
            )
        self._slot_bits = max(len(keys) - 1, 0).bit_length() + 1
        self._keys = np.zeros((1 << self._slot_bits, 2), np.uint64)
        self._lengths = np.zeros(1 << self._slot_bits, np.uint8)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            first_per_slot = np.unique(slots, return_index=True)[1]
            inserted = first_per_slot[self._lengths[slots[first_per_slot]] == 0]
            self._keys[slots[inserted]] = keys[pending[inserted]]
            self._lengths[slots[inserted]] = lengths[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % len(self._lengths)

    def lookup(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = _keys(pieces)
        lengths = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            stored_lengths = self._lengths[slots]
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            lengths[pending[is_hit]] = stored_lengths[is_hit]
            is_collision = ~is_hit & (stored_lengths != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._lengths)
        return lengths

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ _HASH_MULTIPLIERS) >> np.uint64(64 - self._slot_bits)).astype(
            np.int64
        )


def _fits_key(pieces: pa.Array) -> np.ndarray:
    return pc.binary_length(pieces).to_numpy() < _KEY_BYTES


def _keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece into two 64-bit words: its zero-padded bytes followed by a length byte."""
    data, offsets = to_utf8_bytes(pieces)
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def build_token_count_table(
    docs: DataFrame, tokenizer_file: str = BYTE_BPE_TOKENIZER, entries: int = 1 << 15
) -> TokenCountTable:
    """Build a lookup table of the approximate top ``entries`` pre-tokens by frequency across all documents.

    Each task aggregates its partition into one top-k summary, and the summaries are merged in two stages. The
    choice of pre-tokens affects only performance, so a table can be reused across runs and corpora.
    """
    if not 0 < entries <= MAX_TABLE_ENTRIES:
        raise ValueError(f"entries must be from 1 to {MAX_TABLE_ENTRIES}")
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = PerWorker(
        spark, HuggingFaceTokenizer, resolve_vocabulary_path(tokenizer_file)
    )

    def count_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                pieces = tokenizer.get().split(batch["text"][row_slice])
                fits_key = _fits_key(pieces.distinct)
                yield pieces.distinct.filter(fits_key), np.bincount(pieces.codes)[
                    fits_key
                ]

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["pieces"], batch["counts"])
        )
        return _summary(
            ((pieces.values, counts.values.to_numpy()) for pieces, counts in rows),
            entries,
        )

    def compute_token_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for summary in merge_summaries(batches):
            pieces = summary["pieces"].values
            ids = tokenizer.get().piece_ids(pieces.cast(pa.large_string()))
            yield pa.record_batch({"piece": pieces, "length": ids.value_lengths()})

    texts = docs.select(sanitize_text().alias("text"))
    task_summaries = texts.mapInArrow(
        lambda batches: _summary(count_pieces(batches), entries), _SUMMARY_SCHEMA
    )
    core_summaries = task_summaries.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(merge_summaries, _SUMMARY_SCHEMA)
    top_pieces = (
        core_summaries.repartition(1)
        .mapInArrow(compute_token_lengths, "piece string, length int")
        .toArrow()
    )
    return TokenCountTable(
        top_pieces["piece"].combine_chunks(), top_pieces["length"].to_numpy()
    )


def _summary(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts incrementally, keeping the top ``entries`` after each merge. Yields at most one row."""
    pieces, counts = pa.array([], pa.string()), np.zeros(0, np.int64)
    for batch_pieces, batch_counts in partial_counts:
        merged = pa.concat_arrays(
            [pieces, batch_pieces.cast(pa.string())]
        ).dictionary_encode()
        sums = np.bincount(
            merged.indices.to_numpy(), np.concatenate([counts, batch_counts])
        ).astype(np.int64)
        top_indices = np.argsort(sums)[-entries:]
        pieces, counts = merged.dictionary.take(top_indices), sums[top_indices]
    if len(pieces):
        columns = [
            pa.ListArray.from_arrays([0, len(pieces)], values)
            for values in (pieces, pa.array(counts))
        ]
        yield pa.record_batch(columns, names=["pieces", "counts"])


def with_token_counts(
    docs: DataFrame,
    table: TokenCountTable,
    tokenizer_file: str = BYTE_BPE_TOKENIZER,
    output_col: str = "tokens",
) -> DataFrame:
    """Add a struct column with ``n_tokens``, ``n_pre_tokens`` and ``n_table_hits`` (pre-tokens found in ``table``).

    The count matches the tokenizer library's for the whole text, with no added tokens or truncation. A special
    token's string counts as one token, and null or empty text has zero tokens. ``table`` must have been built with
    the same tokenizer.
    """
    spark = docs.sparkSession
    tokenizer = PerWorker(
        spark, HuggingFaceTokenizer, resolve_vocabulary_path(tokenizer_file)
    )
    broadcast_table = spark.sparkContext.broadcast(table)

    def count_tokens(texts: pa.Array) -> pa.StructArray:
        pieces = tokenizer.get().split(texts)
        lengths = broadcast_table.value.lookup(pieces.distinct)
        is_miss = lengths == 0
        lengths[is_miss] = (
            tokenizer.get()
            .piece_ids(pieces.distinct.filter(is_miss))
            .value_lengths()
            .to_numpy()
        )
        counts = [pieces.totals(lengths), pieces.counts, pieces.totals(~is_miss)]
        return pa.StructArray.from_arrays(
            counts, ["n_tokens", "n_pre_tokens", "n_table_hits"]
        )

    return docs.withColumn(
        output_col,
        apply_text_udf(
            spark, count_tokens, "n_tokens long, n_pre_tokens long, n_table_hits long"
        ),
    )
