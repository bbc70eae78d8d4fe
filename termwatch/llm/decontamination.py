"""Benchmark decontamination: detect benchmark items that have leaked into documents.

Text is split into words: runs of letters and digits, or single characters in scripts without spaces. Matching is
case-insensitive and ignores whitespace and punctuation. For each item size, a sliding window of that many words
moves over the full text with a stride of one word. The window's SimHash, computed over word bigrams, is looked up
among the items of that size, and every item within the Hamming radius becomes a candidate. A text with fewer words
than the item is treated as a single window. An exact copy has distance 0, so it is always detected.

Each candidate is then verified against the actual words. Its *similarity* is the fraction of the item's shingle
weight present in the window. Shingles are weighted by inverse document frequency across items, so a preamble shared
by many items contributes little. An item no longer than a shingle is a single shingle and only matches exactly.

The benchmark is broadcast in size-bounded blocks, with one pass over the documents per block. The search does not
shuffle documents, so duplicates and common passages cannot cause skew. All passes but the last materialize only
the leaks they find, keyed by a hash of the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.llm.corpus import unique_column_name, sanitize_text
from termwatch.llm.pieces import (
    hash_bigrams,
    split_alphanumeric_words,
    to_python_strings,
    hash_words,
)
from termwatch.llm.window_search import HammingIndex, CumulativeBitVotes, simhash
from termwatch.llm.workers import apply_text_udf
from termwatch.operators.joins import join_lookup
from termwatch.operators.ordered import in_order
from termwatch.session import materialize, materialize_parts, create_local_dataframe

# Fingerprints are computed in chunks that fit in the CPU cache, and several chunks are batched into one lookup.
_WINDOWS_AT_ONCE = 48_000
_STEPS_PER_LOOKUP = 8
_LEAKS_SCHEMA = "array<struct<item_id long, start_byte long, stop_byte long, distance int, similarity double>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start_byte": pa.int64(),
        "stop_byte": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)
# Index overhead per item at the default radius, excluding the item's own words.
_INDEX_BYTES_PER_ITEM = 22 << 10
# Overhead of the lookup tables shared by all items of the same size.
_INDEX_BYTES_PER_SIZE = 304 << 10


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds and the approximate size in bytes of each broadcast block of the benchmark index."""

    radius: int = 15
    shingle_words: int = 5
    min_similarity: float = 0.8
    block_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.radius < 16
            and self.shingle_words >= 2
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "needs a radius below 16, shingles of two words or more, and a similarity in (0, 1]"
            )


def _shingles(words: Sequence[str], length: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(length)))


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    wording: str
    weights: np.ndarray
    size: int
    fingerprint: int

    def similarity(self, window: Sequence[str]) -> float:
        """Return the fraction of shingle weight found in ``window``, matching repeated shingles one-to-one."""
        length = self.size - len(self.weights) + 1
        # Early exit, as most candidates share no shingle: every window shingle contains a full half-length chunk.
        half_length = (length + 1) // 2
        if not any(
            " ".join(chunk) in self.wording
            for chunk in batched(window, half_length)
            if len(chunk) == half_length
        ):
            return 0.0
        remaining_counts = Counter(_shingles(window, length))
        match_mask = []
        for shingle in _shingles(self.wording.split(" "), length):
            match_mask.append(remaining_counts[shingle] > 0)
            remaining_counts[shingle] -= 1
        return float(self.weights[match_mask].sum() / self.weights.sum())


class _BenchmarkIndex:
    """Search index over one benchmark block, with a Hamming index per item size."""

    def __init__(self, rows: Sequence[dict], settings: LeakSettings) -> None:
        self._min_similarity = settings.min_similarity
        self._shingle_words = settings.shingle_words
        self._items: dict[int, list[_BenchmarkItem]] = defaultdict(list)
        for row in rows:
            word_hashes = hash_words(row["words"])
            fingerprint = simhash(
                hash_bigrams(word_hashes) if len(word_hashes) > 1 else word_hashes
            )
            item = _BenchmarkItem(
                row["item_id"],
                " ".join(row["words"]),
                np.array(row["weights"]),
                len(word_hashes),
                fingerprint,
            )
            self._items[item.size].append(item)
        self._indexes = {}
        for size, items in self._items.items():
            radius = settings.radius if size > settings.shingle_words else 0
            self._indexes[size] = HammingIndex(
                np.array([item.fingerprint for item in items], np.uint64), radius
            )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the most similar window for each item found in each text, keeping the first on ties."""
        words, byte_offsets = split_alphanumeric_words(texts)
        vocab = to_python_strings(words.distinct)
        folded_vocab = list(map(str.casefold, vocab))
        word_hashes = hash_words(folded_vocab)[words.codes]
        text_indices = words.owners
        bigram_hashes = hash_bigrams(word_hashes)
        max_words = int(words.counts.max())
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        candidates = (
            self._words(word_hashes),
            self._windows(bigram_hashes, max_words),
            self._short_texts(bigram_hashes, words.bounds),
        )
        for first, last, item, distance in chain(*candidates):
            matches = best_matches[text_indices[first]]
            best_similarity = (
                matches[item.item_id][-1] if item.item_id in matches else 0.0
            )
            if text_indices[first] != text_indices[last] or best_similarity == 1:
                continue
            similarity = item.similarity(
                [folded_vocab[code] for code in words.codes[first : last + 1].tolist()]
            )
            if similarity >= self._min_similarity and similarity > best_similarity:
                stop_byte = byte_offsets[last] + len(vocab[words.codes[last]].encode())
                matches[item.item_id] = (
                    item.item_id,
                    byte_offsets[first],
                    stop_byte,
                    distance,
                    similarity,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            pa.list_(_LEAK_ARROW_TYPE),
        )

    def _windows(
        self, bigram_hashes: np.ndarray, max_words: int
    ) -> Iterator[tuple[int, int, _BenchmarkItem, int]]:
        """Yield (first word, last word, item, distance) for each window within the radius of a same-size item."""
        sizes = [size for size in self._indexes if 1 < size <= max_words]
        if not sizes:
            return
        chunk_size = max(_WINDOWS_AT_ONCE, *sizes)
        for offsets in batched(
            range(0, len(bigram_hashes), chunk_size), _STEPS_PER_LOOKUP
        ):
            probes = defaultdict(list)
            for offset in offsets:
                votes = CumulativeBitVotes(
                    bigram_hashes[offset : offset + chunk_size + max(sizes)], max(sizes)
                )
                for size in sizes:
                    fingerprints = votes.fingerprints(size - 1)[:chunk_size]
                    positions = self._indexes[size].possible(fingerprints)
                    probes[size].append((offset + positions, fingerprints[positions]))
            for size, chunks in probes.items():
                window_starts, fingerprints = map(np.concatenate, zip(*chunks))
                for probe_idx, item_idx in sorted(
                    set(self._indexes[size].within_radius(fingerprints))
                ):
                    first = int(window_starts[probe_idx])
                    item = self._items[size][item_idx]
                    yield first, first + size - 1, item, (
                        item.fingerprint ^ int(fingerprints[probe_idx])
                    ).bit_count()

    def _words(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, _BenchmarkItem, int]]:
        """Like ``_windows``, but for single-word items, whose fingerprint is the word's hash."""
        matches = (
            sorted(set(self._indexes[1].within_radius(word_hashes)))
            if 1 in self._indexes
            else ()
        )
        return (
            (word_idx, word_idx, self._items[1][item_idx], 0)
            for word_idx, item_idx in matches
        )

    def _short_texts(
        self, bigram_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, _BenchmarkItem, int]]:
        """Like ``_windows``, but for entire texts within the radius of a longer item."""
        word_counts = np.diff(bounds)
        text_indices = np.flatnonzero(
            (word_counts >= self._shingle_words) & (word_counts < max(self._indexes))
        )
        text_indices = text_indices[np.argsort(word_counts[text_indices])]
        spans = list(
            zip(bounds[text_indices].tolist(), (bounds[text_indices + 1] - 1).tolist())
        )
        fingerprints = np.array(
            [simhash(bigram_hashes[first:last]) for first, last in spans], np.uint64
        )
        for size, index in self._indexes.items():
            for span_idx, item_idx in sorted(
                set(
                    index.within_radius(
                        fingerprints[: word_counts[text_indices].searchsorted(size)]
                    )
                )
            ):
                item = self._items[size][item_idx]
                yield *spans[span_idx], item, (
                    item.fingerprint ^ int(fingerprints[span_idx])
                ).bit_count()


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    output: str = "leaks",
) -> DataFrame:
    """Add an array column of the ``benchmark`` items (``item_id``, ``text``) found in each text, sorted by item.

    Each entry contains the ``item_id``, the window's UTF-8 offsets ``start_byte`` and ``stop_byte``, the Hamming
    ``distance`` between the fingerprints and the ``similarity``. If several windows match, the most similar is
    reported, with ties going to the first. Uncontaminated, null and empty texts get an empty array. Items are
    deduplicated, and those with no words are ignored. All other items are matched, so filter out any that are too
    short to be evidence of a leak.
    """
    spark = docs.sparkSession
    items = _build_benchmark_blocks(benchmark, settings)
    block_ids = sorted(
        row["block"] for row in items.select("block").distinct().collect()
    )
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    text_hash_col = unique_column_name()
    prior_leaks_col = unique_column_name()

    def broadcast_index(block_id: int) -> Broadcast:
        rows = items.filter(F.col("block") == block_id).toArrow().to_pylist()
        return spark.sparkContext.broadcast(_BenchmarkIndex(rows, settings))

    def find_leaks(index: Broadcast) -> Column:
        return apply_text_udf(
            spark, lambda texts: index.value.leaks(texts), _LEAKS_SCHEMA
        )

    def scan_prior_blocks() -> Iterator[DataFrame]:
        for index in map(broadcast_index, block_ids[:-1]):
            contaminated = docs.select("text", find_leaks(index).alias("leaks")).filter(
                F.size("leaks") > 0
            )
            yield contaminated.select(
                F.sha2(sanitize_text(), 256).alias(text_hash_col), "leaks"
            ).distinct()
            index.destroy()

    if len(block_ids) < 2:
        return docs.withColumn(
            output,
            F.sort_array(
                find_leaks(broadcast_index(block_ids[0])) if block_ids else empty_leaks
            ),
        )
    prior_leaks = materialize_parts(
        scan_prior_blocks(),
        create_local_dataframe(
            spark, [], f"{text_hash_col} string, leaks {_LEAKS_SCHEMA}"
        ),
    )
    leaks_by_text = materialize(
        prior_leaks.groupBy(text_hash_col).agg(
            F.flatten(F.collect_list("leaks")).alias(prior_leaks_col)
        )
    )
    scanned_docs = docs.withColumns(
        {
            text_hash_col: F.sha2(sanitize_text(), 256),
            output: find_leaks(broadcast_index(block_ids[-1])),
        }
    )
    all_leaks = F.sort_array(F.concat(output, F.coalesce(prior_leaks_col, empty_leaks)))
    return (
        join_lookup(scanned_docs, leaks_by_text, [text_hash_col], "left")
        .withColumn(output, all_leaks)
        .drop(text_hash_col, prior_leaks_col)
    )


def remove_leaked_docs(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows whose text contains any ``benchmark`` item."""
    leaks_col = unique_column_name()
    return (
        with_leaks(docs, benchmark, settings, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _casefold_words(texts: pa.Array) -> pa.ListArray:
    words = split_alphanumeric_words(texts)[0]
    folded_vocab = pa.array(
        map(str.casefold, to_python_strings(words.distinct)), pa.string()
    )
    return pa.ListArray.from_arrays(words.bounds, folded_vocab.take(words.codes))


def _build_benchmark_blocks(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return the distinct, non-empty items with their ``words``, ordered shingle ``weights`` and assigned ``block``."""
    words = F.col("words")
    length = F.least(F.size(words), F.lit(settings.shingle_words))
    casefolded_words = apply_text_udf(
        benchmark.sparkSession, _casefold_words, "array<string>"
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), casefolded_words.alias("words")
    ).filter(F.size(words) > 0)
    items = materialize(
        items.distinct().withColumn(
            "item", F.sha2(F.to_json(F.struct("item_id", words)), 256)
        )
    )

    def build_shingle(start: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    shingle_array = F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), build_shingle
    )
    shingles = items.select(
        "item", F.posexplode(shingle_array).alias("place", "shingle")
    )
    doc_freqs = (
        items.select(F.explode(F.array_distinct(shingle_array)).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    idf_weight = F.log1p(items.count() / F.col("count")).alias("weight")
    weights = join_lookup(shingles, doc_freqs, ["shingle"]).groupBy("item")
    weights = weights.agg(
        F.sort_array(F.collect_list(F.struct("place", idf_weight)))["weight"].alias(
            "weights"
        )
    )

    counted_items = items.withColumn("n_words", F.size(words))
    amortized_overhead = counted_items.groupBy("n_words").agg(
        F.ceil(_INDEX_BYTES_PER_SIZE / F.count("*")).alias("share")
    )
    item_bytes = (
        _INDEX_BYTES_PER_ITEM
        + F.col("share")
        + F.octet_length(F.array_join(words, " "))
        + 8 * F.size(words)
    )
    weighted_items = join_lookup(counted_items, amortized_overhead, ["n_words"]).join(
        weights, "item"
    )
    sized_items = materialize(
        weighted_items.withColumns({"bytes": item_bytes, "benchmark": F.lit(0)})
    )
    items_with_offsets = in_order(
        sized_items,
        ["benchmark"],
        [F.size(words), "item"],
        sum_before={"bytes_before": "bytes"},
    )
    block_id = F.floor(F.col("bytes_before") / settings.block_bytes)
    return materialize(
        items_with_offsets.select(
            "item_id", "words", "weights", block_id.alias("block")
        )
    )
