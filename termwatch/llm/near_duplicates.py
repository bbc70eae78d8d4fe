"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering on Hamming distance.

The pivot table holds each fingerprint's Hamming distances to a fixed set of pivot fingerprints. By the triangle
inequality, the largest difference between two rows is a lower bound on the distance between their fingerprints. Pairs
whose bound exceeds the maximum distance are pruned, and exact distances are computed only for the remaining candidates.

Pivot distances concentrate around 32, which makes them unsuitable as partition keys. Instead, fingerprints are
replicated into *buckets* (also called cells) keyed on subsets of their bits, chosen so that every close pair shares a
bucket. Oversized buckets are split recursively until they fit the size limit. No matches are lost, fingerprints are
deduplicated before comparison, and each task emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termwatch.llm.corpus import unique_column_name
from termwatch.llm.workers import apply_text_udf, prepare_workers
from termwatch.operators.components import connected_components
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
NUM_PIVOTS = 32
MAX_BUCKET_SIZE = 2048

_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_MATCHING_BLOCKS = 3
_BUCKET_KEYS = ["mask", "bits"]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a SimHash: the bits set in more than half of the text's XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, output_col: str = "fingerprint"
) -> DataFrame:
    """Add the ``simhash`` of each text as a signed 64-bit integer."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn(
        output_col, apply_text_udf(docs.sparkSession, compute_fingerprints, "long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its connected component).

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. Null and empty texts
    have fingerprint 0 and are matched like any other text. A group whose ids are all null has a null
    ``component_id``. Other columns are ignored.
    """
    fingerprinted = with_fingerprints(
        docs.select("doc_id", "text"), shingle_words
    ).drop("text")
    return group_fingerprints(materialize(fingerprinted), max_distance)


def without_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per near-duplicate group: the lowest id, with nulls last.

    Ties are broken by the lowest text hash, then by the row's JSON representation. Only the keys of dropped rows are
    joined to the documents, so no text is shuffled unless there are too many keys to broadcast.
    """
    doc_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprinted = with_fingerprints(
        docs.select(doc_key.alias("doc_id"), "text"), shingle_words
    ).drop("text")
    fingerprinted = materialize(fingerprinted)
    key_col = unique_column_name()
    row_col = unique_column_name()
    components = _assign_components(
        fingerprinted, max_distance, NUM_PIVOTS, MAX_BUCKET_SIZE
    )
    representatives = components.groupBy("component").agg(
        F.min("lowest_id").alias("doc_id"), F.lit(True).alias("stays")
    )
    key_stats = union_by_name([fingerprinted, representatives]).groupBy(
        F.col("doc_id").alias(key_col)
    )
    key_stats = key_stats.agg(
        F.count("fingerprint").alias("rows"), (F.count("stays") > 0).alias("stays")
    )
    duplicate_keys = materialize(key_stats.filter("rows > 1 OR NOT stays").drop("rows"))

    keyed_docs = docs.withColumn(key_col, doc_key)
    tied_keys = duplicate_keys.filter("stays").select(key_col)
    unique_docs = join_lookup(
        keyed_docs, duplicate_keys.select(key_col), [key_col], "left_anti"
    ).drop(key_col)
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_lookup(
        docs.select(doc_key.alias(key_col), F.struct("*").alias(row_col)),
        tied_keys,
        [key_col],
        "left_semi",
    )
    return unique_docs.union(
        tied_docs.groupBy(key_col)
        .agg(F.min_by(row_col, F.to_json(row_col)).alias(row_col))
        .select(f"{row_col}.*")
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_pivots: int = NUM_PIVOTS,
    max_cell_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    ``num_pivots`` and ``max_cell_size`` affect only performance, not the result.
    """
    components = materialize(
        _assign_components(df, max_distance, num_pivots, max_cell_size)
    )
    min_ids = components.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    component_ids = join_lookup(components, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(
        df.select("doc_id", "fingerprint"), component_ids, ["fingerprint"]
    )


def _assign_components(
    df: DataFrame, max_distance: int, num_pivots: int, max_cell_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``lowest_id`` and connected ``component`` label."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest_id"))
    )
    edges = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, num_pivots, max_cell_size
    )
    labelled_df = distinct_df.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, num_pivots: int, max_cell_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within ``max_distance``."""
    if not (
        0 <= max_distance <= 10
        and num_pivots > 0
        and max_cell_size >= 1 << max_distance
    ):
        raise ValueError(
            "needs a distance of 0 to 10 bits, a pivot, and cells of at least 2 ** max_distance"
        )
    prepare_workers(distinct_df.sparkSession)
    pivots = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(num_pivots)], np.uint64
    )

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_ids, fingerprints in _rebatch_by_bucket(batches):
            nodes, node_indices = np.unique(
                fingerprints.view(np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left, right in find_close_pairs(
                bucket_ids, fingerprints, pivots, max_distance
            ):
                _union_sets(roots, node_indices[left], node_indices[right])
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"fingerprint": nodes[is_non_root], "root": nodes[roots][is_non_root]}
            )

    buckets = (
        _build_bounded_buckets(distinct_df, max_distance, max_cell_size)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return buckets.select("mask", "fingerprint").mapInArrow(
        build_spanning_forest, "fingerprint long, root long"
    )


def find_close_pairs(
    bucket_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within ``max_distance``, in batches no larger than the input.

    Each bucket is sorted by distance to the first pivot, so a fingerprint is compared only with a narrow window of
    the ones that follow it.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((pivot_distances[:, 0], bucket_ids))
    bucket_ids = bucket_ids[order]
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    left = np.arange(len(order))
    for offset in count(1):
        left = left[left + offset < len(order)]
        left = left[
            (bucket_ids[left] == bucket_ids[left + offset])
            & (
                pivot_distances[left + offset, 0] - pivot_distances[left, 0]
                <= max_distance
            )
        ]
        if not len(left):
            return
        candidates = left[
            np.abs(pivot_distances[left] - pivot_distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield order[verified], order[verified + offset]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to each node pair in place. ``roots`` maps every node to the lowest node in its set."""
    while (differs := roots[left] != roots[right]).any():
        left = roots[left[differs]]
        right = roots[right[differs]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bucket ids, fingerprints) from sorted batches, rebatched so that no bucket spans two batches."""
    masks = fingerprints = np.zeros(0, np.uint64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy().view(np.uint64)])
        fingerprints = np.concatenate(
            [fingerprints, batch["fingerprint"].to_numpy().view(np.uint64)]
        )
        is_bucket_start = (np.diff(masks) != 0) | (np.diff(fingerprints & masks) != 0)
        bucket_ids = np.concatenate([[0], np.cumsum(is_bucket_start)])
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield bucket_ids[:last_bucket_start], fingerprints[:last_bucket_start]
        masks = masks[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield np.zeros(len(fingerprints), np.int64), fingerprints


def _build_bounded_buckets(
    distinct_df: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Replicate each ``fingerprint`` into buckets of at most ``max_cell_size`` rows, keyed by ``mask`` and ``bits``.

    A close pair differs in at most ``max_distance`` blocks, so with three extra blocks it matches on at least three.
    """
    block_count = max_distance + _MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, 64, block_count))
        for start in range(block_count)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, _MATCHING_BLOCKS)], np.uint64
    ).view(np.int64)
    buckets = _explode_into_buckets(
        distinct_df, F.lit(masks.tolist()).cast("array<long>")
    )
    bounded_dfs = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = buckets.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(bucket_stats.filter(F.col("size") > max_cell_size))
        if oversized.isEmpty():
            return union_by_name([*bounded_dfs, buckets])
        bounded_dfs.append(join_lookup(buckets, oversized, _BUCKET_KEYS, "left_anti"))
        refined_masks = _refine_masks(F.col("varying"), max_distance + 1)
        buckets = materialize(
            _explode_into_buckets(
                join_lookup(buckets, oversized, _BUCKET_KEYS), refined_masks
            ).distinct()
        )


def _explode_into_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Split a bucket's ``varying_bits`` into ``num_blocks`` blocks and return masks of each plus the constant bits."""
    all_bits = F.lit(
        (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()
    )
    bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(block_index: Column) -> Column:
        block_bits = F.filter(bits, lambda _, index: index % num_blocks == block_index)
        return F.aggregate(
            block_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)
