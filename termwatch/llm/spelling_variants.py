"""Group spelling variants by linking each rare word to a much more frequent word at edit distance 1.

A corpus vocabulary does not fit on one machine, so the ``search_schemes`` queries are partitioned into buckets (the
``cell`` column). A bucket holds the words that share a length and an exactly matched half, plus the queries that can
match them. Each task indexes a bounded number of complete buckets at a time. To handle skew, when too many words
share a half, the other half is bisected repeatedly until every bucket is small. Matching pairs never leave a task:
each query returns only its match count and best match.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.llm.corpus import sanitize_text
from termwatch.llm.search_schemes import SearchQueries, find_single_edit_matches
from termwatch.llm.workers import prepare_workers
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.session import materialize, get_parallelism

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

_NEIGHBOURS_SCHEMA = "word string, n_near long, nearest string, nearest_n long"
# Target size in bytes of the query words served by one index. A third of those words are indexed.
_SHARD_BYTES = 256 << 10


@dataclass(frozen=True)
class VariantSettings:
    """Minimum word length and count, minimum form-to-variant frequency ratio, and maximum queries per bucket."""

    min_letters: int = 7
    min_count: int = 2
    form_ratio: int = 10
    cell_searches: int = 20_000

    def __post_init__(self) -> None:
        if self.min_letters < 1 or self.form_ratio < 2:
            raise ValueError(
                "words need a letter, and a form must be at least twice as common as its variants"
            )


def extract_word_occurrences(
    docs: DataFrame, min_letters: int = 1, letter_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters, with A-Z lowercased.

    Null or empty text yields no rows. Duplicate rows are not deduplicated, and null ids are preserved.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{letter_pattern}{{{min_letters},}}"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spelling_variants(
    occurrences: DataFrame, rule: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return one row per distinct non-null ``word`` in ``occurrences`` that meets the length and count thresholds.

    ``n`` is the word's frequency, and ``n_near`` is the number of words that differ from it by one inserted, deleted
    or substituted code point. ``form`` is the most frequent of those neighbours, with ties broken by code-point
    order, provided that its count ``form_n`` is at least ``form_ratio`` times ``n``; otherwise both are null.
    ``root`` is the last word in the chain of ``form`` links and identifies the group. Other input columns are ignored.
    """
    counts_df = (
        occurrences.filter(F.length("word") >= rule.min_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocab_df = materialize(counts_df.filter(F.col("n") >= rule.min_count))
    top_neighbour = F.min(
        F.when(
            F.col("n_near") > 0, F.struct(-F.col("nearest_n"), "nearest", "nearest_n")
        )
    )
    has_form = top_neighbour["nearest_n"] >= rule.form_ratio * F.max("n")
    words_df = (
        union_by_name([vocab_df, _find_neighbours(vocab_df, rule.cell_searches)])
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.when(has_form, top_neighbour["nearest"]).alias("form"),
            F.when(has_form, top_neighbour["nearest_n"]).alias("form_n"),
        )
    )
    words_df = materialize(words_df)
    with_roots_df = words_df.join(_find_roots(words_df, rule), "word", "left")
    return with_roots_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_roots(words_df: DataFrame, rule: VariantSettings) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer doubling. Chains are short: counts grow geometrically."""
    edges_df = words_df.select("word", F.col("form").alias("root")).dropna()
    max_count = words_df.agg(F.max("form_n")).first()[0] or 0
    hops = 1
    while max(rule.min_count, 1) * rule.form_ratio ** (hops + 1) <= max_count:
        joined_df = join_lookup(
            edges_df, edges_df.toDF("root", "further"), ["root"], "left"
        )
        edges_df = materialize(
            joined_df.select("word", F.coalesce("further", "root").alias("root"))
        )
        hops = 2 * hops
    return edges_df


def _find_neighbours(vocab_df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the ``word``, match count and most frequent match of each query that has at least one match."""
    spark = vocab_df.sparkSession
    prepare_workers(spark)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_search_shard, _rebatch_by_bucket(batches))

    partitioned_df = _build_bucketed_searches(vocab_df, max_bucket_size).repartition(
        get_parallelism(spark), "cell"
    )
    return partitioned_df.sortWithinPartitions("cell").mapInArrow(
        search_shards, _NEIGHBOURS_SCHEMA
    )


def _build_bucketed_searches(vocab_df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Build each word's queries for shorter, equal-length and longer words, splitting oversized buckets.

    A bucket that covers a single edit position cannot be split, but its size is bounded by the alphabet size.
    """
    word_len = F.length("word")
    lengths_df = vocab_df.select(
        "*", F.explode(F.array(word_len - 1, word_len, word_len + 1)).alias("length")
    )
    queries_df = _bisect_searches(
        lengths_df.filter("length > 0").withColumns(
            {"first": F.lit(0), "stop": F.col("length") + 1}
        )
    )
    finished_dfs = []
    while True:
        bucket_sizes_df = (
            queries_df.filter(F.col("stop") - F.col("first") > 1)
            .groupBy("cell")
            .count()
        )
        oversized_df = materialize(
            bucket_sizes_df.filter(F.col("count") > max_bucket_size).select("cell")
        )
        if oversized_df.isEmpty():
            return union_by_name([*finished_dfs, queries_df])
        finished_dfs.append(
            join_lookup(queries_df, oversized_df, ["cell"], "left_anti")
        )
        queries_df = _bisect_searches(
            materialize(join_lookup(queries_df, oversized_df, ["cell"], "left_semi"))
        )


def _bisect_searches(queries_df: DataFrame) -> DataFrame:
    """Split each query's edit position range in half. The characters outside each half determine its bucket key."""
    midpoint = F.shiftright(F.col("first") + F.col("stop"), 1)
    halves = F.array(
        F.struct("first", midpoint.alias("stop")),
        F.struct(midpoint.alias("first"), "stop"),
    )
    exact_parts = F.left("word", F.col("first")), F.right(
        "word", F.col("length") - F.col("stop")
    )
    bucket_key = F.xxhash64("length", "first", "stop", *exact_parts)
    return queries_df.select("word", "n", "length", F.inline(halves)).withColumn(
        "cell", bucket_key
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``cell`` into shards of about ``_SHARD_BYTES`` without splitting a bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if buffer["word"].nbytes >= _SHARD_BYTES:
            bucket_keys = buffer["cell"].to_numpy()
            if last_bucket_start := int(bucket_keys.searchsorted(bucket_keys[-1])):
                yield buffer[:last_bucket_start]
                buffer = buffer[last_bucket_start:]
    if buffer is not None:
        yield buffer


def _search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Run a shard's queries. A query for words of its own length also adds its word to the index."""
    is_indexed = pc.utf8_length(shard["word"]).to_numpy() == shard["length"].to_numpy()
    _, bucket_ids, bucket_sizes = np.unique(
        shard["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    can_match = ((bucket_sizes > 1) & (np.bincount(bucket_ids, is_indexed) > 0))[
        bucket_ids
    ]
    indexed = (
        pa.table(shard.filter(can_match & is_indexed))
        .group_by(["word", "n"], use_threads=False)
        .aggregate([])
    )
    indexed = indexed.sort_by([("n", "descending"), ("word", "ascending")])
    words = indexed["word"].combine_chunks()
    counts = indexed["n"].combine_chunks()
    query_rows = shard.filter(can_match)

    n_matches = np.zeros(len(query_rows), np.int64)
    best_ids = np.full(len(query_rows), len(words))
    queries = SearchQueries(
        query_rows["word"],
        *(query_rows[name].to_numpy() for name in ("length", "first", "stop")),
    )
    for query_ids, word_ids in find_single_edit_matches(words, queries):
        np.add.at(n_matches, query_ids, 1)
        np.minimum.at(best_ids, query_ids, word_ids)
    has_match = n_matches > 0
    nearest = {
        "nearest": words.take(best_ids[has_match]),
        "nearest_n": counts.take(best_ids[has_match]),
    }
    return pa.record_batch(
        {
            "word": query_rows["word"].filter(has_match),
            "n_near": n_matches[has_match],
            **nearest,
        }
    )
