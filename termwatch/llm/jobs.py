"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns one row per document or word.

The directory must contain ``documents.parquet``; some jobs also need ``labels.parquet`` or ``benchmark.parquet``.
Supervised jobs exclude the labels of ``held_out`` documents from training so that accuracy can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.llm.byte_pairs import with_round_trip
from termwatch.llm.corpus import is_held_out, read_table, sanitize_text
from termwatch.llm.decontamination import with_leaks
from termwatch.llm.licences import fit_licence_model, with_licences
from termwatch.llm.near_duplicates import find_near_duplicate_groups
from termwatch.llm.periodic_runs import with_periodic_runs
from termwatch.llm.quality_classifier import score_quality
from termwatch.llm.quality_rules import with_quality_verdict
from termwatch.llm.sentence_pieces import with_piece_round_trip
from termwatch.llm.sharding import Topology, with_placement, with_shard_positions
from termwatch.llm.spelling_variants import (
    VariantSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from termwatch.llm.token_counts import build_token_count_table, with_token_counts
from termwatch.llm.token_files import read_token_files, write_token_files
from termwatch.llm.toxicity import fit_lexicon, with_toxicity
from termwatch.session import materialize, new_shared_path

END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 16
CONTEXT_TOKENS = 1024


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as directly addressable token ids and return each document's offset, length and checksum."""
    output_dir = new_shared_path(spark, "tokens")
    write_token_files(_read_texts(spark, data_dir), output_dir, END_OF_DOCUMENT_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, the most probable one (or ``unknown``) and all notices."""
    docs = _read_texts(spark, data_dir)
    confirmed_notices = F.filter("notices", lambda notice: notice["confirmed"])
    best_match = F.array_max(
        F.arrays_zip(confirmed_notices["probability"], confirmed_notices["family"])
    )
    return with_licences(docs, fit_licence_model(docs)).select(
        "doc_id",
        F.coalesce(best_match["family"], F.lit("unknown")).alias("licence"),
        best_match["probability"].alias("probability"),
        F.sort_array(F.array_distinct(confirmed_notices["family"])).alias("families"),
        "notices",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document by id to a slot in one of 16 shards, and report its shard after scaling out to 17."""
    topology = Topology.even(NUM_SHARDS)
    size = F.octet_length(sanitize_text()).cast("long") + 1
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(sanitize_text()).alias("text_crc32")
    )
    sharded_docs = with_shard_positions(
        materialize(doc_metadata), topology, identity=doc_metadata.columns
    )
    return with_placement(sharded_docs, topology.grown(), output="grown").select(
        *doc_metadata.columns,
        F.lit("key").alias("law"),
        "place.shard",
        "place.slot",
        F.col("grown.shard").alias("grown_shard"),
        "place.region",
        "place.rack",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the matched items and their offsets."""
    return with_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 1024-token context window."""
    docs = _read_texts(spark, data_dir)
    return with_token_counts(docs, build_token_count_table(docs)).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "tokens.n_tokens",
        (F.col("tokens.n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "tokens.n_pre_tokens",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using co-trained content and metadata classifiers.

    The 0.5 threshold is inclusive.
    """
    is_high_quality = F.col("score") >= 0.5
    return score_quality(
        _read_texts(spark, data_dir, "source", "lang"),
        read_training_labels(spark, data_dir),
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        is_high_quality.cast("int").alias("predicted"),
        is_high_quality.alias("kept"),
        "content_score",
        "metadata_score",
    )


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, tokenizer fertility metrics and quality filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fertility_cols = (
        "script",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
        "faults",
    )
    quality_df = with_quality_verdict(
        _read_texts(spark, data_dir, "lang"), keep_text=False
    ).select("doc_id", "quality.*")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *fertility_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels, and list the matched terms."""
    docs = _read_texts(spark, data_dir)
    return with_toxicity(
        docs, fit_lexicon(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        F.col("toxicity.is_toxic").cast("int").alias("predicted"),
        "toxicity.n_hits",
        "toxicity.terms",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with BPE, returning its token count and hashes of the ids and decoded text."""
    return summarize_tokens(with_round_trip(_read_texts(spark, data_dir)))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``byte_pair_round_trip``, but use a SentencePiece model and append its EOS id to each document."""
    return summarize_tokens(
        with_piece_round_trip(_read_texts(spark, data_dir), add_end=True)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words that meet the minimum length to the much more frequent spelling they are a variant of."""
    return group_spelling_variants(
        extract_word_occurrences(
            _read_texts(spark, data_dir), VariantSettings.min_letters
        )
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs (consecutive repeats) and its text with each run collapsed to one copy."""
    return with_periodic_runs(_read_texts(spark, data_dir)).select(
        "doc_id", "periodic.*"
    )


def summarize_tokens(round_trip_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Summarize a round trip's ``tokens`` column as a token count and hashes, passing ``extra_cols`` through."""
    return round_trip_df.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


JOBS = (
    toxicity_scores,
    fertility_rules,
    quality_scores,
    near_duplicates,
    benchmark_leaks,
    licence_scan,
    spelling_variants,
    periodic_runs,
    shard_placement,
    token_counts,
    byte_pair_round_trip,
    sentence_piece_round_trip,
    token_files,
)
