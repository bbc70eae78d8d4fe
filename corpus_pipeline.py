"""Corpus preprocessing pipeline: filter toxic, low-quality, duplicate and contaminated documents, then tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage; only labels and
benchmark items are read from the corpus directory ``sf_dir``. The four filter stages return a subset of their input
rows unchanged, including any extra columns. Null and empty texts pass the toxicity and decontamination filters but
are dropped by the quality rules. Rows are never dropped for a null id or language. Duplicate rows are treated
identically until the near-duplicate stage keeps one of them. Texts are filtered and encoded without truncation.
Every stage returns an empty result for an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.llm.byte_pairs import with_round_trip
from termwatch.llm.corpus import read_table
from termwatch.llm.decontamination import remove_leaked_docs
from termwatch.llm.jobs import summarize_tokens, read_training_labels
from termwatch.llm.near_duplicates import without_near_duplicates
from termwatch.llm.quality_rules import without_low_quality
from termwatch.llm.toxicity import fit_lexicon, remove_toxic_docs
from termwatch.session import new_scratch_path, scratch_scope

# Tasks read whole row groups, and processing text costs far more than reading it.
# Small row groups increase the parallelism of the next stage.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2 << 20)}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a lexicon on the labelled documents and drop the documents it scores as toxic."""
    return remove_toxic_docs(
        docs, fit_lexicon(docs, read_training_labels(spark, sf_dir))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside the token fertility range for their language."""
    return without_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance 3 and keep the lowest id per cluster."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_leaked_docs(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and the decoded bytes."""
    return summarize_tokens(
        with_round_trip(docs.select("doc_id", "text")), "tokens.ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.options(
                **_SMALL_ROW_GROUP_OPTIONS
            ).parquet(path)
        docs = spark.read.parquet(path)
    return docs
