"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.sources.tables import table_path

FOLDS = 5
_HASH_BUCKETS = 1 << 48


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring values other than 0 and 1 and resolving conflicts to 1."""
    cast_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    is_valid = F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    return (
        cast_labels.filter(is_valid)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest ``doc_id`` hash. The result is independent of partitioning."""
    hash_bucket = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(_HASH_BUCKETS))
    # Pre-filter so that the final merge handles roughly ``limit`` rows, regardless of the number of tasks.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(hash_bucket < int(fraction * _HASH_BUCKETS))
        .orderBy(hash_bucket, "doc_id")
        .limit(limit)
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def unique_column_name() -> str:
    """Generate a random column name that will not collide with existing columns."""
    return f"column_{uuid.uuid4().hex}"


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
