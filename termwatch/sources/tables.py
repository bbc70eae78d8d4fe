"""Read source tables, either raw or as typed records for building features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.dates import combine_date_time
from termwatch.functions.text import normalize_key
from termwatch.sources.conventions import DEFAULT_CONVENTIONS, SourceConventions
from termwatch.sources.schemas import RECORD_SOURCES, enforce_schema

Tables = Mapping[str, DataFrame]

# Sources whose tables usually store dates as strings.
TEXT_DATE_SOURCES = ("assessments", "swipes", "admissions")


def table_path(data_dir: str, source: str) -> str:
    """Return the path of a source's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{source}.parquet"


def read_raw(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a raw source table and enforce its declared schema."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, source)),
        source,
        DEFAULT_CONVENTIONS.date_readers(source),
    )


def to_records(
    raw_df: DataFrame, source: str, conventions: SourceConventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Convert raw rows to typed records, parsing date strings (null if unparseable) and lowercasing badge GUIDs.

    For swipes, ``swipe_time`` is replaced with the ``swiped_at`` timestamp. No rows are dropped.
    """
    date_parsers = conventions.date_readers(source)
    typed_columns = {
        name: date_parsers[name](F.col(name))
        for name, dtype in raw_df.dtypes
        if name in date_parsers and dtype == "string"
    }
    if source in ("swipes", "identity_map"):
        typed_columns["guid"] = normalize_key(F.col("guid"))
    if source == "swipes":
        if "swipe_date" in typed_columns:
            typed_columns["swiped_at"] = conventions.swipe_moment(
                F.col("swipe_date"), F.col("swipe_time")
            )
        else:
            typed_columns["swipe_date"] = F.col("swipe_date").cast("date")
            typed_columns["swiped_at"] = combine_date_time(
                typed_columns["swipe_date"].cast("string"), F.col("swipe_time")
            )
        return raw_df.withColumns(typed_columns).drop("swipe_time")
    records_df = raw_df.withColumns(typed_columns) if typed_columns else raw_df
    return (
        conventions.with_typed_extras(records_df) if source == "targets" else records_df
    )


def read_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one source as typed records."""
    return to_records(read_raw(spark, data_dir, source), source)


def read_sources(
    spark: SparkSession, data_dir: str, sources: Iterable[str] = RECORD_SOURCES
) -> Tables:
    """Read several sources as typed records, keyed by source name."""
    return {source: read_records(spark, data_dir, source) for source in sources}


def read_sources_as_list(
    spark: SparkSession, data_dir: str, *sources: str
) -> list[DataFrame]:
    """Read several sources as typed records, in the order given."""
    return [read_records(spark, data_dir, source) for source in sources]
