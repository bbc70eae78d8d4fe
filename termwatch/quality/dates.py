"""Detect unparseable date and time strings, and write sources with typed date columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions.dates import parse_with_format, parse_formats
from termwatch.operators.joins import union_by_name
from termwatch.operators.reshape import melt
from termwatch.session import parallel_map, create_local_dataframe
from termwatch.sources.conventions import (
    DEFAULT_CONVENTIONS,
    SourceConventions,
    ColumnParser,
)
from termwatch.sources.stored import save
from termwatch.sources.tables import TEXT_DATE_SOURCES, Tables, table_path

log = logging.getLogger(__name__)

# An undated result is simply excluded from every window; other invalid dates distort features.
LENIENT_COLUMNS = ("period",)

_FINDINGS_SCHEMA = "source string, column_name string, bad_text string, row_count bigint, is_strict boolean"


class DateParseError(ValueError):
    """Raised when a date cannot be parsed in strict mode."""


def unreadable_dates(
    raw_tables: Tables, conventions: SourceConventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return each distinct unparseable string in the raw tables' date columns, with its row count."""
    return union_by_name(
        _find_unparseable_dates(source, df, conventions)
        for source, df in raw_tables.items()
    )


def has_strict_date_strings(source: str, df: DataFrame) -> bool:
    """Return whether a raw table has a string-typed date column outside ``LENIENT_COLUMNS``."""
    return bool(_get_date_parsers(source, df).keys() - LENIENT_COLUMNS)


def _get_date_parsers(
    source: str, df: DataFrame, conventions: SourceConventions = DEFAULT_CONVENTIONS
) -> dict[str, ColumnParser]:
    """Return the parser for each string-typed date column in the table."""
    return {
        name: parser
        for name, parser in conventions.date_readers(source).items()
        if (name, "string") in df.dtypes
    }


def _find_unparseable_dates(
    source: str, df: DataFrame, conventions: SourceConventions
) -> DataFrame:
    if not (parsers := _get_date_parsers(source, df, conventions)):
        return create_local_dataframe(df.sparkSession, [], _FINDINGS_SCHEMA)
    date_strings = df.select(
        F.lit(source).alias("source"),
        melt(list(parsers), "column_name", "bad_text", "string"),
    )
    counts = (
        date_strings.dropna()
        .groupBy(*date_strings.columns)
        .agg(F.count("*").alias("row_count"))
    )
    # Date strings are highly repetitive. Referencing the count prevents predicate pushdown, which would parse every row.
    column = F.col("column_name")
    text = F.when(F.col("row_count") > 0, F.col("bad_text"))
    is_unparseable = F.coalesce(
        *(
            F.when(column == name, parser(text).isNull())
            for name, parser in parsers.items()
        )
    )
    return counts.filter(is_unparseable).withColumn(
        "is_strict", ~column.isin(*LENIENT_COLUMNS)
    )


def report_unparseable_dates(
    raw_tables: Tables,
    path: str,
    strict: bool = False,
    conventions: SourceConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Save the unparseable date strings. If a strict column has any, raise when ``strict`` and warn otherwise."""
    findings = save(unreadable_dates(raw_tables, conventions), path)
    raise_or_warn(findings, path, strict)
    return findings


def raise_or_warn(findings: DataFrame, path: str, strict: bool) -> None:
    """Report one example from ``findings``, ignoring lenient columns: raise if ``strict``, otherwise log a warning."""
    example = (
        findings.filter(~F.col("column_name").isin(*LENIENT_COLUMNS))
        .select("column_name", "bad_text")
        .first()
    )
    if example is None:
        return
    message = f"unreadable dates, such as {example.bad_text!r} in {example.column_name}, are listed in {path}"
    if strict:
        raise DateParseError(message)
    log.warning(message)


def quarantine_unparseable_dates(
    raw_tables: Tables, path: str, strict: bool = False
) -> DataFrame:
    """Copy each source's rows with unparseable dates to ``path/quarantine/<source>`` and report them."""

    def quarantine(source: str) -> DataFrame:
        parsers = _get_date_parsers(source, raw_tables[source])
        invalid_values = (
            F.when(parser(F.col(name)).isNull(), F.col(name))
            for name, parser in parsers.items()
        )
        invalid_df = raw_tables[source].filter(F.coalesce(*invalid_values).isNotNull())
        return save(invalid_df, f"{path}/quarantine/{source}")

    sources = [source for source in raw_tables if source in TEXT_DATE_SOURCES]
    quarantined_dfs = parallel_map(
        raw_tables[sources[0]].sparkSession, quarantine, sources
    )
    return report_unparseable_dates(
        dict(zip(sources, quarantined_dfs)), f"{path}/unreadable_dates", strict
    )


def standardize_dates(
    raw_tables: Tables, conventions: SourceConventions, data_dir: str
) -> DataFrame:
    """Write the sources to a new ``data_dir`` for featurization, parsing columns with configured formats as timestamps.

    Unparseable strings become null and are listed in ``data_dir/unreadable_dates``. Returns the ``row_count`` per
    ``source``, ``column_name``, ``parsed`` value and ``format`` (the matching format, ``missing`` or ``unreadable``).
    """
    formats_by_source = {
        source: conventions.date_formats.get(source, {}) for source in raw_tables
    }

    def write_source(source: str) -> None:
        parsed_columns = {
            name: parse_formats(F.col(name), formats)
            for name, formats in formats_by_source[source].items()
        }
        raw_tables[source].withColumns(parsed_columns).write.parquet(
            table_path(data_dir, source)
        )

    def profile_column(source: str, name: str) -> DataFrame:
        text = F.col(name)
        formats = formats_by_source[source][name]
        matched_format = F.coalesce(
            *(F.when(parse_with_format(text, fmt).isNotNull(), fmt) for fmt in formats)
        )
        # Date strings are highly repetitive, so aggregate before parsing.
        value_counts = raw_tables[source].groupBy(name).count()
        return value_counts.groupBy(
            F.lit(source).alias("source"),
            F.lit(name).alias("column_name"),
            F.coalesce(
                matched_format, F.when(text.isNull(), "missing").otherwise("unreadable")
            ).alias("format"),
            parse_formats(text, formats).alias("parsed"),
        ).agg(F.sum("count").alias("row_count"))

    parallel_map(next(iter(raw_tables.values())).sparkSession, write_source, raw_tables)
    report_unparseable_dates(
        raw_tables, f"{data_dir}/unreadable_dates", conventions=conventions
    )
    return union_by_name(
        profile_column(source, name)
        for source, columns in formats_by_source.items()
        for name in columns
    )
