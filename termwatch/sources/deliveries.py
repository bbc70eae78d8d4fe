"""Ingest the files delivered by offices: cohort lists, gate logs and three types of workbook.

Columns are matched by header, in any order. Empty or corrupt files produce no rows and do not fail
the job. Each ingestion saves its rows along with reports of the data it rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.dates import from_serial_days
from termwatch.functions.text import normalize_key, parse_integer, join_sorted
from termwatch.operators.joins import union_by_name
from termwatch.quality.dates import raise_or_warn
from termwatch.session import scratch_scope, parallel_map, run_concurrently
from termwatch.sources import xlsx_sheet
from termwatch.sources.conventions import DEFAULT_CONVENTIONS, SourceConventions
from termwatch.sources.decoding import (
    CsvLayout,
    Layout,
    WorkbookLayout,
    decode,
    decode_and_materialize,
    build_file_report,
)
from termwatch.sources.extras import infer_types, extras_to_columns
from termwatch.sources.folders import PIECE_BYTES, read_folder
from termwatch.sources.schemas import RECORD_SOURCES, SOURCES
from termwatch.sources.stored import save

log = logging.getLogger(__name__)

# Lineage columns describe a row's origin and are not present in the source file.
_LINEAGE_COLUMNS = ("target_id", "cohort", "src_file", "swipe_id", "admission_id")
FIELDS = {
    source: [field for field in SOURCES[source] if field.name not in _LINEAGE_COLUMNS]
    for source in RECORD_SOURCES
}
_HEADERS = {
    source: tuple(field.header or field.name for field in fields)
    for source, fields in FIELDS.items()
}

LAYOUTS: dict[str, Layout] = {
    "targets": CsvLayout(_HEADERS["targets"]),
    "assessments": WorkbookLayout(_HEADERS["assessments"]),
    "swipes": CsvLayout(_HEADERS["swipes"], encoding="windows-1251", separator=";"),
    "identity_map": WorkbookLayout(_HEADERS["identity_map"]),
    "admissions": WorkbookLayout(_HEADERS["admissions"], header_row=3),
}

# Each source's ID column and per-file row number column.
_ID_COLUMNS = {
    "targets": ("target_id", "id"),
    "swipes": ("swipe_id", "record_no"),
    "admissions": ("admission_id", "sheet_row"),
}


@dataclass(frozen=True)
class IngestResult:
    """The rows and data quality reports saved by one ingestion."""

    rows: DataFrame
    files: DataFrame
    set_aside: DataFrame
    unreadable_dates: DataFrame


def read_source_folders(
    spark: SparkSession, source_paths: Mapping[str, str], piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read one folder or file per source into a DataFrame shaped like the ``export_files`` table."""
    return union_by_name(
        read_folder(spark, path, source, LAYOUTS[source], piece_bytes)
        for source, path in source_paths.items()
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, row count and missing headers without ingesting it."""
    return build_file_report(decode(files, LAYOUTS, with_rows=False))


def decode_source(files: DataFrame, source: str) -> DataFrame:
    """Decode the files in the ``source`` folder and materialize their cells and file summaries."""
    return decode_and_materialize(
        files.filter(F.col("folder") == source), {source: LAYOUTS[source]}
    )


def ingest(
    files: DataFrame,
    source: str,
    path: str,
    strict: bool = False,
    conventions: SourceConventions = DEFAULT_CONVENTIONS,
) -> IngestResult:
    """Decode one source's files once, and save ``rows`` and the three reports under ``path``.

    With ``strict``, an unparseable date fails the job after the reports are saved but before the rows are.
    """
    with scratch_scope(files.sparkSession):
        return _save_decoded(
            decode_source(files, source), source, path, strict, conventions
        )


def _save_decoded(
    decoded_df: DataFrame,
    source: str,
    path: str,
    strict: bool,
    conventions: SourceConventions,
) -> IngestResult:
    file_report_df = save(build_file_report(decoded_df), f"{path}/files")
    if skipped_count := file_report_df.filter(F.col("status") != "ok").count():
        log.warning(
            "%d %s files were skipped; they are listed in %s/files",
            skipped_count,
            source,
            path,
        )
    typed_df = _cast_cells(decoded_df, source, conventions)
    surplus_df = decoded_df.select(
        "file_id", "file_name", "row_no", F.col("surplus").alias("fields")
    ).dropna()
    rejected_df, invalid_dates_df = run_concurrently(
        decoded_df.sparkSession,
        lambda: save(surplus_df, f"{path}/set_aside"),
        lambda: save(
            _find_unparseable_dates(typed_df, source), f"{path}/unreadable_dates"
        ),
    )
    raise_or_warn(invalid_dates_df, f"{path}/unreadable_dates", strict)
    records_df = _add_row_identifiers(typed_df, source, conventions)
    if source == "targets":
        types_df = infer_types(records_df, "cohort", as_text=conventions.extra_columns)
        records_df = conventions.with_typed_extras(
            extras_to_columns(records_df, "cohort", types_df, reserved=_LINEAGE_COLUMNS)
        )
    return IngestResult(
        save(records_df, f"{path}/rows"), file_report_df, rejected_df, invalid_dates_df
    )


def to_typed_rows(
    decoded_df: DataFrame,
    source: str,
    conventions: SourceConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Return typed data rows, each identified by its file ID and row number."""
    return _add_row_identifiers(
        _cast_cells(decoded_df, source, conventions), source, conventions
    )


def _cast_cells(
    decoded_df: DataFrame, source: str, conventions: SourceConventions
) -> DataFrame:
    """Add a typed column per field, null where parsing fails; ``texts`` retains the raw strings."""
    cells_sql = ", ".join(
        f"nullif(cells[{index}], '') AS {field.name}"
        for index, field in enumerate(FIELDS[source])
    )
    raw_df = (
        decoded_df.filter("cells IS NOT NULL")
        .withColumn("texts", F.expr(f"struct({cells_sql})"))
        .select("*", "texts.*")
    )
    typed_columns = {}
    date_parsers = conventions.date_readers(source)
    for position, (name, data_type, _) in enumerate(FIELDS[source], start=1):
        if name == "guid":
            typed_columns[name] = normalize_key(F.col(name))
        elif data_type in ("int", "bigint"):
            typed_columns[name] = parse_integer(F.col(name), data_type)
        elif data_type == "double":
            typed_columns[name] = _get_numeric_cell(
                name, position, xlsx_sheet.NUMBER, xlsx_sheet.DATE
            )
        elif name in date_parsers:
            typed_columns[name] = date_parsers[name](F.col(name))
            if isinstance(LAYOUTS[source], WorkbookLayout):
                serial_days = _get_numeric_cell(name, position, xlsx_sheet.DATE)
                typed_columns[name] = F.when(
                    serial_days.isNull(), typed_columns[name]
                ).otherwise(from_serial_days(serial_days))
    return raw_df.withColumns(typed_columns)


def _get_numeric_cell(name: str, position: int, *cell_types: str) -> Column:
    """Return a workbook cell as a double if its type is one of ``cell_types``, otherwise null."""
    number = F.nanvl(F.col(name).try_cast("double"), F.lit(None))
    return F.when(F.substring("kinds", position, 1).isin(*cell_types), number)


def _add_row_identifiers(
    typed_df: DataFrame, source: str, conventions: SourceConventions
) -> DataFrame:
    field_names = [field.name for field in FIELDS[source]]
    row_number = F.col("row_no")
    if source == "targets":
        extras = F.map_filter("extras", lambda header, _: header != "id")
        return typed_df.select(
            "file_id",
            row_number.alias("id"),
            F.left(
                "file_name", F.length("file_name") - len(LAYOUTS[source].suffix)
            ).alias("cohort"),
            *field_names,
            join_sorted(F.map_keys(extras)).alias("extra_columns"),
            F.transform_values(extras, lambda _, text: F.when(text != "", text)).alias(
                "extras"
            ),
        )
    if source == "swipes":
        swiped_at = conventions.swipe_moment(
            F.col("texts.swipe_date"), F.col("texts.swipe_time")
        )
        swipes_df = typed_df.withColumn("swipe_time", swiped_at)
        return swipes_df.select(
            "file_id", row_number.alias("record_no"), *field_names
        ).withColumnRenamed("swipe_time", "swiped_at")
    return typed_df.select(
        "file_id", row_number.try_cast("int").alias("sheet_row"), *field_names
    )


def _find_unparseable_dates(typed_df: DataFrame, source: str) -> DataFrame:
    date_parsers = DEFAULT_CONVENTIONS.date_readers(source)
    entries_sql = ", ".join(
        f"'{name}', if({name} IS NULL, texts.{name}, NULL)" for name in date_parsers
    )
    exploded_entries = F.explode(
        F.expr(f"map({entries_sql})").cast("map<string, string>")
    ).alias("column_name", "bad_text")
    return typed_df.select("file_id", "file_name", "row_no", exploded_entries).dropna()


def to_source_records(df: DataFrame, source: str) -> DataFrame:
    """Convert ingested rows to the typed records used to build features.

    Sources with an ID column get a surrogate key that sorts by file ID, then row number.
    The key is a decimal because each component may need 64 bits.
    """
    if source not in _ID_COLUMNS:
        return df
    id_column, row_number_column = _ID_COLUMNS[source]
    surrogate_key = F.col("file_id").cast("decimal(19, 0)") * F.lit(
        2**63 - 1
    ) + F.col(row_number_column)
    return df.withColumn(id_column, surrogate_key).drop("extra_columns")


def ingest_sources(
    files: DataFrame,
    path: str,
    sources: Iterable[str] = RECORD_SOURCES,
    strict: bool = False,
    conventions: SourceConventions = DEFAULT_CONVENTIONS,
) -> dict[str, DataFrame]:
    """Ingest several sources under ``path/<source>`` and return their typed records keyed by source name."""

    def ingest_source(source: str) -> tuple[str, DataFrame]:
        return source, to_source_records(
            ingest(files, source, f"{path}/{source}", strict, conventions).rows, source
        )

    return dict(parallel_map(files.sparkSession, ingest_source, sources))
