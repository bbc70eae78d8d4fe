"""Jobs that ingest source files from the ``export_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.session import new_shared_path
from termwatch.sources import deliveries
from termwatch.sources.tables import read_raw


def _ingest_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return deliveries.ingest(
        read_raw(spark, data_dir, "export_files"),
        source,
        new_shared_path(spark, source),
    ).rows


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validity, row count and missing headers before a run."""
    return deliveries.audit_files(read_raw(spark, data_dir, "export_files")).drop(
        "problem"
    )


def ingest_cohort_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cohort CSV files into one typed table, with per-file row numbers and a list of unknown headers."""
    known_cols = [field.name for field in deliveries.FIELDS["targets"]]
    return _ingest_source(spark, data_dir, "targets").select(
        "file_id", "id", "cohort", *known_cols, "extra_columns"
    )


def ingest_swipe_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Windows-1251 gate logs as typed swipes, preserving each swipe's position in the log."""
    return _ingest_source(spark, data_dir, "swipes")


def ingest_assessment_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest assessment workbooks and union them by column name, dropping columns without a header."""
    return _ingest_source(spark, data_dir, "assessments")


def ingest_admission_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest admission workbooks, skipping their two title rows."""
    return _ingest_source(spark, data_dir, "admissions")


def ingest_identity_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pass-to-student mapping workbooks, normalizing pass keys for joins."""
    return _ingest_source(spark, data_dir, "identity_map")
