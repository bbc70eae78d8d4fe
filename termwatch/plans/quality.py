"""Jobs that run data quality checks on sources and features before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.features.families import build_feature_tables
from termwatch.operators.splitting import train_test_split
from termwatch.quality import coverage, dates, identity, profiles, targets, unlisted
from termwatch.session import new_shared_path
from termwatch.sources.schemas import RECORD_SOURCES
from termwatch.sources.tables import (
    TEXT_DATE_SOURCES,
    read_sources_as_list,
    read_raw,
    read_records,
    read_sources,
)


def date_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with an unparseable date or time, and count occurrences of each invalid value."""
    raw_sources = {
        source: read_raw(spark, data_dir, source) for source in TEXT_DATE_SOURCES
    }
    return dates.quarantine_unparseable_dates(
        raw_sources, new_shared_path(spark, "dates")
    )


def unlisted_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report grades, types, buildings and answers unknown to the feature code, flagging misspellings."""
    return unlisted.find_unlisted_values(
        read_sources(spark, data_dir, unlisted.CHECKED_SOURCES)
    )


def target_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observations that would be dropped from the features or corrupt training, with the rule violated."""
    return targets.find_rule_violations(read_records(spark, data_dir, "targets"))


def cohort_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation a zero-based row number within its cohort."""
    df = read_records(spark, data_dir, "targets").select(
        "target_id", "cohort", "student_id"
    )
    with_row_ids = targets.add_cohort_row_ids(df)
    return with_row_ids.select("target_id", "cohort", "id", "student_id")


def split_student_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a student appears in both the train and test sets of a cohort."""
    df = read_records(spark, data_dir, "targets").select(
        "target_id", "cohort", "student_id"
    )
    return targets.compute_split_overlap(train_test_split(df))


def cohort_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category drift between cohorts before applying one cohort's model to another."""
    return targets.compute_category_drift(read_records(spark, data_dir, "targets"))


def identity_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which passes cause swipes to be dropped or duplicated when joined to students."""
    return identity.audit_passes(
        *read_sources_as_list(spark, data_dir, "swipes", "identity_map")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of students whose swipes are ambiguous because they share passes."""
    return identity.cluster_students(read_records(spark, data_dir, "identity_map"))


def approx_heavy_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter passes that each account for at least 0.1% of all swipes."""
    return identity.find_heavy_hitter_passes(read_records(spark, data_dir, "swipes"))


def shared_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students present in both the cohorts and each feature family's source."""
    return coverage.count_shared_students(read_sources(spark, data_dir))


def feature_coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations and dropouts excluded from each feature family, by reason."""
    return coverage.compute_coverage_funnel(read_sources(spark, data_dir))


def window_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that fall outside the observation windows and those exactly on a boundary."""
    return coverage.audit_window_boundaries(read_sources(spark, data_dir))


def feature_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of every column in the three feature tables."""
    return profiles.completeness(
        build_feature_tables(read_sources(spark, data_dir)), "family"
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, blank strings and approximate distinct counts for every raw source column."""
    return profiles.value_profile(
        {source: read_raw(spark, data_dir, source) for source in RECORD_SOURCES},
        "source",
    )
