"""Reporting jobs for academic results, campus presence, admissions and dropout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwatch.analytics import dropout, patterns, presence, results
from termwatch.features.families import ATTESTATION, build_feature_tables
from termwatch.features.movement import dwell_counts
from termwatch.plans.features import build_family_table
from termwatch.session import new_shared_path
from termwatch.sources.stored import save
from termwatch.sources.tables import read_sources_as_list, read_records, read_sources


def term_versus_history_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observed student's current-term GPA with their historical GPA."""
    return results.compare_term_gpa_to_history(
        *read_sources_as_list(spark, data_dir, "targets", "assessments")
    )


def gpa_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GPA by programme and programme year, using each student's enrolment as of the exam."""
    return results.gpa_by_programme(
        *read_sources_as_list(spark, data_dir, "assessments", "admissions")
    )


def gpa_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's GPA per semester, with streaks of consecutive declines."""
    return results.gpa_trajectory(read_records(spark, data_dir, "assessments"))


def open_academic_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the courses each observed student had failed and not yet passed as of the cutoff."""
    return results.outstanding_failed_courses(
        *read_sources_as_list(spark, data_dir, "targets", "assessments")
    )


def gpa_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each GPA within its cohort, speciality and year of study."""
    return results.peer_ranks(build_family_table(spark, data_dir, ATTESTATION))


def discipline_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank disciplines by failure rate within each year."""
    return results.discipline_failure_rates(
        read_records(spark, data_dir, "assessments")
    )


def difficulty_adjusted_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPAs adjusted for discipline difficulty, and save each discipline's ease score."""
    adjusted_gpa, discipline_ease = results.adjust_for_difficulty(
        read_records(spark, data_dir, "assessments")
    )
    save(discipline_ease, new_shared_path(spark, "discipline-ease"))
    return adjusted_gpa


def attendance_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency and regularity of each observed student's campus attendance."""
    return presence.attendance_recency(
        *read_sources_as_list(spark, data_dir, "targets", "swipes", "identity_map")
    )


def presence_before_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each student's campus attendance in the week before each exam, with the resulting grades."""
    return presence.presence_before_exams(
        *read_sources_as_list(spark, data_dir, "assessments", "swipes", "identity_map")
    )


def building_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive building visits by pairing entry swipes with their exit swipes."""
    return presence.building_visits(read_records(spark, data_dir, "swipes"))


def building_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's daily peak occupancy and the time it occurred."""
    return presence.peak_occupancy(building_visits(spark, data_dir))


def building_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report same-day transitions between building types."""
    return presence.building_transitions(read_records(spark, data_dir, "swipes"))


def approx_building_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pass counts by day, by month and overall by merging saved daily sketches."""
    daily_sketches = presence.daily_visitor_sketches(
        read_records(spark, data_dir, "swipes")
    )
    return presence.visitors_by_span(
        save(daily_sketches, new_shared_path(spark, "daily-visitors"))
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time quantiles to show how much overnight gaps inflate the totals."""
    return presence.dwell_quantiles(
        dwell_counts(
            *read_sources_as_list(spark, data_dir, "targets", "swipes", "identity_map")
        )
    )


def admission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applications, enrolments, subsequent dropouts and entrance scores by intake and speciality."""
    return dropout.admission_outcomes(
        *read_sources_as_list(spark, data_dir, "admissions", "targets")
    )


def dropout_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dropout rates by cohort, department, level and financing, with subtotals."""
    return dropout.rate_rollup(read_records(spark, data_dir, "targets"))


def dropout_by_gpa_and_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout rates for each combination of GPA, most visited building type and entrance score."""
    sources = read_sources(spark, data_dir)
    return dropout.dropout_rate_by_gpa_and_presence(
        sources["targets"], build_feature_tables(sources)
    )


def dropout_risk_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of categories and bigrams, with the dropout rate of each and of its best subset."""
    return patterns.mine_risk_patterns(read_records(spark, data_dir, "targets"))


def dropout_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of students still enrolled after each month of study, by level."""
    return dropout.survival_curve(read_records(spark, data_dir, "targets"))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each numeric feature and the dropout label."""
    return dropout.label_correlations(
        build_feature_tables(read_sources(spark, data_dir))
    )


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of every numeric feature per cohort, for binning and cohort comparison."""
    return dropout.feature_deciles(build_feature_tables(read_sources(spark, data_dir)))
