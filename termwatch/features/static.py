"""Admission features: a student's applications as they were known at each cut-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.dates import periods_between
from termwatch.functions.grades import mean_score
from termwatch.functions.sql import aliased_exprs
from termwatch.functions.text import blank_if_null, pad_and_concat
from termwatch.operators.joins import join_lookup
from termwatch.operators.ordered import in_order
from termwatch.operators.point_in_time import (
    CUT_OFF_KEY,
    assemble_features,
    cutoff_join,
    distinct_windows,
    summarise_histories,
)
from termwatch.vocabulary import NO, YES

FEATURES = (
    "num_unique_enrollment_year",
    "num_times_enrolled",
    "num_times_not_enrolled",
    "total_time_spent_days",
    "avg_time_spent_days",
    "age_at_enrollment",
    "country",
    "enrolled",
    "mean_grade",
    "subjects",
    "spec_name",
)

# An observation gets features only if this holds for some application up to its cut-off.
REQUIREMENT = "enrolled IS NOT NULL"

DECISION_DATE_COLUMN = "office_enrollment_date"
DAYS_PER_YEAR = 365


def with_age_and_score(admissions: DataFrame) -> DataFrame:
    """Add ``age_at_enrollment``, in years of 365 days, and ``mean_grade``, the mean entrance score."""
    return admissions.withColumns(
        {
            "age_at_enrollment": periods_between(
                F.col("dob"), F.col(DECISION_DATE_COLUMN), DAYS_PER_YEAR
            ),
            "mean_grade": mean_score(
                F.col("grade_1"), F.col("grade_2"), F.col("grade_3")
            ),
        }
    )


def latest_application(columns: Sequence[str]) -> Column:
    """Aggregate: ``columns`` of the application for the latest intake, the first listed on ties."""
    recency = F.struct(
        "year_enrollment", (-1 - F.col("admission_id")).alias("listed_earlier")
    )
    return F.max_by(F.struct(*columns), recency)


def static_features(targets: DataFrame, admissions: DataFrame) -> DataFrame:
    """The observations with a decided application by their cut-off, and their 11 admission features."""
    texts = F.struct(
        "admission_id",
        pad_and_concat(
            F.col("subject_1"), F.col("subject_2"), F.col("subject_3")
        ).alias("subjects"),
        pad_and_concat(F.col("spec_name")).alias("spec_name"),
    )
    applications = with_age_and_score(admissions).withColumn("texts", texts)
    features = summarise_histories(
        distinct_windows(targets, CUT_OFF_KEY),
        applications,
        F.col(DECISION_DATE_COLUMN),
        _aggregate_features,
    )
    return assemble_features(targets, features, CUT_OFF_KEY)


def _aggregate_features(known: DataFrame) -> DataFrame:
    """The features of each cut-off from the applications that were known by then.

    One aggregate computes them all, in parts before the shuffle. Its sets of dates are bounded by
    the calendar. Only ``subjects`` and ``spec_name`` grow with a student's applications, because
    they are defined as the text of all of them.
    """
    summary = {
        "decided": f"bool_or({REQUIREMENT})",
        "applications": "count(*)",
        "num_unique_enrollment_year": "bigint(size(collect_set(year_enrollment)))",
        "num_times_enrolled": f"count_if(enrolled = '{YES}')",
        "num_times_not_enrolled": f"count_if(enrolled = '{NO}')",
        "dates": f"sort_array(collect_set({DECISION_DATE_COLUMN}))",
        "texts": "sort_array(collect_list(texts))",
    }
    latest = latest_application(
        ["age_at_enrollment", "country", "enrolled", "mean_grade"]
    ).alias("latest")
    # As one struct the key does not reuse the join's partitioning, so a hot student can be split.
    history = known.groupBy(F.struct(*CUT_OFF_KEY).alias("cut_off")).agg(
        *aliased_exprs(summary), latest
    )
    waited = _sum_gap_days(F.col("dates"))
    derived = {
        "total_time_spent_days": waited,
        "avg_time_spent_days": waited / F.col("applications"),
        "country": blank_if_null(F.col("country")),
        "subjects": F.array_join("texts.subjects", ""),
        "spec_name": F.array_join("texts.spec_name", ""),
    }
    features = history.filter("decided").select("*", "latest.*").withColumns(derived)
    return features.select("cut_off.*", *FEATURES)


def _sum_gap_days(dates: Column) -> Column:
    """The sum of the gaps in a sorted array of timestamps, each rounded down to whole days."""
    gaps = F.transform(
        dates, lambda date, index: periods_between(F.get(dates, index - 1), date)
    )
    return F.aggregate(
        gaps, F.lit(0.0), lambda total, gap: total + F.coalesce(gap, F.lit(0))
    )


def admission_timeline(targets: DataFrame, admissions: DataFrame) -> DataFrame:
    """Each observation's applications up to its cut-off, in order, with the latest one marked.

    A cut-off keeps the beginning of the student's history, so places and gaps are worked out once
    per student rather than once per observation.
    """
    details = [
        "admission_id",
        DECISION_DATE_COLUMN,
        "year_enrollment",
        "age_at_enrollment",
        "mean_grade",
    ]
    dated = (
        with_age_and_score(admissions)
        .select("student_id", *details)
        .dropna(subset=["student_id", DECISION_DATE_COLUMN])
    )
    ordered = in_order(
        dated,
        ["student_id"],
        [DECISION_DATE_COLUMN, "admission_id"],
        position="earlier",
        previous={"previous_at": DECISION_DATE_COLUMN},
    )
    observations = targets.select("target_id", *CUT_OFF_KEY)
    known = cutoff_join(observations, dated, F.col(DECISION_DATE_COLUMN))
    latest = known.groupBy("target_id").agg(
        latest_application(["admission_id"]).alias("latest")
    )
    return join_lookup(
        cutoff_join(observations, ordered, F.col(DECISION_DATE_COLUMN)),
        latest,
        ["target_id"],
    ).select(
        "target_id",
        "admission_id",
        (F.col("earlier") + 1).alias("seq"),
        DECISION_DATE_COLUMN,
        "year_enrollment",
        F.coalesce(
            periods_between(F.col("previous_at"), F.col(DECISION_DATE_COLUMN)), F.lit(0)
        ).alias("gap_days"),
        "age_at_enrollment",
        "mean_grade",
        (F.col("admission_id") == F.col("latest.admission_id")).alias("is_latest"),
    )


def count_distinct_edu_levels(targets: DataFrame, admissions: DataFrame) -> DataFrame:
    """How many education levels each observed student had applied for by the cut-off."""
    first_applied = admissions.groupBy("student_id", "edu_level").agg(
        F.min(DECISION_DATE_COLUMN).alias("since")
    )
    new_levels = first_applied.groupBy("student_id", "since").agg(
        F.count("edu_level").alias("levels")
    )
    known = cutoff_join(
        targets.select("target_id", "cohort", *CUT_OFF_KEY), new_levels, F.col("since")
    )
    return known.groupBy("target_id", "cohort").agg(
        F.sum("levels").alias("num_unique_edu_level")
    )
