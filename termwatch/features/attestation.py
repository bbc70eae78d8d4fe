"""Academic features computed from the exams, credits and grades within each observation's window.

Every feature is a sum or a ratio of sums, so results are converted to additive partial aggregates
that can be merged in any grouping: per window, or across streaming micro-batches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.grades import (
    credit_points,
    exam_points,
    is_exam,
    is_taken_credit,
)
from termwatch.functions.sql import aliased_exprs, string_literal
from termwatch.functions.text import map_lookup
from termwatch.operators.joins import join_lookup
from termwatch.operators.point_in_time import (
    WINDOW_KEY,
    assemble_features,
    distinct_windows,
    interval_join,
    sum_over_windows,
)
from termwatch.operators.sizing import repartition_for_load
from termwatch.session import materialize
from termwatch.sources.schemas import MAX_EXTRA_COLUMNS, SOURCES
from termwatch.vocabulary import CREDIT, GRADES, NO, TEST_TYPES, YES

RESULT_COLUMNS = tuple(
    field.name for field in SOURCES["assessments"] if field.name != "src_file"
)
# Memory footprint of a result row relative to a typical row, due to its many string columns.
_RESULT_WEIGHT = 2

# An observation gets features only if each condition is met by at least one result in its window.
REQUIREMENTS = {
    "exams": "is_exam",
    "graded_results": "grade IS NOT NULL",
    "credits_with_has_choice": "is_credit AND has_choice IS NOT NULL",
    "credits_with_chosen": "is_credit AND chosen IS NOT NULL",
}

_CREDIT_COUNTS = {
    "chosen_subject_zachot": f"is_credit AND chosen = '{YES}'",
    "not_chosen_subject_zachot": f"is_credit AND chosen = '{NO}'",
    "optional_subject_zachot": f"is_credit AND has_choice = '{YES}'",
    "not_optional_subject": f"is_credit AND has_choice = '{NO}'",
}
_GRADE_COUNTS = {grade.feature: f"grade = '{grade.text}'" for grade in GRADES}
_TYPE_COUNTS = {
    feature: f"test_type = '{text}'" for text, feature in TEST_TYPES.items()
}
_COUNTS = _CREDIT_COUNTS | _GRADE_COUNTS | _TYPE_COUNTS
# SQL expressions for a single result's contribution to each aggregate.
_AGGREGATE_EXPRS = {
    **{
        name: f"int({condition})"
        for name, condition in (_COUNTS | REQUIREMENTS).items()
    },
    "exam_points": "as_exam",
    "credit_points": "as_decimal",
    "scored_credits": "int(as_credit IS NOT NULL)",
}
# Credit points that exceed this decimal type's range or scale are summed in a separate aggregate.
_POINTS_TYPE = "decimal(18, 8)"
_OUTSIZED_POINTS = "outsized_credit_points"

_UNLISTED_PREFIX = "unlisted_type_"

COUNT_FEATURES = tuple(_COUNTS)
FEATURES = (*_CREDIT_COUNTS, "zachot_gpa", "gpa", *_GRADE_COUNTS, *_TYPE_COUNTS)


def deduplicate_results(assessments: DataFrame) -> DataFrame:
    """Remove duplicate results, including those repeated across source extracts."""
    results = assessments.select(*RESULT_COLUMNS)
    weighted_row_count = 0 if results.isStreaming else _RESULT_WEIGHT * results.count()
    return repartition_for_load(results, weighted_row_count, *RESULT_COLUMNS).distinct()


def get_exam_results(assessments: DataFrame) -> DataFrame:
    """Return the deduplicated exam results with a ``points`` column."""
    exams = deduplicate_results(assessments.filter(is_exam(F.col("test_type"))))
    return exams.withColumn("points", exam_points(F.col("grade")))


def get_scored_results(assessments: DataFrame) -> DataFrame:
    """Return the deduplicated results with their occurrence count and exam or credit points."""
    test_type = F.col("test_type")
    grade = F.col("grade")
    points = {
        "exam_points": F.when(is_exam(test_type), exam_points(grade)),
        "credit_points": F.when(test_type == CREDIT, credit_points(grade)),
    }
    return (
        assessments.groupBy(*RESULT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumns(points)
    )


def with_assessment_flags(results: DataFrame) -> DataFrame:
    """Add the ``is_exam`` and ``is_credit`` flags used by the requirement and aggregate expressions."""
    test_type = F.col("test_type")
    return results.withColumns(
        {
            "is_exam": is_exam(test_type),
            "is_credit": is_taken_credit(test_type, F.col("grade")),
        }
    )


def compute_window_aggregates(
    targets: DataFrame, assessments: DataFrame, extra_types: Sequence[str] = ()
) -> DataFrame:
    """Compute the partial aggregates for each distinct window, including a count for each of ``extra_types``.

    Credit points are summed as decimals so that differences between running totals are exact. Values that the decimal
    type cannot represent exactly are interval-joined to their windows instead, so they cannot affect other windows.
    """
    agg_exprs = _AGGREGATE_EXPRS | {
        type_feature_name(test_type): f"int(test_type = {string_literal(test_type)})"
        for test_type in extra_types
    }
    facts = _with_points(deduplicate_results(assessments)).select(
        "student_id", "period", *aliased_exprs(agg_exprs)
    )
    row_count = assessments.count()
    sums = sum_over_windows(
        targets,
        facts,
        F.col("period"),
        list(agg_exprs),
        fact_source=assessments,
        load=row_count,
    )

    outsized = _with_points(assessments).filter(
        "as_credit IS NOT NULL AND as_decimal IS NULL"
    )
    if outsized.isEmpty():
        return sums.withColumn(_OUTSIZED_POINTS, F.lit(0.0))
    outsized_points = _with_points(deduplicate_results(outsized)).select(
        "student_id", "period", "as_credit"
    )
    joined = interval_join(distinct_windows(targets), outsized_points, F.col("period"))
    outsized_sums = joined.groupBy(*WINDOW_KEY).agg(
        F.sum("as_credit").alias(_OUTSIZED_POINTS)
    )
    return join_lookup(sums, outsized_sums, WINDOW_KEY, "left").withColumn(
        _OUTSIZED_POINTS, F.coalesce(_OUTSIZED_POINTS, F.lit(0.0))
    )


def _with_points(results: DataFrame) -> DataFrame:
    grade = F.col("grade")
    as_decimal = F.col("as_credit").try_cast(_POINTS_TYPE)
    points = {
        "as_exam": F.when(F.col("is_exam"), exam_points(grade)),
        "as_credit": F.when(F.col("is_credit"), credit_points(grade)),
    }
    is_exact = as_decimal.cast("double") == F.col("as_credit")
    return (
        with_assessment_flags(results)
        .withColumns(points)
        .withColumn("as_decimal", F.when(is_exact, as_decimal))
    )


def unlisted_types(assessments: DataFrame) -> list[str]:
    """Return the assessment types in the data that have no predefined feature, sorted by code point."""
    unlisted = (
        assessments.select("test_type")
        .filter(~F.col("test_type").isin(*TEST_TYPES))
        .distinct()
    )
    types = sorted(
        row.test_type for row in unlisted.limit(MAX_EXTRA_COLUMNS + 1).collect()
    )
    if len(types) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            "too many unlisted types for a column each; discovered_type_counts gives them as rows"
        )
    return types


def type_feature_name(test_type: str) -> str:
    """Return an unlisted type's count column name, as hex-encoded UTF-8 because Spark names are case-insensitive."""
    return _UNLISTED_PREFIX + test_type.encode().hex()


def parse_type_features(columns: Sequence[str]) -> dict[str, str]:
    """Map each unlisted type that has a count column in ``columns`` to that column's name."""
    matches = (
        re.fullmatch(f"{_UNLISTED_PREFIX}((?:[0-9a-f]{{2}})*)", name)
        for name in columns
    )
    return {bytes.fromhex(match[1]).decode(): match[0] for match in matches if match}


def merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per window."""
    return aggregates.groupBy(*WINDOW_KEY).agg(
        *aliased_exprs(
            {name: f"sum({name})" for name in (*_AGGREGATE_EXPRS, _OUTSIZED_POINTS)}
        )
    )


def features_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute the features for windows whose aggregates meet all ``REQUIREMENTS``."""
    total_credit_points = F.col("credit_points").cast("double") + F.col(
        _OUTSIZED_POINTS
    )
    means = {
        "zachot_gpa": F.try_divide(total_credit_points, "scored_credits"),
        "gpa": F.try_divide("exam_points", "exam"),
    }
    eligible = aggregates.filter(" AND ".join(f"{name} > 0" for name in REQUIREMENTS))
    return eligible.withColumns(means).select(
        *WINDOW_KEY, *FEATURES, *parse_type_features(aggregates.columns).values()
    )


def attestation_features(
    targets: DataFrame, assessments: DataFrame, discover: bool = False
) -> DataFrame:
    """Build the 24 academic features for observations with enough results in their window.

    If ``discover`` is set, also add a count column for each unlisted assessment type, named by ``type_feature_name``.
    """
    aggregates = compute_window_aggregates(
        targets, assessments, unlisted_types(assessments) if discover else ()
    )
    return assemble_features(targets, features_from_aggregates(aggregates))


def join_results_in_window(targets: DataFrame, assessments: DataFrame) -> DataFrame:
    """Join each observation to the deduplicated results that its features are computed from."""
    observations = targets.select("target_id", "cohort", *WINDOW_KEY)
    joined = interval_join(
        observations, deduplicate_results(assessments), F.col("period")
    )
    return joined.select("target_id", "cohort", *RESULT_COLUMNS)


def aggregate_results_per_window(
    targets: DataFrame, assessments: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate the deduplicated results in each distinct window by ``keys``.

    The keys are free text, so unlike dates their cardinality is unbounded. Grouping by the window as a
    single struct prevents the aggregation from reusing the join's partitioning by student, which lets
    adaptive query execution split a skewed student's results across multiple tasks.
    """
    joined = interval_join(
        distinct_windows(targets), deduplicate_results(assessments), F.col("period")
    )
    grouped = joined.groupBy(F.struct(*WINDOW_KEY).alias("bounds"), *keys).agg(
        *agg_exprs
    )
    return grouped.select("bounds.*", "*").drop("bounds")


def discovered_type_counts(targets: DataFrame, assessments: DataFrame) -> DataFrame:
    """Count results per observation for every listed or unlisted type in its cohort, filling missing counts with 0."""
    typed_results = assessments.filter(F.col("test_type").isNotNull())
    per_window = aggregate_results_per_window(
        targets, typed_results, ["test_type"], F.count("*").alias("results")
    )
    counts = materialize(
        join_lookup(
            targets.select("target_id", "cohort", *WINDOW_KEY), per_window, WINDOW_KEY
        ).drop(*WINDOW_KEY)
    )
    cohort_types = counts.select("cohort", "test_type").distinct()
    target_type_pairs = (
        counts.select("target_id", "cohort").distinct().join(cohort_types, "cohort")
    )
    listed_feature = map_lookup(F.col("test_type"), TEST_TYPES)
    return join_lookup(
        target_type_pairs, counts.drop("cohort"), ["target_id", "test_type"], "left"
    ).select(
        "target_id",
        "test_type",
        "cohort",
        F.coalesce(listed_feature, "test_type").alias("feature"),
        listed_feature.isNotNull().alias("is_listed"),
        F.coalesce("results", F.lit(0)).alias("results"),
    )


def with_unlisted_counts(
    features: DataFrame, targets: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Add the cohort's sorted ``unlisted_types`` and the row's ``unlisted_counts`` to features built with ``discover``."""
    unlisted = assessments.filter(~F.col("test_type").isin(*TEST_TYPES))
    by_cohort = join_results_in_window(targets, unlisted).groupBy("cohort")
    cohort_types = by_cohort.agg(
        F.sort_array(F.collect_set("test_type")).alias("unlisted_types")
    )
    map_entries = ", ".join(
        f"{string_literal(test_type)}, {column}"
        for test_type, column in parse_type_features(features.columns).items()
    )
    counts = F.expr(f"map({map_entries})").cast("map<string, bigint>")
    unlisted_types = F.coalesce("unlisted_types", F.array().cast("array<string>"))
    columns = {
        "unlisted_types": unlisted_types,
        "unlisted_counts": F.transform(
            unlisted_types, lambda test_type: counts[test_type]
        ),
    }
    return join_lookup(features, cohort_types, ["cohort"], "left").withColumns(columns)
