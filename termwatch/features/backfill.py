"""Backfill point-in-time features for each observation as of the first day of every month in its term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.features.attestation import deduplicate_results
from termwatch.features.movement import active_days
from termwatch.features.static import DECISION_DATE_COLUMN
from termwatch.functions.dates import start_of_day, next_month_start
from termwatch.functions.grades import exam_points, is_exam, is_failing
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.point_in_time import join_by_student
from termwatch.sources.tables import Tables

_MEASURE_COLUMNS = ("exams", "points", "failures", "swipe_count", "applications")
_ENROLLMENT_KEYS = ("student_id", "global_start_date")


def build_monthly_features(records: Tables) -> DataFrame:
    """Build one row per observation and month start in its term, using only facts available as of that date.

    Instead of joining facts to every cut-off, each fact is assigned to the first month start at which
    it applies, and the totals are computed as a running sum over each student's months.
    """
    targets = records["targets"]
    first_cut_off = next_month_start(F.col("start_date"))
    end_date = F.col("end_date").cast("date")
    month_offsets = F.when(
        first_cut_off <= end_date,
        F.sequence(F.lit(0), _month_number(end_date) - _month_number(first_cut_off)),
    )
    month_starts = F.transform(
        month_offsets, lambda offset: F.add_months(first_cut_off, offset)
    )
    cut_offs = targets.select(
        "target_id", F.explode(month_starts).alias("as_of"), "cohort", *_ENROLLMENT_KEYS
    )

    facts = join_by_student(
        targets.select(*_ENROLLMENT_KEYS).distinct(), _aggregate_facts_by_time(records)
    )
    eligible_facts = facts.filter(
        F.col("time").isNull() | (F.col("time") > F.col("global_start_date"))
    )
    timeline = union_by_name(
        [
            eligible_facts.drop("time"),
            cut_offs.select(*_ENROLLMENT_KEYS, "as_of", F.lit(True).alias("wanted")),
        ]
    )
    monthly_sums = timeline.groupBy(*_ENROLLMENT_KEYS, "as_of").agg(
        F.bool_or("wanted").alias("wanted"),
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
    )
    cumulative_window = Window.partitionBy(*_ENROLLMENT_KEYS).orderBy("as_of")
    running_totals = monthly_sums.withColumns(
        {
            name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
            for name in _MEASURE_COLUMNS
        }
    )
    gpa = F.try_divide("points", "exams").alias("gpa")
    return join_lookup(
        cut_offs, running_totals.filter("wanted"), [*_ENROLLMENT_KEYS, "as_of"]
    ).select(
        "target_id",
        "as_of",
        "cohort",
        "exams",
        gpa,
        "failures",
        "swipe_count",
        "applications",
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def _aggregate_facts_by_time(records: Tables) -> DataFrame:
    """Sum the measures by student, effective month start (``as_of``) and event ``time``.

    Applications have a null ``time`` because they are included even if they precede the start of studies.
    """
    is_exam_result = is_exam(F.col("test_type"))
    grade = F.col("grade")
    results = deduplicate_results(
        records["assessments"].filter(is_exam_result | is_failing(grade))
    ).select(
        "student_id",
        F.col("period").alias("time"),
        is_exam_result.cast("int").alias("exams"),
        F.when(is_exam_result, exam_points(grade)).alias("points"),
        is_failing(grade).cast("int").alias("failures"),
    )
    daily_activity = active_days(records["swipes"], records["identity_map"])
    swipes = daily_activity.select(
        "student_id", start_of_day(F.col("swipe_date")).alias("time"), "swipe_count"
    )
    events = union_by_name([results, swipes]).withColumn(
        "as_of", next_month_start(F.col("time"))
    )
    # An application decided exactly at a cut-off is included in that cut-off.
    effective_from = next_month_start(
        F.col(DECISION_DATE_COLUMN) - F.expr("INTERVAL 1 MICROSECOND")
    )
    applications = records["admissions"].select(
        "student_id", effective_from.alias("as_of"), F.lit(1).alias("applications")
    )
    facts = union_by_name([events, applications]).filter(F.col("as_of").isNotNull())
    return facts.groupBy("student_id", "as_of", "time").agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
