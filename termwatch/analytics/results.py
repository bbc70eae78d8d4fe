"""Reports on exam and credit results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.features.attestation import (
    deduplicate_results,
    get_exam_results,
    aggregate_results_per_window,
)
from termwatch.features.static import DAYS_PER_YEAR, DECISION_DATE_COLUMN
from termwatch.functions.dates import periods_between
from termwatch.functions.grades import is_failing, is_passing
from termwatch.operators.joins import join_lookup
from termwatch.operators.point_in_time import (
    WINDOW_KEY,
    distinct_windows,
    interval_join,
)
from termwatch.operators.range_join import as_of_join
from termwatch.operators.ranking import compute_distribution
from termwatch.session import materialize
from termwatch.vocabulary import ABSENT, YES

# Iterations within one query plan reuse the exam shuffles; checkpointing at this interval keeps plans small.
_ITERATIONS_PER_CHECKPOINT = 5


def exam_totals(assessments: DataFrame, *keys: str) -> DataFrame:
    """Count distinct ``exams`` and sum their ``points`` by ``keys``, excluding rows with a null key."""
    exams = get_exam_results(assessments).dropna(subset=list(keys))
    return exams.groupBy(*keys).agg(
        F.count("*").alias("exams"), F.sum("points").alias("points")
    )


def compare_term_gpa_to_history(
    targets: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compare each observation's GPA in its own term with its GPA before that term."""
    window_keys = (*WINDOW_KEY, "start_date")
    totals_by_time = exam_totals(assessments, "student_id", "period")
    exams = interval_join(
        distinct_windows(targets, window_keys), totals_by_time, F.col("period")
    )
    is_before_term = F.col("period") < F.col("start_date")
    agg_exprs = []
    for prefix, condition in {
        "history": is_before_term,
        "term": ~is_before_term,
    }.items():
        count = F.sum(F.when(condition, F.col("exams")).otherwise(0))
        points = F.sum(F.when(condition, F.col("points")))
        agg_exprs += [
            count.alias(f"{prefix}_exams"),
            F.try_divide(points, count).alias(f"{prefix}_gpa"),
        ]
    change = F.col("term_gpa") - F.col("history_gpa")
    trend = F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")
    comparison = exams.groupBy(*window_keys).agg(*agg_exprs).withColumn("trend", trend)
    return join_lookup(
        targets.select("target_id", "cohort", *window_keys), comparison, window_keys
    ).drop(*window_keys)


def gpa_by_programme(assessments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Compute GPA per programme and programme year, attributing each exam to the student's programme at the time.

    Each exam is matched to the latest enrolment as of the exam date, with ties broken by the lowest ``admission_id``.
    Exams before a student's first enrolment are excluded.
    """
    programme_keys = ["spec_code", "edu_level"]
    enrolment_keys = ["student_id", DECISION_DATE_COLUMN]
    enrolments = admissions.filter(F.col("enrolled") == YES).groupBy(*enrolment_keys)
    enrolments = enrolments.agg(
        F.min_by(F.struct(*programme_keys), "admission_id").alias("first")
    ).select(*enrolment_keys, "first.*")
    enrolments = materialize(enrolments)
    exams = materialize(exam_totals(assessments, "student_id", "period"))
    matched_exams = join_lookup(
        as_of_join(
            exams,
            enrolments,
            F.col(DECISION_DATE_COLUMN),
            "period",
            DECISION_DATE_COLUMN,
        ),
        enrolments,
        enrolment_keys,
    )
    year = (
        periods_between(F.col(DECISION_DATE_COLUMN), F.col("period"), DAYS_PER_YEAR) + 1
    )
    return matched_exams.groupBy(*programme_keys, year.alias("programme_year")).agg(
        F.count_distinct("student_id").alias("students"),
        F.sum("exams").alias("exams"),
        (F.sum("points") / F.sum("exams")).alias("gpa"),
    )


def gpa_trajectory(assessments: DataFrame) -> DataFrame:
    """Compute each student's semester GPA, cumulative GPA and number of consecutive declining semesters.

    Exams are pre-aggregated, so the window functions run over one row per semester.
    """
    by_semester = Window.partitionBy("student_id").orderBy("semester")
    gpa = F.col("points") / F.col("exams")
    semesters = exam_totals(assessments, "student_id", "semester").withColumns(
        {
            "semester_gpa": gpa,
            "cumulative_gpa": F.sum("points").over(by_semester)
            / F.sum("exams").over(by_semester),
            "previous_gpa": F.lag(gpa).over(by_semester),
            "step": F.row_number().over(by_semester),
        }
    )
    streak_reset_step = F.when(gpa < F.col("previous_gpa"), None).otherwise(
        F.col("step")
    )
    streak = F.col("step") - F.max(streak_reset_step).over(by_semester)
    return semesters.withColumn("falling_streak", streak).drop("points", "step")


def outstanding_failed_courses(targets: DataFrame, assessments: DataFrame) -> DataFrame:
    """Summarise, per observation, the courses that were failed and not yet passed as of the cut-off."""
    is_failure = is_failing(F.col("grade"))
    courses = aggregate_results_per_window(
        targets,
        assessments,
        ["discipline", "semester", "test_type"],
        F.count_if(is_failure).alias("failures"),
        F.count_if(is_passing(F.col("grade"))).alias("passes"),
        F.min(F.when(is_failure, F.col("period"))).alias("first_failure"),
    )
    has_failures = F.col("failures") > 0
    is_outstanding = has_failures & (F.col("passes") == 0)
    summary = courses.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("courses"),
        F.count_if(is_outstanding).alias("open_debts"),
        F.count_if(has_failures & ~is_outstanding).alias("cleared_debts"),
        F.max("failures").alias("max_failures"),
        F.min(F.when(is_outstanding, F.col("first_failure"))).alias("oldest_debt_at"),
    )
    return join_lookup(
        targets.select("target_id", "cohort", *WINDOW_KEY), summary, WINDOW_KEY
    ).drop(*WINDOW_KEY)


def peer_ranks(attestation: DataFrame) -> DataFrame:
    """Rank academic feature rows by ``gpa`` within each cohort, speciality and year."""
    peer_keys = ["cohort", "spec_code", "edu_year"]
    gpas = materialize(attestation.select("target_id", *peer_keys, "gpa"))
    ranks = compute_distribution(gpas, peer_keys, "gpa").select(
        *peer_keys,
        "gpa",
        F.col("group_rows").alias("peers"),
        F.col("group_mean").alias("peer_gpa"),
        (F.col("above") + 1).alias("gpa_rank"),
        (F.col("below") / F.greatest(F.col("group_rows") - 1, F.lit(1))).alias(
            "share_below"
        ),
    )
    return join_lookup(gpas, ranks, [*peer_keys, "gpa"])


def discipline_failure_rates(assessments: DataFrame) -> DataFrame:
    """Rank disciplines by failure rate within each study year, counting only passing and failing results."""
    grade = F.col("grade")
    course_keys = ["study_year", "discipline"]
    graded = deduplicate_results(
        assessments.filter(is_passing(grade) | is_failing(grade)).dropna(
            subset=course_keys
        )
    )
    per_student = graded.groupBy(*course_keys, "student_id").agg(
        F.count("*").alias("results"),
        F.count_if(is_failing(grade)).alias("failures"),
        F.count_if(grade == ABSENT).alias("absences"),
    )
    totals = per_student.groupBy(*course_keys).agg(
        *(F.sum(name).alias(name) for name in ("results", "failures", "absences")),
        F.count("student_id").alias("students"),
        F.count(F.when(F.col("failures") > 0, F.col("student_id"))).alias(
            "failing_students"
        ),
    )
    rates = materialize(
        totals.withColumn("failure_rate", F.col("failures") / F.col("results"))
    )
    ranks = compute_distribution(rates, ["study_year"], "failure_rate")
    ranks = ranks.select(
        "study_year", "failure_rate", (F.col("above") + 1).alias("failure_rank")
    )
    return join_lookup(rates, ranks, ["study_year", "failure_rate"])


def adjust_for_difficulty(
    assessments: DataFrame, turns: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Decompose exam points into student and discipline effects using ``turns`` alternating least squares iterations.

    Returns two DataFrames: students with their raw and adjusted GPA, and disciplines with their effect (``ease``).
    """
    if turns < 1:
        raise ValueError("turns must be at least 1")
    totals = materialize(exam_totals(assessments, "student_id", "discipline"))

    def mean_residual(effect: str) -> Column:
        return F.sum(F.col("points") - F.col("exams") * F.col(effect)) / F.sum("exams")

    students = totals.groupBy("student_id").agg(
        F.sum("exams").alias("exams"), (F.sum("points") / F.sum("exams")).alias("gpa")
    )
    student_effects = students.select("student_id", F.col("gpa").alias("level"))
    for iteration in range(1, turns + 1):
        discipline_effects = (
            join_lookup(totals, student_effects, ["student_id"])
            .groupBy("discipline")
            .agg(mean_residual("level").alias("ease"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == turns:
            discipline_effects = materialize(discipline_effects)
        student_effects = (
            join_lookup(totals, discipline_effects, ["discipline"])
            .groupBy("student_id")
            .agg(mean_residual("ease").alias("level"))
        )
    return (
        students.join(
            student_effects.withColumnRenamed("level", "adjusted_gpa"), "student_id"
        ),
        discipline_effects,
    )
