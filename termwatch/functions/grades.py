"""Column expressions that classify and score assessment results and entrance scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.functions.text import is_decimal_string, map_lookup
from termwatch.vocabulary import CREDIT, EXAM, GRADES, NOT_CHOSEN


def is_exam(test_type: Column) -> Column:
    """Check for a regular exam. State exams are a separate type."""
    return test_type == EXAM


def is_taken_credit(test_type: Column, grade: Column) -> Column:
    """Check for a pass/fail credit that the student did not opt out of, whether or not it was graded."""
    return (test_type == CREDIT) & ~grade.eqNullSafe(NOT_CHOSEN)


def is_passing(grade: Column) -> Column:
    """Check whether ``grade`` is one of the five passing grades."""
    return grade.isin([grade_def.text for grade_def in GRADES if grade_def.passing])


def is_failing(grade: Column) -> Column:
    """Check whether ``grade`` is one of the three failing grades. Unknown grades neither pass nor fail."""
    return grade.isin(
        [grade_def.text for grade_def in GRADES if grade_def.passing is False]
    )


def exam_points(grade: Column) -> Column:
    """Map the four exam grades to 2-5 points and anything else to 0, so a missed exam lowers the average."""
    return map_lookup(
        grade,
        {
            grade_def.text: grade_def.exam_points
            for grade_def in GRADES
            if grade_def.exam_points
        },
        0,
    )


def credit_points(grade: Column) -> Column:
    """Map a pass to 1, a fail to 0, a numeric string to its value, and anything else to null."""
    is_numeric = is_decimal_string(grade)
    return (
        F.when(is_passing(grade), 1.0)
        .when(is_failing(grade), 0.0)
        .when(is_numeric, grade.try_cast("double"))
    )


def mean_score(*scores: Column) -> Column:
    """Return the mean of ``scores``, ignoring nulls and NaNs, or null if no values remain."""
    cleaned_scores = [F.nanvl(score, F.lit(None)) for score in scores]
    total = sum(F.coalesce(score, F.lit(0.0)) for score in cleaned_scores)
    return F.try_divide(
        total, sum(score.isNotNull().cast("int") for score in cleaned_scores)
    )
