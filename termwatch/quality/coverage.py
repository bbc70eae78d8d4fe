"""Coverage reports showing which observations and facts contribute to features and why others are excluded."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.features import attestation, static
from termwatch.features.families import ATTESTATION, FAMILIES, MOVEMENT, STATIC
from termwatch.features.movement import active_days
from termwatch.functions.dates import start_of_day
from termwatch.functions.labels import count_dropouts
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.point_in_time import (
    WINDOW_KEY,
    is_at_or_before_cut_off,
    is_inside_window,
    join_by_student,
)
from termwatch.sources.tables import Tables


def students_with_history(tables: Tables) -> DataFrame:
    """Return the distinct students in the source of each feature ``family``, regardless of date."""
    used_passes = tables["swipes"].select("guid").dropna().distinct()
    sources = {
        ATTESTATION.name: tables["assessments"],
        MOVEMENT.name: join_lookup(
            tables["identity_map"], used_passes, ["guid"], "left_semi"
        ),
        STATIC.name: tables["admissions"],
    }
    students = union_by_name(
        df.select(F.lit(family).alias("family"), "student_id")
        for family, df in sources.items()
    )
    return students.dropna().distinct()


def count_shared_students(tables: Tables) -> DataFrame:
    """Count observations and cohorts for each student present in both the targets and a family's source."""
    target_counts = (
        tables["targets"]
        .groupBy("student_id")
        .agg(
            F.count("*").alias("target_rows"),
            F.count_distinct("cohort").alias("cohorts"),
        )
    )
    return (
        students_with_history(tables)
        .join(target_counts, "student_id")
        .select("family", *target_counts.columns)
    )


def _aggregate_cohort_windows(targets: DataFrame) -> DataFrame:
    """Aggregate observations by cohort, student and window bounds, keeping null bounds."""
    return targets.groupBy("cohort", *WINDOW_KEY).agg(
        F.count("*").alias("target_rows"), count_dropouts().alias("dropouts")
    )


def compute_coverage_funnel(tables: Tables) -> DataFrame:
    """Count retained and excluded observations per family and cohort, broken down by exclusion reason."""

    def select_facts(
        family: str, df: DataFrame, event_time: Column, requirements: Iterable[str]
    ) -> DataFrame:
        # Set one bit for each requirement that the fact does not meet.
        unmet_mask = F.expr(
            " + ".join(
                f"if({predicate}, 0, {1 << bit})"
                for bit, predicate in enumerate(requirements)
            )
            or "0"
        )
        return df.select(
            F.lit(family).alias("family"),
            "student_id",
            event_time.alias("time"),
            unmet_mask.alias("unmet"),
        )

    assessments = attestation.with_assessment_flags(tables["assessments"])
    daily_activity = active_days(tables["swipes"], tables["identity_map"])
    facts = union_by_name(
        [
            select_facts(
                ATTESTATION.name,
                assessments,
                F.col("period"),
                attestation.REQUIREMENTS.values(),
            ),
            select_facts(
                MOVEMENT.name, daily_activity, start_of_day(F.col("swipe_date")), []
            ),
            select_facts(
                STATIC.name,
                tables["admissions"],
                F.col(static.DECISION_DATE_COLUMN),
                [static.REQUIREMENT],
            ),
        ]
    )
    facts_by_time = facts.groupBy("family", "student_id", "time").agg(
        F.bit_and("unmet").alias("unmet")
    )
    windows = _aggregate_cohort_windows(tables["targets"]).withColumn(
        "family", F.explode(F.lit(list(FAMILIES)))
    )
    event_time = F.col("time")
    is_in_range = F.when(
        F.col("family") == STATIC.name, is_at_or_before_cut_off(event_time)
    ).otherwise(is_inside_window(event_time))
    never_met_mask = F.bit_and(F.when(is_in_range, F.col("unmet")))
    outcome = (
        F.when(F.count("unmet") == 0, "no_history")
        .when(never_met_mask.isNull(), "none_in_window")
        .when(never_met_mask != 0, "incomplete")
        .otherwise("kept")
    )
    pairs = join_by_student(windows, facts_by_time, "left", also_on=["family"])
    window_outcomes = pairs.groupBy(*windows.columns).agg(outcome.alias("outcome"))
    funnel = window_outcomes.groupBy("family", "cohort", "outcome").agg(
        F.sum("target_rows").alias("target_rows"), F.sum("dropouts").alias("dropouts")
    )
    cohort_total = F.sum("target_rows").over(Window.partitionBy("family", "cohort"))
    return funnel.withColumn("share", F.col("target_rows") / cohort_total)


def audit_window_boundaries(tables: Tables) -> DataFrame:
    """Count observation-fact pairs before, on, inside and after the window bounds, per source and cohort.

    To avoid materializing every pair, counts of identical windows are multiplied by fact counts
    per student and timestamp.
    """
    daily_activity = active_days(tables["swipes"], tables["identity_map"])
    sources = {
        "assessments": (tables["assessments"], F.col("period"), F.lit(1)),
        "swipes": (
            daily_activity,
            start_of_day(F.col("swipe_date")),
            F.col("swipe_count"),
        ),
        "admissions": (
            tables["admissions"],
            F.col(static.DECISION_DATE_COLUMN),
            F.lit(1),
        ),
    }
    facts = union_by_name(
        df.select(
            F.lit(source).alias("source"),
            "student_id",
            event_time.alias("time"),
            count.alias("facts"),
        )
        for source, (df, event_time, count) in sources.items()
    )
    facts_by_time = facts.groupBy("source", "student_id", "time").agg(
        F.sum("facts").alias("facts")
    )
    event_time = F.col("time")
    start = F.col("global_start_date")
    end = F.col("end_date")
    position = (
        F.when(event_time.isNull(), "undated")
        .when(start.isNull() | end.isNull(), "no_window")
        .when(event_time > end, "after_end")
        .when(event_time == end, "on_end")
        .when(event_time < start, "before_start")
        .when(event_time == start, "on_start")
        .otherwise("inside")
    )
    pairs = join_by_student(_aggregate_cohort_windows(tables["targets"]), facts_by_time)
    window_counts = pairs.groupBy(
        "source", "cohort", position.alias("position"), "target_rows", *WINDOW_KEY
    ).agg(F.sum("facts").alias("facts"))
    return window_counts.groupBy("source", "cohort", "position").agg(
        F.sum(F.col("facts") * F.col("target_rows")).alias("pairs"),
        F.sum("target_rows").alias("target_rows"),
    )
