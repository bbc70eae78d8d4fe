"""Reports on dropout rates and the association between features and dropout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.features.families import FAMILIES, unpivot_numeric_features
from termwatch.features.static import with_age_and_score
from termwatch.functions.dates import periods_between, to_interval_since_1900
from termwatch.functions.labels import count_dropouts, is_labelled
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.ranking import compute_medians
from termwatch.operators.reshape import explode_entries
from termwatch.session import create_local_dataframe
from termwatch.vocabulary import LABEL, YES

ROLLUP_LEVELS = ("cohort", "department", "level", "financing")
DECILES = [decile / 10 for decile in range(1, 10)]

_DAYS_PER_STUDY_MONTH = 30
_ENTRANCE_BAND_WIDTH = 10

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_DECILE_ACCURACY = 1_000


def rate_rollup(targets: DataFrame) -> DataFrame:
    """Compute dropout rates with subtotals; ``depth`` is the number of rollup levels a row is grouped by."""
    depth = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    # Spark's rollup emits no grand total for empty input, so add a null placeholder row that no count includes.
    placeholder = create_local_dataframe(
        targets.sparkSession, [(None,)], "target_id bigint"
    )
    groups = (
        union_by_name([targets, placeholder])
        .rollup(*ROLLUP_LEVELS)
        .agg(
            depth.alias("depth"),
            F.count("target_id").alias("target_rows"),
            F.count_distinct("student_id").alias("students"),
            F.count_if(is_labelled()).alias("labelled"),
            count_dropouts().alias("dropouts"),
        )
    )
    rate = F.try_divide("dropouts", "labelled").alias("dropout_rate")
    valid_groups = groups.filter("depth = 0 OR target_rows > 0")
    return valid_groups.select(
        "depth", *ROLLUP_LEVELS, "target_rows", "students", "labelled", "dropouts", rate
    )


def dropout_rate_by_gpa_and_presence(
    targets: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute dropout rates by GPA band, most visited building type and entrance score band."""
    labelled = targets.filter(is_labelled()).select("target_id", LABEL)
    for family, feature in {
        "attestation": "gpa",
        "movement": "most_visited",
        "static": "mean_grade",
    }.items():
        labelled = labelled.join(
            tables[family].select("target_id", feature), "target_id", "left"
        )
    entrance_band = F.try_multiply(
        F.floor(F.col("mean_grade") / _ENTRANCE_BAND_WIDTH), F.lit(_ENTRANCE_BAND_WIDTH)
    )
    group_keys = (
        F.floor("gpa").cast("int").alias("gpa_band"),
        "most_visited",
        entrance_band.alias("entrance_band"),
    )
    return labelled.groupBy(*group_keys).agg(
        F.count("*").alias("target_rows"),
        count_dropouts().alias("dropouts"),
        F.avg(LABEL).alias("dropout_rate"),
    )


def survival_curve(targets: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of students still enrolled after each study month, by level.

    Each student is counted once, using their first observation labelled as a dropout, or else their last observation.
    """
    start = F.col("global_start_date")
    end = F.col("end_date")
    time_order = F.when(F.col(LABEL) == 1, to_interval_since_1900(end)).otherwise(
        -to_interval_since_1900(end)
    )
    sort_key = F.struct(-F.col(LABEL), time_order, "target_id")
    study_month = periods_between(start, end, _DAYS_PER_STUDY_MONTH).cast("int")
    outcome = F.struct("level", study_month.alias("study_month"), LABEL)
    eligible = targets.filter(
        F.col("student_id").isNotNull() & is_labelled() & (start < end)
    )
    students = (
        eligible.groupBy("student_id")
        .agg(F.min_by(outcome, sort_key).alias("outcome"))
        .select("outcome.*")
    )
    monthly_counts = students.groupBy("level", "study_month").agg(
        F.count("*").alias("ended"), count_dropouts().alias("dropouts")
    )

    by_level = Window.partitionBy("level")
    monthly_counts = monthly_counts.withColumn(
        "at_risk", F.sum("ended").over(by_level.orderBy(F.desc("study_month")))
    )
    return monthly_counts.select(
        "level",
        "study_month",
        "at_risk",
        "dropouts",
        (F.col("ended") - F.col("dropouts")).alias("censored"),
        F.product(1 - F.col("dropouts") / F.col("at_risk"))
        .over(by_level.orderBy("study_month"))
        .alias("survival"),
    )


def admission_outcomes(admissions: DataFrame, targets: DataFrame) -> DataFrame:
    """Summarise the funnel from application to enrolment to dropout per intake year and speciality."""
    intake_keys = ["intake_year", "spec_code"]
    score = F.when(F.col("enrolled") == YES, F.col("mean_grade"))
    scored = with_age_and_score(admissions)
    applications = scored.withColumns(
        {"intake_year": F.year("year_enrollment"), "score": score}
    )
    applicants = applications.groupBy(*intake_keys, "student_id").agg(
        F.count("*").alias("applications"),
        F.bool_or(F.col("enrolled") == YES).alias("enrolled"),
        F.min("score").alias("min_score"),
    )
    dropouts = (
        targets.filter(F.col(LABEL) == 1)
        .select("student_id", F.lit(True).alias("left"))
        .dropna()
        .distinct()
    )
    outcomes = (
        join_lookup(applicants, dropouts, ["student_id"], "left")
        .groupBy(*intake_keys)
        .agg(
            F.sum("applications").alias("applications"),
            F.count("student_id").alias("applicants"),
            F.count_if(F.col("enrolled") & F.col("student_id").isNotNull()).alias(
                "enrolled_students"
            ),
            F.count_if(F.col("enrolled") & F.col("left")).alias("dropout_students"),
            F.min("min_score").alias("min_score"),
        )
    )
    medians = compute_medians(applications, intake_keys, "score").withColumnRenamed(
        "median", "median_score"
    )
    return join_lookup(outcomes, medians, intake_keys, "left")


def label_correlations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each numeric feature's mean by outcome and its Pearson correlation with the dropout label."""
    value, label = F.col("value"), F.col(LABEL)
    values = unpivot_numeric_features(tables, LABEL).filter(
        is_labelled() & value.isNotNull()
    )
    # Add a null placeholder row per feature so that features with no labelled values still appear in the result.
    feature_keys = [
        (family, feature)
        for family in tables
        for feature in FAMILIES[family].numeric_features
    ]
    placeholders = create_local_dataframe(
        values.sparkSession, feature_keys, "family string, feature string"
    )
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    # ``corr`` raises on a constant column in ANSI mode, even where its result is not used.
    correlation = F.try_divide(
        F.covar_pop(value, label), F.stddev_pop(value) * F.stddev_pop(label)
    )
    return (
        union_by_name([values, placeholders])
        .groupBy("family", "feature")
        .agg(
            F.count(value).alias("row_count"),
            F.avg(F.when(label == 1, value)).alias("dropout_mean"),
            F.avg(F.when(label == 0, value)).alias("stayer_mean"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )


def feature_deciles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute approximate deciles of each numeric feature per cohort; every boundary is an observed value."""

    # Aggregate before unpivoting: with many cohorts Spark sorts the input, and long format has one row per value.
    def summarise_family(family: str, table: DataFrame) -> DataFrame:
        names = FAMILIES[family].numeric_features
        counts = (F.count(name).alias(f"{name}_count") for name in names)
        deciles = (
            F.percentile_approx(F.col(name).cast("double"), DECILES, _DECILE_ACCURACY)
            for name in names
        )
        per_cohort = table.groupBy("cohort").agg(
            *counts, *(expr.alias(name) for name, expr in zip(names, deciles))
        )
        entries = explode_entries(
            {name: [f"{name}_count", name] for name in names},
            "feature",
            "value_count",
            "borders",
        )
        return per_cohort.select(F.lit(family).alias("family"), "cohort", entries)

    keys = ["family", "cohort", "feature"]
    summaries = union_by_name(
        summarise_family(family, table) for family, table in tables.items()
    )
    boundaries = summaries.select("*", F.posexplode("borders").alias("index", "border"))
    return boundaries.select(
        *keys, (F.col("index") + 1).alias("decile"), "value_count", "border"
    )
