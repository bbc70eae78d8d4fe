"""Data quality checks for the observations in the targets table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.labels import is_labelled
from termwatch.operators.joins import join_lookup
from termwatch.operators.ordered import in_order
from termwatch.operators.reshape import melt
from termwatch.session import materialize
from termwatch.vocabulary import CATEGORY_COLUMNS

_PAIR_SALT_BUCKETS = 32


def add_cohort_row_ids(targets: DataFrame) -> DataFrame:
    """Add ``id``, a consecutive zero-based row number within each cohort's file."""
    return in_order(targets, ["cohort"], ["target_id"], position="id")


def find_rule_violations(targets: DataFrame) -> DataFrame:
    """Return one row per observation and violated rule."""
    enrolment_key = ["cohort", "student_id"]
    enrolment_counts = targets.groupBy(*enrolment_key).agg(
        F.min("target_id").alias("first_id"), F.count("*").alias("times")
    )
    duplicates = enrolment_counts.filter(
        F.col("student_id").isNotNull() & (F.col("times") > 1)
    )
    rules = {
        "no_student": F.col("student_id").isNull(),
        "missing_date": _any_null(["global_start_date", "start_date", "end_date"]),
        "empty_window": F.col("global_start_date") >= F.col("end_date"),
        "no_label": ~is_labelled(),
        "missing_category": _any_null(CATEGORY_COLUMNS),
        "repeated_student": F.col("target_id") > F.col("first_id"),
    }
    flagged_df = join_lookup(targets, duplicates, enrolment_key, "left").withColumns(
        rules
    )
    rule_results = flagged_df.select(
        "target_id", melt(list(rules), "rule", "broken", "boolean"), "cohort"
    )
    return rule_results.filter("broken").drop("broken")


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*(F.col(name).isNull() for name in columns))


def compute_split_overlap(split_df: DataFrame) -> DataFrame:
    """Count test rows per cohort whose student is also in the training set; this leakage inflates test scores."""
    is_test = F.col("split") == "test"
    student_counts = split_df.groupBy("cohort", "student_id").agg(
        F.count_if(is_test).alias("test_rows"), F.count_if(~is_test).alias("train_rows")
    )
    in_both_splits = (
        F.col("student_id").isNotNull()
        & (F.col("test_rows") > 0)
        & (F.col("train_rows") > 0)
    )
    return student_counts.groupBy("cohort").agg(
        F.sum("test_rows").alias("test_rows"),
        F.count_if(in_both_splits).alias("students_in_both"),
        F.sum(F.when(in_both_splits, F.col("test_rows")).otherwise(0)).alias(
            "test_rows_seen_in_training"
        ),
    )


def compute_category_drift(
    targets: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Measure the distribution drift of each categorical column between every pair of cohorts.

    ``distance`` is the total variation distance. ``unseen_values`` and ``unseen_rows`` count the
    categories in ``cohort`` that are absent from ``base_cohort``, and their rows. Observations are
    pre-aggregated by value, and the counts are joined only on values present in both cohorts.
    """
    values = targets.select("cohort", melt(columns, "column_name", "value", "string"))
    counts = materialize(
        values.groupBy("cohort", "column_name", "value").agg(F.count("*").alias("rows"))
    )
    totals = counts.groupBy("cohort", "column_name").agg(
        F.sum("rows").alias("all_rows"), F.count("*").alias("all_values")
    )
    counts_with_totals = join_lookup(counts, totals, ["cohort", "column_name"])

    def add_base_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"base_{name}" for name in df.columns if name not in join_keys}
        )

    def salted_self_join(df: DataFrame, *join_keys: str) -> DataFrame:
        # The join keys have low cardinality, so salt them with a hash of the cohort to spread the work.
        salted_df = df.withColumn(
            "_slice", F.pmod(F.hash("cohort"), F.lit(_PAIR_SALT_BUCKETS))
        )
        replicated_df = add_base_prefix(df, *join_keys).withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.lit(_PAIR_SALT_BUCKETS - 1)))
        )
        return join_lookup(salted_df, replicated_df, [*join_keys, "_slice"])

    # Compare proportions over a common denominator so the distance is exactly symmetric.
    size, base_size = (
        F.col(name).cast("decimal(18, 0)") for name in ("all_rows", "base_all_rows")
    )
    pair_key = ["base_cohort", "cohort", "column_name"]
    overlap_df = (
        salted_self_join(counts_with_totals, "column_name", "value")
        .groupBy(*pair_key)
        .agg(
            F.sum(F.least(F.col("rows") * base_size, F.col("base_rows") * size)).alias(
                "overlap"
            ),
            F.count("*").alias("seen_values"),
            F.sum("rows").alias("seen_rows"),
        )
    )
    cohort_pairs = salted_self_join(totals, "column_name").filter(
        "base_cohort <> cohort"
    )
    return (
        cohort_pairs.join(overlap_df, pair_key, "left")
        .fillna(0)
        .select(
            *pair_key,
            (
                (size * base_size - F.col("overlap")).cast("double")
                / (size * base_size)
            ).alias("distance"),
            (F.col("all_values") - F.col("seen_values")).alias("unseen_values"),
            (F.col("all_rows") - F.col("seen_rows")).alias("unseen_rows"),
        )
    )
