"""Jobs that build feature tables or return the intermediate records they are derived from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.features import attestation, backfill, families, movement, static
from termwatch.features.families import ATTESTATION, MOVEMENT, STATIC, FeatureFamily
from termwatch.features.incremental import AttestationFeatureStore, classify_changes
from termwatch.operators.ordered import top_n_per_group
from termwatch.session import new_shared_path
from termwatch.sources.tables import read_sources_as_list, read_records, read_sources
from termwatch.stages.config import Config
from termwatch.stages.featurize import build_sets


def build_family_table(
    spark: SparkSession, data_dir: str, family: FeatureFamily
) -> DataFrame:
    """Build a family's feature table without saving it, so that Spark can prune unused columns."""
    return family.build(read_sources(spark, data_dir, ["targets", *family.sources]))


def _materialize_family(
    spark: SparkSession, data_dir: str, family: FeatureFamily
) -> DataFrame:
    _, saved_tables = build_sets(
        spark,
        Config(
            new_shared_path(spark, family.name),
            tables=data_dir,
            families=(family.name,),
        ),
    )
    return saved_tables[family.name]


def attestation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the 24 exam, credit and grade features available within each observation window."""
    return _materialize_family(spark, data_dir, ATTESTATION)


def movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return swipe counts, dwell times and the most visited building type per observation window."""
    return _materialize_family(spark, data_dir, MOVEMENT)


def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return application history, entrance score, age and country as of each cutoff."""
    return _materialize_family(spark, data_dir, STATIC)


def student_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all three feature families, keeping observations present in at least one."""
    sources = read_sources(spark, data_dir)
    return families.combine_families(
        sources["targets"], families.build_feature_tables(sources)
    )


def scored_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping extracts into typed assessment results with exam and credit points."""
    return attestation.get_scored_results(read_records(spark, data_dir, "assessments"))


def assessments_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the assessment results used to compute its academic features."""
    return attestation.join_results_in_window(
        *read_sources_as_list(spark, data_dir, "targets", "assessments")
    )


def discovered_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per observation for every assessment type in its cohort, including unlisted types."""
    return attestation.discovered_type_counts(
        *read_sources_as_list(spark, data_dir, "targets", "assessments")
    )


def resolved_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed swipes for passes mapped to students, with a timestamp and building type."""
    return movement.resolve_swipes(
        *read_sources_as_list(spark, data_dir, "swipes", "identity_map")
    )


def swipe_dwell_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's swipes in time order, with the seconds until the next swipe."""
    return movement.dwell_timeline(
        *read_sources_as_list(spark, data_dir, "targets", "swipes", "identity_map")
    ).drop("cohort")


def movement_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the most visited building type for the first five rows of each cohort."""
    features = build_family_table(spark, data_dir, MOVEMENT)
    first_rows = top_n_per_group(features, ["cohort"], ["target_id"], 5, "position")
    return first_rows.select(
        "cohort", "position", "target_id", "most_visited", "most_visited_freq"
    )


def admission_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's applications up to its cutoff, with gaps, age, score and a flag for the latest."""
    return static.admission_timeline(
        *read_sources_as_list(spark, data_dir, "targets", "admissions")
    )


def distinct_edu_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct education levels each observed student had applied for."""
    return static.count_distinct_edu_levels(
        *read_sources_as_list(spark, data_dir, "targets", "admissions")
    )


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill key features as of the first day of each month in the term, for early warning."""
    return backfill.build_monthly_features(read_sources(spark, data_dir))


def attestation_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the academic features without the latest extract, merge it incrementally, and return the changes."""
    targets, assessments = read_sources_as_list(
        spark, data_dir, "targets", "assessments"
    )
    (latest_file,) = assessments.agg(F.max("src_file")).first()
    store = AttestationFeatureStore(spark, new_shared_path(spark, "attestation"))
    store.rebuild(targets, assessments.filter(F.col("src_file") != latest_file))
    previous_features = store.features.read()
    store.merge(targets, assessments, latest_file)
    return classify_changes(previous_features, store.features.read())
