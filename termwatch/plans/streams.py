"""Streaming jobs that process all available files of a source table and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.features.families import STATIC
from termwatch.models.boosting import fit_models
from termwatch.models.saved import ModelSet
from termwatch.models.train_sets import assign_pooled_model
from termwatch.plans.features import build_family_table
from termwatch.plans.modelling import POOLED_ROUNDS, get_model_settings
from termwatch.session import materialize, new_shared_path
from termwatch.sources.tables import read_sources_as_list, read_records, table_path
from termwatch.streaming import campus, features, ingest
from termwatch.streaming.base import stream_records


def _read_stream(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return stream_records(spark, table_path(data_dir, source), source)


def stream_swipe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each swipe once to the accepted or quarantine table and return both row counts by date."""
    job = ingest.SwipeIngest(
        spark,
        new_shared_path(spark, "swipe-ingest"),
        read_records(spark, data_dir, "identity_map"),
    )
    return job.catch_up(_read_stream(spark, data_dir, "swipes"))


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming assessment workbooks into a single deduplicated results table."""
    job = ingest.WorkbookIngest(spark, new_shared_path(spark, "workbook-ingest"))
    return job.catch_up(_read_stream(spark, data_dir, "export_files"))


def stream_attestation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the academic features, deduplicating redelivered results."""
    targets = read_records(spark, data_dir, "targets")
    job = features.AttestationFeatures(
        spark, new_shared_path(spark, "attestation"), targets
    )
    return job.catch_up(_read_stream(spark, data_dir, "assessments"))


def stream_movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the movement features, correcting dwell times for late-arriving swipes."""
    static_tables = read_sources_as_list(spark, data_dir, "targets", "identity_map")
    job = features.MovementFeatures(
        spark, new_shared_path(spark, "movement"), *static_tables
    )
    return job.catch_up(_read_stream(spark, data_dir, "swipes"))


def stream_latest_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest admission record per student, regardless of arrival order."""
    job = features.LatestApplication(
        spark, new_shared_path(spark, "latest-application")
    )
    return job.catch_up(_read_stream(spark, data_dir, "admissions"))


def stream_building_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of entries, exits and denied swipes per building type."""
    return campus.BuildingTraffic(spark, new_shared_path(spark, "traffic")).catch_up(
        _read_stream(spark, data_dir, "swipes")
    )


def stream_campus_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize swipes per pass, merging campus sessions when a late swipe fills the gap between them."""
    return campus.CampusSessions(spark, new_shared_path(spark, "sessions")).catch_up(
        _read_stream(spark, data_dir, "swipes")
    )


def stream_absence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert after two weeks without a swipe, and close it when the student returns."""
    job = campus.AbsenceAlerts(
        spark,
        new_shared_path(spark, "absences"),
        read_records(spark, data_dir, "identity_map"),
    )
    return job.catch_up(_read_stream(spark, data_dir, "swipes"))


def stream_dropout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming observations with a saved admission model and join its batch scores for comparison."""
    path = new_shared_path(spark, "scoring")
    features_df = materialize(
        assign_pooled_model(build_family_table(spark, data_dir, STATIC))
    )
    fit_models(
        features_df, get_model_settings(spark, POOLED_ROUNDS), f"{path}/model"
    ).raise_on_error()
    models = ModelSet.load(spark, f"{path}/model")
    job = features.DropoutScoring(
        spark, path, read_records(spark, data_dir, "admissions"), models
    )
    # Undeclared columns are also model inputs, so the stream schema must include them.
    schema = read_records(spark, data_dir, "targets").schema
    stream_scores = job.catch_up(
        stream_records(spark, table_path(data_dir, "targets"), "targets", schema=schema)
    )
    batch_scores = models.score(features_df).select(
        "target_id", F.col("probability").alias("batch_probability")
    )
    return stream_scores.join(batch_scores, "target_id", "left")
