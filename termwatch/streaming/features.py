"""Streaming jobs that incrementally update features and scores as source data arrives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.features import attestation, movement, static
from termwatch.functions.dates import start_of_day
from termwatch.models.saved import ModelSet
from termwatch.models.train_sets import assign_pooled_model
from termwatch.models.vectors import MODEL_COLUMN
from termwatch.operators.joins import join_lookup
from termwatch.operators.point_in_time import (
    WINDOW_KEY,
    assemble_features,
    sum_over_windows,
    filter_with_history,
)
from termwatch.operators.sizing import repartition_for_load
from termwatch.session import materialize
from termwatch.sources.stored import VersionedTable
from termwatch.streaming.base import AggregateJob, StreamJob
from termwatch.vocabulary import LABEL


@dataclass(frozen=True)
class _FeatureJob(StreamJob):
    """Maintains one feature row per target in the ``current`` table."""

    targets: DataFrame

    @property
    def current(self) -> VersionedTable:
        return self.table("current", ["target_id"])

    def result(self) -> DataFrame:
        return self.current.read()


class AttestationFeatures(_FeatureJob):
    """Computes academic features for fixed ``targets`` from a stream of assessments.

    Spark's state store retains every distinct result, since a duplicate may arrive at any time. Each
    micro-batch's new results are aggregated as in the batch job and merged into the stored aggregates.
    """

    def transform(self, stream: DataFrame) -> DataFrame:
        return attestation.deduplicate_results(
            stream.dropna(subset=["student_id", "period"])
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        aggregates_table = self.table("tallies", WINDOW_KEY, bucket_by="student_id")
        results = materialize(batch)
        new_aggregates = materialize(
            attestation.compute_window_aggregates(
                filter_with_history(self.targets, results), results
            )
        )

        def read_affected_aggregates() -> DataFrame:
            return join_lookup(
                aggregates_table.read_for(new_aggregates),
                new_aggregates.select(*WINDOW_KEY),
                WINDOW_KEY,
                "left_semi",
            )

        merged = (
            attestation.merge_aggregates(
                read_affected_aggregates().unionByName(new_aggregates)
            )
            if aggregates_table.exists()
            else new_aggregates
        )
        aggregates_table.upsert(merged, batch_id)
        features = assemble_features(
            self.targets,
            attestation.features_from_aggregates(read_affected_aggregates()),
        )
        self.current.upsert(
            features.select("target_id", "cohort", *attestation.FEATURES), batch_id
        )


class LatestApplication(AggregateJob):
    """Tracks each student's application count and latest application. Admissions may arrive out of order."""

    key = ("student_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        detail_columns = [
            "admission_id",
            "year_enrollment",
            "country",
            "enrolled",
            "mean_grade",
            "age_at_enrollment",
        ]
        by_student = static.with_age_and_score(
            stream.dropna(subset=["student_id"])
        ).groupBy("student_id")
        aggregated = by_student.agg(
            F.count("*").alias("applications"),
            static.latest_application(detail_columns).alias("latest"),
        )
        return aggregated.select("student_id", "applications", "latest.*")


@dataclass(frozen=True)
class MovementFeatures(_FeatureJob):
    """Computes presence features for fixed ``targets`` from a stream of swipes.

    A late swipe can split any earlier dwell interval, so all three steps of the batch job are persisted.
    Each micro-batch appends its aggregated swipes, recomputes only the affected days, and then only the
    targets whose windows contain one of those days.
    """

    identity_map: DataFrame

    def store(self, batch: DataFrame, batch_id: int) -> None:
        day_keys = movement.STUDENT_DAY_KEYS
        swipes_table = self.table("ticks", partition_by=["month"])
        daily_table = self.table("days", day_keys, bucket_by="student_id")
        new_swipes = movement.aggregate_swipes(
            batch.dropna(subset=["swipe_date"]), self.identity_map
        )
        new_swipes = materialize(
            new_swipes.withColumn("month", F.trunc("swipe_date", "month"))
        )
        swipes_table.append(new_swipes.hint("rebalance", "month"), batch_id)

        affected_days = materialize(new_swipes.select(*day_keys, "month").distinct())
        # Filter on the batch's few months as literals so partition pruning skips the rest of the history.
        months = [
            row.month for row in affected_days.select("month").distinct().collect()
        ]
        month_swipes = swipes_table.read().filter(F.col("month").isin(months))
        day_swipes = repartition_for_load(
            join_lookup(
                month_swipes, affected_days.select(*day_keys), day_keys, "left_semi"
            ),
            month_swipes.count(),
            *day_keys,
        )
        daily_table.upsert(movement.aggregate_daily_presence(day_swipes), batch_id)

        candidate_targets = filter_with_history(self.targets, affected_days)
        day_flags = affected_days.withColumn("days", F.lit(1))
        windows = sum_over_windows(
            candidate_targets,
            day_flags,
            start_of_day(F.col("swipe_date")),
            ["days"],
            load=affected_days.count(),
        )
        affected_targets = materialize(
            join_lookup(
                self.targets,
                windows.filter("days > 0").select(*WINDOW_KEY),
                WINDOW_KEY,
                "left_semi",
            )
        )
        daily_presence = daily_table.read_for(affected_days)
        features = movement.features_from_daily_presence(
            affected_targets, daily_presence, load=daily_presence.count()
        )
        self.current.upsert(
            features.select("target_id", "cohort", *movement.FEATURES), batch_id
        )


@dataclass(frozen=True)
class DropoutScoring(StreamJob):
    """Scores incoming observations with a pooled model, building the same admission features as in training."""

    admissions: DataFrame
    models: ModelSet

    def store(self, batch: DataFrame, batch_id: int) -> None:
        features = materialize(
            assign_pooled_model(static.static_features(batch, self.admissions))
        )
        self.table("scores").append(
            self.models.score(features, ["cohort", LABEL]).drop(MODEL_COLUMN), batch_id
        )

    def result(self) -> DataFrame:
        return self.table("scores").read()
