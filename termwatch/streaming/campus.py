"""Streaming views of the gate log: hourly traffic, campus sessions and absence alerts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.buildings import building_type_code, building_type_name
from termwatch.functions.dates import (
    from_interval_since_1900,
    to_interval_since_1900,
    time_bucket_start,
)
from termwatch.operators.joins import union_by_name
from termwatch.operators.spells import preaggregate_spans, stream_spell_changes
from termwatch.session import materialize
from termwatch.sources.stored import VersionedTable
from termwatch.streaming.base import AggregateJob, StreamJob, apply_changes
from termwatch.vocabulary import DENIED, ENTRY, EXIT

_SECOND = timedelta(seconds=1)


class BuildingTraffic(AggregateJob):
    """Counts entries, exits and denials per building type and event-time hour. State grows by six rows per hour."""

    key = ("building_type", "hour_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_denied = F.col("access").eqNullSafe(DENIED)
        hourly_groups = stream.dropna(subset=["swiped_at"]).groupBy(
            building_type_name(building_type_code(F.col("building"))).alias(
                "building_type"
            ),
            time_bucket_start(F.col("swiped_at"), timedelta(hours=1)).alias(
                "hour_start"
            ),
        )
        return hourly_groups.agg(
            F.count("*").alias("swipe_count"),
            F.count_if(~is_denied & (F.col("direction") == ENTRY)).alias("entries"),
            F.count_if(~is_denied & (F.col("direction") == EXIT)).alias("exits"),
            F.count_if(is_denied).alias("denied"),
        )


@dataclass(frozen=True)
class CampusSessions(StreamJob):
    """Sessionizes swipes per pass: consecutive swipes at most ``max_gap`` apart form one session.

    Sessions are kept in Spark's state store. Each batch writes only the sessions it changes, and
    deletes those that a late swipe has merged into another.
    """

    max_gap: timedelta = timedelta(hours=4)

    @property
    def sessions(self) -> VersionedTable:
        return self.table("sessions", ["guid", "first_at"])

    def transform(self, stream: DataFrame) -> DataFrame:
        event_seconds = to_interval_since_1900(F.col("swiped_at")).cast("long")
        max_gap_seconds = self.max_gap // _SECOND
        type_bit = F.call_function(
            "shiftleft", F.lit(1), building_type_code(F.col("building"))
        )
        spans = preaggregate_spans(
            stream.dropna(subset=["guid"]),
            F.col("guid"),
            event_seconds,
            type_bit,
            max_gap_seconds,
        )
        return stream_spell_changes(spans, max_gap_seconds).select(
            F.col("key").alias("guid"),
            *(
                from_interval_since_1900(F.col(bound) * F.lit(_SECOND)).alias(
                    f"{bound}_at"
                )
                for bound in ("first", "last")
            ),
            F.col("events").alias("swipe_count"),
            F.bit_count("flags").alias("building_types"),
            "is_current",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        apply_changes(self.sessions, *_split_current_and_previous(batch), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


@dataclass(frozen=True)
class AbsenceAlerts(StreamJob):
    """Emits an alert for every absence longer than ``max_days``, which stays open until the student is seen again.

    Spark's state store holds each student's active days merged into sessions, and alerts are the gaps
    after those sessions. *Today* is the latest date in the log, taken from the end of the global sessions
    built from all swipes, which are stored under a null student id.
    """

    identity_map: DataFrame
    max_days: int = 14

    @property
    def last_seen(self) -> VersionedTable:
        return self.table("last_seen", ["student_id"])

    @property
    def alerts(self) -> VersionedTable:
        return self.table("alerts", ["student_id", "last_seen"])

    def transform(self, stream: DataFrame) -> DataFrame:
        pass_spans, global_spans = (
            preaggregate_spans(
                stream, key, F.unix_date("swipe_date"), F.lit(0), self.max_days
            )
            for key in (F.col("guid"), F.lit(None))
        )
        pass_holders = (
            self.identity_map.select(F.col("guid").alias("key"), "student_id")
            .dropna()
            .distinct()
        )
        student_spans = pass_spans.join(pass_holders, "key").withColumn(
            "key", F.col("student_id").cast("string")
        )
        return stream_spell_changes(
            global_spans.unionByName(student_spans.drop("student_id")), self.max_days
        ).select(
            F.col("key").cast("long").alias("student_id"),
            F.date_from_unix_date(F.col("last").cast("int")).alias("last_seen"),
            F.date_from_unix_date(F.col("next_first").cast("int")).alias("returned_on"),
            "is_current",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        gaps, previous_gaps = _split_current_and_previous(batch)
        previous_today = self.alerts.note() if self.alerts.exists() else None
        today = gaps.agg(
            F.greatest(F.max("last_seen"), F.lit(previous_today).cast("date")).cast(
                "string"
            )
        ).first()[0]
        gaps = gaps.dropna(subset=["student_id"])
        open_gaps = gaps.filter("returned_on IS NULL")
        self.last_seen.upsert(open_gaps.drop("returned_on"), batch_id)

        # When the date advances, every open absence grows; otherwise only the students in this batch change.
        gaps = union_by_name(
            [
                gaps.filter("returned_on IS NOT NULL"),
                open_gaps if today == previous_today else self.last_seen.read(),
            ]
        )
        gap_end = F.coalesce("returned_on", F.lit(today).cast("date"))
        gaps = gaps.withColumn("gap_days", F.datediff(gap_end, "last_seen"))
        apply_changes(
            self.alerts,
            gaps.filter(F.col("gap_days") > self.max_days),
            previous_gaps,
            batch_id,
            note=today,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _split_current_and_previous(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``stream_spell_changes`` batch into current and previous rows.

    The batch is materialized once, which commits its state even on a replay.
    """
    changes = materialize(changes)
    return changes.filter("is_current").drop("is_current"), changes.filter(
        "NOT is_current"
    ).drop("is_current")
