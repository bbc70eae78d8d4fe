"""Streaming ingestion of swipes and workbooks."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.features.attestation import RESULT_COLUMNS
from termwatch.features.movement import join_by_pass
from termwatch.functions.sql import select_columns
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.ordered import get_max_group_rows
from termwatch.session import materialize, get_parallelism, run_concurrently
from termwatch.sources.decoding import build_file_report
from termwatch.sources.deliveries import decode_source, to_typed_rows
from termwatch.sources.stored import VersionedTable
from termwatch.streaming.base import RAW_SWIPE_COLUMNS, StreamJob, parse_swipes_with_raw

ACCEPTED = "accepted"

_PASSTHROUGH_COLUMNS = ("building", "direction", "access")
_SWIPE_STRING_COLUMNS = (*RAW_SWIPE_COLUMNS, *_PASSTHROUGH_COLUMNS)


@dataclass(frozen=True)
class SwipeIngest(StreamJob):
    """Appends valid swipes of known students to a date-partitioned table, and quarantines the rest in raw form.

    ``replay`` revalidates corrected swipes. Its results go to a separate table that is merged with both tables
    on read, so a single commit moves a swipe from quarantined to accepted.
    """

    identity_map: DataFrame

    @property
    def _accepted(self) -> VersionedTable:
        return self.table(ACCEPTED, partition_by=["swipe_date"])

    @property
    def _quarantined(self) -> VersionedTable:
        return self.table("quarantine")

    @property
    def _replayed(self) -> VersionedTable:
        return self.table("replayed", ["swipe_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        validated = materialize(self._judged(batch))
        is_valid = F.col("outcome") == ACCEPTED
        # Range partitioning keeps the file count per date low, while still parallelizing a single-date batch.
        num_partitions = max(
            get_parallelism(self.spark),
            math.ceil(validated.count() / get_max_group_rows(self.spark)),
        )
        valid_swipes = validated.filter(is_valid).repartitionByRange(
            num_partitions, "swipe_date", "swipe_id"
        )
        invalid_swipes = validated.filter(~is_valid).select(
            "swipe_id", "logged.*", *_PASSTHROUGH_COLUMNS, "outcome"
        )
        run_concurrently(
            self.spark,
            lambda: self._accepted.append(valid_swipes.drop("logged"), batch_id),
            lambda: self._quarantined.append(invalid_swipes, batch_id),
        )

    def compact(self) -> None:
        """Compact the small files written by micro-batches to keep reads fast. Call this between runs."""
        run_concurrently(self.spark, self._accepted.compact, self._quarantined.compact)

    def replay(self, corrections: DataFrame) -> None:
        """Apply corrections to quarantined swipes and revalidate them. This operation is idempotent.

        ``corrections`` has a ``swipe_id`` and any of the swipe string columns; a null leaves the value unchanged.
        If a swipe has several corrections, the maximum of each column is used. Corrections for swipes that
        are not quarantined are ignored.
        """
        columns = [
            name for name in _SWIPE_STRING_COLUMNS if name in corrections.columns
        ]
        fixes = corrections.groupBy("swipe_id").agg(
            F.struct(*(F.max(name).alias(name) for name in columns)).alias("fix")
        )
        fix_exprs = {name: F.coalesce(F.col("fix")[name], name) for name in columns}
        corrected = (
            self.quarantine()
            .join(fixes, "swipe_id")
            .withColumns(fix_exprs)
            .select("swipe_id", *_SWIPE_STRING_COLUMNS)
        )
        self._replayed.upsert(self._judged(parse_swipes_with_raw(corrected)))

    def accepted(self) -> DataFrame:
        """Return the typed swipes that were accepted on ingestion or after a correction."""
        if not self._replayed.exists():
            return self._accepted.read()
        repaired = (
            self._replayed.read().filter(F.col("outcome") == ACCEPTED).drop("logged")
        )
        return self._accepted.read().unionByName(repaired)

    def quarantine(self) -> DataFrame:
        """Return the swipes still in quarantine, with their raw or last corrected values and their ``outcome``."""
        original = self._quarantined.read()
        if not self._replayed.exists():
            return original
        replayed = self._replayed.read().select(
            "swipe_id", "logged.*", *_PASSTHROUGH_COLUMNS, "outcome"
        )
        return original.join(replayed, "swipe_id", "left_anti").unionByName(
            replayed.filter(F.col("outcome") != ACCEPTED)
        )

    def quarantine_history(self) -> DataFrame:
        """Return every raw swipe ever quarantined, with its first and current outcome and its timestamp if accepted."""
        original = self._quarantined.read().withColumnRenamed(
            "outcome", "first_outcome"
        )
        current = union_by_name(
            [
                self.accepted().select("swipe_id", "outcome", "swiped_at"),
                self.quarantine(),
            ]
        )
        return original.join(
            current.select("swipe_id", "outcome", "swiped_at"), "swipe_id"
        )

    def result(self) -> DataFrame:
        """Count the stored swipes by date and outcome."""
        stored = union_by_name(
            [self.accepted(), parse_swipes_with_raw(self.quarantine())]
        )
        return stored.groupBy("swipe_date", "outcome").agg(
            F.count("*").alias("swipe_count"),
            F.min("swipe_id").alias("first_id"),
            F.max("swipe_id").alias("last_id"),
        )

    def _judged(self, swipes: DataFrame) -> DataFrame:
        known_passes = self.identity_map.dropna(subset=["guid", "student_id"]).select(
            "guid", F.lit(True).alias("mapped")
        )
        outcome = (
            F.when(F.col("guid").isNull(), "no_guid")
            .when(F.col("swipe_date").isNull(), "bad_date")
            .when(F.col("swiped_at").isNull(), "bad_time")
            .when(F.col("mapped").isNull(), "unmapped")
            .otherwise(ACCEPTED)
        )
        validated = join_by_pass(swipes, known_passes.distinct(), "left").withColumn(
            "outcome", outcome
        )
        return select_columns(validated, [*swipes.drop("outcome").columns, "outcome"])


class WorkbookIngest(StreamJob):
    """Merges incoming assessment workbooks into one table of deduplicated results; quarantines corrupt files."""

    @property
    def results(self) -> VersionedTable:
        return self.table("results", RESULT_COLUMNS, bucket_by="student_id")

    @property
    def quarantine(self) -> VersionedTable:
        return self.table("quarantine")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_source(batch, "assessments")
        corrupt_files = (
            build_file_report(decoded)
            .filter(F.col("status") == "broken")
            .select("file_id", "problem")
        )
        updates = (
            to_typed_rows(decoded, "assessments")
            .groupBy(*RESULT_COLUMNS)
            .agg(
                F.min("file_id").alias("first_file_id"),
                F.count_distinct("file_id").alias("files"),
                F.count("*").alias("copies"),
            )
        )
        if self.results.exists():
            # Each file arrives in exactly one batch, so distinct file counts are additive across batches.
            existing = join_lookup(
                self.results.read_for(updates),
                updates.select(*RESULT_COLUMNS),
                RESULT_COLUMNS,
                "left_semi",
            )
            updates = (
                existing.unionByName(updates)
                .groupBy(*RESULT_COLUMNS)
                .agg(
                    F.min("first_file_id").alias("first_file_id"),
                    F.sum("files").alias("files"),
                    F.sum("copies").alias("copies"),
                )
            )
        run_concurrently(
            self.spark,
            lambda: self.results.upsert(updates, batch_id),
            lambda: self.quarantine.append(
                batch.join(corrupt_files, "file_id"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.results.read()
