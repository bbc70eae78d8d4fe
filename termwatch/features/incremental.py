"""A persisted academic feature table, updated incrementally one assessment extract at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.features.attestation import (
    COUNT_FEATURES,
    FEATURES,
    attestation_features,
)
from termwatch.functions.sql import select_columns
from termwatch.operators.point_in_time import filter_with_history
from termwatch.session import create_local_dataframe
from termwatch.sources.stored import VersionedTable


@dataclass(frozen=True)
class AttestationFeatureStore:
    """The feature table under ``path`` and a log of the extracts merged into it.

    A merge commits the features together with the extract name, then adds that name to the log.
    If it is interrupted between the two steps, the next merge repairs the log first.
    """

    spark: SparkSession
    path: str

    @property
    def features(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/features", key=["target_id"])

    @property
    def extracts(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/merged_extracts", key=["src_file"]
        )

    def rebuild(self, targets: DataFrame, assessments: DataFrame) -> None:
        """Compute and save the features from scratch."""
        self.features.replace(attestation_features(targets, assessments))
        self.extracts.replace(assessments.select("src_file").distinct())

    def merge(self, targets: DataFrame, assessments: DataFrame, extract: str) -> None:
        """Merge the ``assessments`` whose ``src_file`` is ``extract``, unless it has already been merged.

        Only students in the extract are recomputed, using this extract and previously merged ones.
        Only new or changed rows are upserted.
        """
        if (last_extract := self.features.note()) is not None and not self._is_listed(
            last_extract
        ):
            self._add_to_list(last_extract)
        if self._is_listed(extract):
            return
        incoming = assessments.filter(F.col("src_file") == extract)
        history = filter_with_history(assessments, incoming).join(
            self.extracts.read(), "src_file", "left_semi"
        )
        recomputed = attestation_features(targets, history.unionByName(incoming))
        existing = self.features.read().select("target_id", *COUNT_FEATURES)
        changed = recomputed.join(existing, existing.columns, "left_anti")
        self.features.upsert(select_columns(changed, recomputed.columns), note=extract)
        self._add_to_list(extract)

    def _is_listed(self, extract: str) -> bool:
        return not self.extracts.read().filter(F.col("src_file") == extract).isEmpty()

    def _add_to_list(self, extract: str) -> None:
        self.extracts.upsert(
            create_local_dataframe(self.spark, [(extract,)], "src_file string")
        )


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the features ``after`` a merge, with each row marked as inserted, updated or unchanged."""
    counts = F.array(*COUNT_FEATURES)
    previous = before.select(
        "target_id", F.col("gpa").alias("previous_gpa"), counts.alias("previous_counts")
    )
    change_type = (
        F.when(F.col("previous_counts").isNull(), "inserted")
        .when(F.col("previous_counts") != counts, "updated")
        .otherwise("unchanged")
    )
    joined = after.join(previous, "target_id", "left")
    return joined.select(
        "target_id", "cohort", change_type.alias("change"), "previous_gpa", *FEATURES
    )
