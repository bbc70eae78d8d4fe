"""Versioned Parquet tables with atomic commits.

Every write goes to a new ``table_version=...`` directory and becomes visible only once its commit
marker exists. Readers merge the latest full snapshot with subsequent deltas. Nothing is overwritten or
deleted, so failed writes cannot corrupt the table and readers get snapshot isolation; ``superseded``
lists the directories that a retention policy may delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwatch.functions.sql import select_columns
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.ordered import top_n_per_group
from termwatch.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_COLUMN = "table_version"
_TOMBSTONE_COLUMN = "row_removed"
_BUCKET_COLUMN = "key_bucket"

BUCKETS_SETTING = "spark.termwatch.stateBuckets"
DEFAULT_BUCKETS = 16

# Upserts are compacted into a full snapshot after this many writes to bound read amplification.
_CHANGES_PER_REWRITE = 16


class _Version(NamedTuple):
    number: int
    whole: bool
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored under ``path``. Only ``upsert`` requires a ``key``.

    Writes keep the input partitioning, so repartition by ``partition_by`` first to avoid small files.
    If ``bucket_by`` names a key column, rows are also hash-bucketed on it, which lets ``read_for`` prune
    buckets. The bucket count comes from the session config on the first write and is fixed afterwards.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None

    def last_version(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        return next((version.number for version in self._newest_first()), None)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.last_version() is not None

    def is_begun(self) -> bool:
        """Return whether any write has started, committed or not."""
        return any(
            filesystem.list_names_descending(
                self.spark, self.path, f"{_VERSION_COLUMN}="
            )
        )

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later one is already committed, e.g. when a batch is replayed."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def location(self) -> str:
        """Return the directory of the latest committed version."""
        return f"{self.path}/{self._current()[-1].folder}"

    def note(self) -> Any:
        """Return the user metadata stored with the latest commit."""
        return self._marker(self._current()[-1])["note"]

    def superseded(self) -> list[str]:
        """Return the directories of versions older than the latest full snapshot, which readers no longer need."""
        snapshot_dir = self._current()[0].folder
        return sorted(
            f"{self.path}/{version.folder}"
            for version in self._newest_first()
            if version.folder < snapshot_dir
        )

    def read(self, **options: str) -> DataFrame:
        """Read the current table state; later writes do not affect the returned DataFrame."""
        return self._read(F.lit(True), **options)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Read records whose ``bucket_by`` value occurs in ``rows`` (null-safe), scanning only matching buckets."""
        keys_df = rows.select(self.bucket_by).distinct()
        buckets = [
            bucket
            for (bucket,) in rows.select(self._bucket(self._bucket_count()))
            .distinct()
            .collect()
        ]
        return join_lookup(
            self._read(F.col(_BUCKET_COLUMN).isin(buckets)),
            keys_df,
            keys_df.columns,
            "left_semi",
        )

    def _read(self, partition_filter: Column, **options: str) -> DataFrame:
        active_versions = self._current()
        schema = StructType.fromJson(self._marker(active_versions[-1])["schema"])
        columns = [
            name
            for name in schema.names
            if name not in (_TOMBSTONE_COLUMN, _BUCKET_COLUMN)
        ]
        read_schema = StructType(
            [field for field in schema if field.name != _TOMBSTONE_COLUMN]
        )
        read_schema.add(_TOMBSTONE_COLUMN, "boolean").add(_VERSION_COLUMN, "string")
        reader = self.spark.read.schema(read_schema).options(
            basePath=self.path, **options
        )
        snapshot_path, *delta_paths = (
            filesystem.escape_glob(f"{self.path}/{version.folder}")
            for version in active_versions
        )
        if not self.key or not delta_paths:
            return select_columns(
                reader.parquet(snapshot_path, *delta_paths).filter(partition_filter),
                columns,
            )
        delta_df = reader.parquet(*delta_paths).filter(partition_filter)
        unchanged_df = join_lookup(
            reader.parquet(snapshot_path).filter(partition_filter),
            delta_df.select(*self.key),
            self.key,
            "left_anti",
        )
        latest_df = top_n_per_group(
            delta_df, self.key, [F.desc(_VERSION_COLUMN)], 1, "_age"
        )
        return select_columns(unchanged_df, columns).union(
            select_columns(latest_df.filter(F.col(_TOMBSTONE_COLUMN).isNull()), columns)
        )

    def replace(self, rows: DataFrame, note: Any = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the data read back from storage."""
        self._write(rows, self._next_version(), whole=True, note=note)
        return self.read()

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` idempotently, skipping the write if ``version`` or a later one is already committed."""
        if not self.has(version):
            self._write(rows, version, whole=not self.exists())

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
        note: Any = None,
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``removed``, writing only a delta unless compaction is due."""
        version = self._next_version() if version is None else version
        if self.has(version):
            return
        if not self.exists():
            self._write(rows, version, whole=True, note=note)
            return
        delta_df = (
            rows
            if removed is None
            else union_by_name(
                [rows, removed.select(*self.key, F.lit(True).alias(_TOMBSTONE_COLUMN))]
            )
        )
        if len(self._current()) < _CHANGES_PER_REWRITE:
            self._write(delta_df, version, whole=False, note=note)
        else:
            unchanged_df = join_lookup(
                self.read(), delta_df.select(*self.key), self.key, "left_anti"
            )
            self._write(unchanged_df.unionByName(rows), version, whole=True, note=note)

    def compact(self) -> None:
        """Compact all deltas into a full snapshot with few files, preserving the data, note and ``last_version``."""
        *earlier_versions, latest_version = self._current()
        if earlier_versions:
            self._write(
                self.read().hint("rebalance", *self.partition_by),
                latest_version.number,
                whole=True,
                note=self.note(),
            )

    def _write(
        self, rows: DataFrame, number: int, whole: bool, note: Any = None
    ) -> None:
        version_path = f"{self.path}/{_VERSION_COLUMN}={number:010d}-{'whole' if whole else 'change'}-{uuid.uuid4().hex[:12]}"
        partition_columns = list(self.partition_by)
        buckets = None
        if self.bucket_by:
            partition_columns = [*partition_columns, _BUCKET_COLUMN]
            buckets = self._bucket_count()
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket(buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
        rows.write.partitionBy(*partition_columns).parquet(version_path)
        commit_metadata = {
            "schema": rows.schema.jsonValue(),
            "note": note,
            "buckets": buckets,
        }
        filesystem.write_json(
            self.spark, f"{version_path}/{_COMMIT_MARKER}", commit_metadata
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(buckets)).cast("int")

    def _bucket_count(self) -> int:
        if self.exists():
            return self._marker(self._current()[-1])["buckets"]
        return int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    def _next_version(self) -> int:
        latest_version = self.last_version()
        return 0 if latest_version is None else latest_version + 1

    def _newest_first(self) -> Iterator[_Version]:
        """Yield committed versions, newest first. Markers are checked lazily to avoid per-batch I/O on old versions."""
        for version_dir in filesystem.list_names_descending(
            self.spark, self.path, f"{_VERSION_COLUMN}="
        ):
            if filesystem.exists(
                self.spark, f"{self.path}/{version_dir}/{_COMMIT_MARKER}"
            ):
                number, write_type, _ = version_dir.removeprefix(
                    f"{_VERSION_COLUMN}="
                ).split("-")
                yield _Version(int(number), write_type == "whole", version_dir)

    def _current(self) -> list[_Version]:
        active_versions = []
        for version in self._newest_first():
            active_versions.append(version)
            if version.whole:
                return active_versions[::-1]
        raise FileNotFoundError(f"no table has been saved under {self.path}")

    def _marker(self, version: _Version) -> dict[str, Any]:
        return filesystem.read_json(
            self.spark, f"{self.path}/{version.folder}/{_COMMIT_MARKER}"
        )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table under ``path`` with ``rows`` and return the data read back from storage."""
    return VersionedTable(rows.sparkSession, path).replace(rows)
