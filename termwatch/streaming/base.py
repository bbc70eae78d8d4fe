"""Shared components of the streaming jobs: the file source, checkpointing and idempotent writes.

No job uses a watermark, because late rows must never be dropped. Every stored table uses the
batch id as its version and skips versions it has already committed. A batch replayed after a
restart is therefore applied exactly once per table, even if the job stopped between two table writes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termwatch.operators.joins import join_lookup
from termwatch.session import scratch_scope
from termwatch.sources import filesystem
from termwatch.sources.schemas import get_schema_ddl
from termwatch.sources.stored import VersionedTable
from termwatch.sources.tables import to_records

FILES_PER_BATCH = 1_000
RAW_SWIPE_COLUMNS = ("guid", "swipe_date", "swipe_time")


def stream_records(
    spark: SparkSession,
    path: str,
    source: str,
    files_per_batch: int = FILES_PER_BATCH,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream typed records from Parquet files arriving in a directory, or from a single file.

    The files are read with the source's declared schema, unless a wider ``schema`` is given. Swipes
    also retain the raw strings of their parsed columns in the ``logged`` struct.
    """
    pattern = filesystem.escape_glob(path)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap the file name in a single-alternative glob.
        folder, separator, name = pattern.rpartition("/")
        pattern = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema or get_schema_ddl(source)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    raw_df = reader.parquet(pattern)
    return (
        parse_swipes_with_raw(raw_df)
        if source == "swipes"
        else to_records(raw_df, source)
    )


def parse_swipes_with_raw(raw_df: DataFrame) -> DataFrame:
    """Parse swipes, retaining the raw pass GUID, date and time in the ``logged`` struct."""
    return to_records(
        raw_df.withColumn("logged", F.struct(*RAW_SWIPE_COLUMNS)), "swipes"
    )


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint under ``path``."""

    spark: SparkSession
    path: str

    output_mode: ClassVar[str] = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the ``foreachBatch`` sink."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""

        def store_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch, batch_id)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(store_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> VersionedTable:
        """Return the versioned table ``name`` under the job's path."""
        return VersionedTable(
            self.spark, f"{self.path}/{name}", key, partition_by, bucket_by
        )


class AggregateJob(StreamJob):
    """A streaming aggregation in Spark's state store, whose changed rows are upserted by ``key``."""

    output_mode = "update"
    key: ClassVar[Sequence[str]]

    def store(self, batch: DataFrame, batch_id: int) -> None:
        current_table = self.table("current", self.key)
        if current_table.has(batch_id):
            # The rows are already stored, but the state store only commits if the batch is executed.
            batch.write.format("noop").mode("append").save()
        else:
            current_table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table("current", self.key).read()


def apply_changes(
    table: VersionedTable,
    current_df: DataFrame,
    previous_df: DataFrame,
    batch_id: int,
    note: object = None,
) -> None:
    """Upsert ``current_df`` and delete the rows of ``previous_df`` whose key is not in ``current_df``."""
    deleted_df = join_lookup(
        previous_df, current_df.select(*table.key), table.key, "left_anti"
    )
    table.upsert(current_df, batch_id, removed=deleted_df, note=note)
