"""Spark session setup, shared working storage and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from termwatch.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings only affect performance, not results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``settings``, applying SQL defaults for options not set by the caller or the cluster."""
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("termwatch").config(map=options).getOrCreate()
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="termwatch-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that
    lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_local_temp_dir().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, cleaned up by the enclosing ``scratch_scope``, if any."""
    path = new_shared_path(spark, "scratch")
    if (scratch_paths := _scratch_folders.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Results must be saved before the block ends."""
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = filesystem.locate(spark, path)
            fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed once and survives executor loss.

    Unlike ``DataFrame.checkpoint``, this writes Parquet. Downstream steps benefit from column
    pruning, and Spark can plan joins from the actual size without first shuffling both sides.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**(write_options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_parts(parts: Iterable[DataFrame], empty_df: DataFrame) -> DataFrame:
    """Append ``parts`` sequentially to a single table with the schema of ``empty_df``.

    Only one part's query plan exists at a time, regardless of the number of parts.
    """
    path = new_scratch_path(empty_df.sparkSession)
    has_written = False
    for df in parts:
        empty_df.unionByName(df).write.mode("append").parquet(path)
        has_written = True
    return (
        empty_df.sparkSession.read.schema(empty_df.schema).parquet(path)
        if has_written
        else empty_df
    )


def materialize_if_nonempty(df: DataFrame, few: int = 1_000) -> DataFrame | None:
    """Materialize a typically small result, such as a list of oversized groups, or return None if it is empty.

    Results of up to ``few`` rows are inlined in the query plan to avoid a round trip to storage.
    """
    collected = df.limit(few + 1).toArrow()
    if len(collected) > few:
        return materialize(df)
    return (
        df.sparkSession.createDataFrame(collected, df.schema)
        if len(collected)
        else None
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool so that small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)
