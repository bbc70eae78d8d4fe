"""Utilities for running Python on executors: code distribution, batch size limits and caching across tasks."""

from __future__ import annotations

import gc
import hashlib
import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from termwatch.llm.corpus import sanitize_text
from termwatch.session import new_shared_path
from termwatch.sources import filesystem

BATCH_BYTES = 2 << 20
MAX_FILE_BYTES = 64 << 20
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_worker_cache: dict[tuple[str, ...], object] = {}
_last_task_by_key: dict[tuple[str, ...], int] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later.

    Also limits the size of the Arrow batches Spark sends to Python, unless the session already sets a limit. By
    default, batches use up to 64 MB per task, both in JVM off-heap memory and in the Python worker.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    archive_path = f"{new_shared_path(spark, package_dir.name)}.zip"
    filesystem.write_bytes(spark, archive_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _prepared_contexts.add(spark.sparkContext)


class PerWorker[Built]:
    """A resource built lazily from files on each Python worker and cached while that worker's tasks use it.

    The files are read on the driver and broadcast. Each must be no larger than ``MAX_FILE_BYTES``.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *files: Path
    ) -> None:
        for file in files:
            if file.stat().st_size > MAX_FILE_BYTES:
                raise ValueError(f"{file} is too large to broadcast")
        contents = [file.read_bytes() for file in files]
        self._build = factory
        self._key = (
            factory.__qualname__,
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )
        self._contents = spark.sparkContext.broadcast(contents)

    def get(self) -> Built:
        """Return this worker's cached resource, building it on a cache miss."""
        _last_task_by_key[self._key] = TaskContext.get().taskAttemptId()
        if self._key not in _worker_cache:
            _release_memory()
            _worker_cache[self._key] = self._build(*self._contents.value)
        return _worker_cache[self._key]


def _release_memory() -> None:
    """Evict cached resources the current task has not used and return unused memory to the OS.

    Workers are reused across operators, so cached resources would otherwise accumulate.
    """
    for key in list(_worker_cache):
        if _last_task_by_key[key] != TaskContext.get().taskAttemptId():
            del _worker_cache[key]
            gc.collect()
    pa.default_memory_pool().release_unused()


def bounded_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose ``sizes``, excluding the last row, sum to less than ``limit``."""
    start_indices = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[1]
    return (
        slice(start, stop)
        for start, stop in pairwise([*start_indices.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``BATCH_BYTES``. A single long text may exceed that size."""
    return bounded_slices(pc.binary_length(texts).to_numpy())


def apply_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF to size-limited batches of the ``text`` column. It never receives nulls."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Use the same allocator for Arrow and NumPy so each can reuse memory freed by the other.
        pa.set_memory_pool(pa.system_memory_pool())
        for texts in batches:
            for row_slice in text_slices(texts):
                yield batch_fn(texts[row_slice])
        _release_memory()

    # Mark the UDF as nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text()
    )
