"""Periodic checkpointing of partially trained trees, so that a long fit can resume after an application restart.

Snapshots are keyed by a digest of the group's encoded rows and the settings, and are only restored from interrupted
runs. Each pass seeds its random sampling from its pass number, so a resumed fit produces the same trees as an
uninterrupted one. A run that finishes within one snapshot interval writes no snapshots.
"""

from __future__ import annotations

import hashlib
import io
import time
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.models.settings import ModelSettings
from termwatch.models.train_sets import TrainSet
from termwatch.models.vectors import MODEL_COLUMN
from termwatch.sources import filesystem

SNAPSHOT_SECONDS_SETTING = "spark.termwatch.snapshotSeconds"
DEFAULT_SNAPSHOT_SECONDS = 300

_COMMIT_MARKER = "_COMPLETE"


def fit_digest(
    vectors: DataFrame, group: Sequence[TrainSet], settings: ModelSettings
) -> str:
    """Hash everything that determines a group's trees. The digest is independent of row order and partitioning."""
    fingerprint = vectors.agg(
        F.count("*"),
        F.sum(F.xxhash64(MODEL_COLUMN, "label", "slots").cast("decimal(38, 0)")),
    ).first()
    return hashlib.sha256(
        repr((*fingerprint, [train_set.name for train_set in group], settings)).encode()
    ).hexdigest()


class Snapshots:
    """Writes snapshots under the current run's ``folder`` and restores those left by ``interrupted_runs``.

    Computing a digest requires a scan, so it is passed as the callable ``get_digest``. The first axis of each of
    the ``arrays`` indexes the models in the group.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interrupted_runs: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._stopped_runs = interrupted_runs
        self._interval = float(
            spark.conf.get(SNAPSHOT_SECONDS_SETTING, str(DEFAULT_SNAPSHOT_SECONDS))
        )
        self._started = self._last_saved = time.monotonic()
        self._made: dict[str, str] = {}

    def restore(
        self, get_digest: Callable[[], str], arrays: Sequence[np.ndarray]
    ) -> int:
        """Load the snapshot with the most passes into ``arrays`` and return its pass count, or 0 if there is none."""
        snapshot_dirs = (
            f"{run_path}/snapshots/{get_digest()}" for run_path in self._stopped_runs
        )
        candidates = (
            (int(num_passes), f"{snapshot_dir}/{num_passes}")
            for snapshot_dir in snapshot_dirs
            for num_passes in filesystem.list_folders_containing(
                self._spark, snapshot_dir, _COMMIT_MARKER
            )
        )
        num_passes, path = max(candidates, default=(0, None))
        if path is None:
            return 0
        for model_index in range(len(arrays[0])):
            with np.load(
                io.BytesIO(
                    filesystem.read_bytes(self._spark, f"{path}/{model_index}.npz")
                )
            ) as archive:
                for array, values in zip(arrays, archive.values(), strict=True):
                    array[model_index] = values
        return num_passes

    def offer(
        self,
        get_digest: Callable[[], str],
        arrays: Sequence[np.ndarray],
        num_passes: int,
        is_last: bool,
    ) -> None:
        """Save ``arrays`` if the interval has elapsed since the last save or, on a group's last pass, since run start."""
        if (
            time.monotonic() - (self._started if is_last else self._last_saved)
            < self._interval
        ):
            return
        path = f"{self._folder}/snapshots/{get_digest()}/{num_passes}"
        for model_index, model_arrays in enumerate(zip(*arrays)):
            buffer = io.BytesIO()
            np.savez_compressed(buffer, *model_arrays)
            filesystem.write_bytes(
                self._spark, f"{path}/{model_index}.npz", buffer.getvalue()
            )
        filesystem.write_bytes(self._spark, f"{path}/{_COMMIT_MARKER}", b"")
        self._discard(get_digest())
        self._made[get_digest()], self._last_saved = path, time.monotonic()

    def clear(self) -> None:
        """Delete the snapshots written by this run. Call this after its models are saved."""
        for digest in list(self._made):
            self._discard(digest)

    def _discard(self, digest: str) -> None:
        if digest in self._made:
            fs, path = filesystem.locate(self._spark, self._made.pop(digest))
            fs.delete(path, True)
