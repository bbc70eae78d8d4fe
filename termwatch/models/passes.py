"""Distributed gradient boosting for a group of models that share passes over the data.

Rows are binned once and materialized in blocks of bounded size. Each pass is then one Spark job for the whole group.
Tasks compute partial histograms over their blocks, a shuffle keyed by model and tree level merges them, and only the
chosen splits and leaves are collected to the driver. The number of jobs therefore depends on the rounds and the
depth, not on the number of models, and a large training set is spread over as many tasks as it has blocks.

A task whose histograms cover a whole training set computes the result locally, and a group of such sets skips the
shuffle. Every input to a pass is in shared storage or in the job itself, so losing an executor only reruns its
active tasks.
"""

from __future__ import annotations

import logging
import math
import sys
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termwatch.models.binning import BinGrid
from termwatch.models.settings import ModelSettings
from termwatch.models.snapshots import Snapshots, fit_digest
from termwatch.models.train_sets import TrainSet
from termwatch.models.trees import TreeEnsemble
from termwatch.models.vectors import MODEL_COLUMN
from termwatch.models.waves import BoostingPass
from termwatch.operators.joins import join_lookup
from termwatch.session import materialize, create_local_dataframe

log = logging.getLogger(__name__)

# Pickle these small modules by value so that executors don't need the package installed.
for _name in (
    __name__,
    ModelSettings.__module__,
    BoostingPass.__module__,
    TreeEnsemble.__module__,
):
    cloudpickle.register_pickle_by_value(sys.modules[_name])

BLOCK_ROWS_SETTING = "spark.termwatch.blockRows"
DEFAULT_BLOCK_ROWS = 8_192

_BLOCKS_PER_FILE = 64
# Keep row groups small: Spark reads a whole row group at once, and each row here holds an entire block.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "8"}
# Maximum number of upstream tasks whose partial sums are merged by a single task.
_FAN_IN = 32
# Rewrite the margins once they are this many trees behind, to bound the trees each pass has to serialize and apply.
_TREES_BETWEEN_SAVES = 250
_LOG_INTERVAL_PASSES = 10

_BLOCK_SCHEMA = pa.schema(
    {
        "number": pa.int32(),
        "bins": pa.binary(),
        "labels": pa.binary(),
        "margins": pa.binary(),
    }
)
_SUMS_SCHEMA = pa.schema(
    {
        "number": pa.int32(),
        "level": pa.int32(),
        "task": pa.int32(),
        "rows": pa.int64(),
        "values": pa.binary(),
    }
)


class _Block(NamedTuple):
    """A block of rows for the model at index ``number`` in its group; ``bins`` has shape (features, rows)."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray

    def packed(self) -> pa.RecordBatch:
        return pa.record_batch(
            [[self.number], *([values.tobytes()] for values in self[1:])],
            schema=_BLOCK_SCHEMA,
        )


class _TrainingState:
    """A group's partially trained trees. The blocks' margins already include the first ``saved`` trees."""

    def __init__(
        self,
        group: Sequence[TrainSet],
        grids: Sequence[BinGrid],
        settings: ModelSettings,
    ) -> None:
        self.saved = 0
        self._grids = grids
        self._settings = settings
        self._class_sizes = np.array(
            [(train_set.stayers, train_set.dropouts) for train_set in group]
        )
        shape = len(group), settings.rounds
        self._slots, self._borders = (
            np.zeros((*shape, settings.depth), dtype) for dtype in (np.int32, np.uint8)
        )
        self._leaves, self._covers = np.zeros(
            (2, *shape, 2**settings.depth), np.float32
        )

    @property
    def arrays(self) -> tuple[np.ndarray, ...]:
        return self._slots, self._borders, self._leaves, self._covers

    def describe(self, number: int) -> BoostingPass:
        """Build the state that tasks need to run pass ``number``."""
        settings = self._settings
        saved = self.saved
        wave_size = self._settings.trees_per_pass
        starts = [(number - level) * wave_size for level in range(settings.depth + 1)]
        waves = {
            level: slice(start - saved, min(start + wave_size, settings.rounds) - saved)
            for level, start in enumerate(starts)
            if 0 <= start < settings.rounds
        }
        started = slice(saved, starts[0] + wave_size)
        finished = slice(saved, max(starts[-1], 0))
        trees = (
            self._slots[:, started],
            self._borders[:, started],
            self._leaves[:, finished],
        )
        return BoostingPass(
            settings,
            number,
            waves,
            self._class_sizes,
            [len(grid.slots) for grid in self._grids],
            *trees,
        )

    def record(
        self, step: BoostingPass, model: int, level: int, decision: np.ndarray
    ) -> None:
        """Store the next level's splits, or the leaves, for one wave of a model's trees."""
        tree_index = model, slice(
            self.saved + step.waves[level].start, self.saved + step.waves[level].stop
        )
        if level == self._settings.depth:
            self._leaves[tree_index], self._covers[tree_index] = decision.reshape(
                2, -1, 2**level
            )
        else:
            self._slots[*tree_index, level], self._borders[*tree_index, level] = (
                decision.reshape(2, -1)
            )

    def models(self) -> list[TreeEnsemble]:
        """Return the ensembles, mapping per-model feature and bin indices back to vector slots and thresholds."""
        per_model = zip(self._grids, *self.arrays)
        return [
            TreeEnsemble(grid.slots[slots], grid.borders[slots, bins], *rest)
            for grid, slots, bins, *rest in per_model
        ]


def boost(
    vectors: DataFrame,
    group: Sequence[TrainSet],
    grids: Sequence[BinGrid],
    settings: ModelSettings,
    snapshots: Snapshots,
) -> list[TreeEnsemble]:
    """Fit each model in a group on all its labelled ``vectors``, using balanced class weights."""
    spark = vectors.sparkSession
    block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    block_counts = [
        math.ceil(train_set.labelled_rows / block_rows) for train_set in group
    ]
    num_files = min(
        sum(block_counts),
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(sum(block_counts) / _BLOCKS_PER_FILE),
            2,
        ),
    )
    blocks = _save_blocks(vectors, group, grids, block_counts, num_files)
    state = _TrainingState(group, grids, settings)
    num_passes = math.ceil(settings.rounds / settings.trees_per_pass) + settings.depth
    get_digest = cache(partial(fit_digest, vectors, group, settings))
    start_pass = snapshots.restore(get_digest, state.arrays)
    start_time = time.monotonic()

    for pass_index in range(start_pass, num_passes):
        step = state.describe(pass_index)
        for decision in _decisions(blocks, step, min(max(block_counts), num_files)):
            state.record(step, *decision)
        if step.finished_trees >= _TREES_BETWEEN_SAVES:
            blocks = materialize(
                blocks.mapInArrow(partial(_update_margins, step), blocks.schema),
                _SMALL_ROW_GROUP_OPTIONS,
            )
            state.saved += step.finished_trees
        completed = pass_index + 1
        snapshots.offer(
            get_digest, state.arrays, completed, is_last=completed == num_passes
        )
        if completed % _LOG_INTERVAL_PASSES == 0:
            eta_seconds = (
                (time.monotonic() - start_time)
                * (num_passes - completed)
                / (completed - start_pass)
            )
            log.info(
                "%d models from %r on: pass %d of %d, %.0f s left",
                len(group),
                group[0].name,
                completed,
                num_passes,
                eta_seconds,
            )
    return state.models()


def _save_blocks(
    vectors: DataFrame,
    group: Sequence[TrainSet],
    grids: Sequence[BinGrid],
    block_counts: Sequence[int],
    files: int,
) -> DataFrame:
    """Hash-partition each model's rows into blocks and materialize them, binned to one byte per row and feature."""
    spark = vectors.sparkSession
    grid_tuples = list(map(tuple, grids))
    layout = zip(
        (train_set.name for train_set in group),
        range(len(group)),
        accumulate(block_counts, initial=0),
        block_counts,
    )
    layout_df = create_local_dataframe(
        spark,
        layout,
        f"{MODEL_COLUMN} string, number int, first_block long, blocks long",
    )
    block_id = F.col("first_block") + F.pmod(F.xxhash64("target_id"), F.col("blocks"))
    label = F.col("label").cast("byte")
    assigned_df = join_lookup(vectors, layout_df, [MODEL_COLUMN]).select(
        block_id.alias("block"), "number", label, "slots"
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = defaultdict(list)
        for batch in batches:
            block_ids, model_indices, labels = (
                batch[name].to_numpy() for name in ("block", "number", "label")
            )
            values = batch["slots"].flatten().to_numpy().reshape(len(batch), -1)
            for first_row in np.unique(block_ids, return_index=True)[1]:
                model_index, row_indices = int(
                    model_indices[first_row]
                ), np.flatnonzero(block_ids == block_ids[first_row])
                bins = [
                    edges.searchsorted(values[row_indices, slot])
                    for slot, edges in zip(*grid_tuples[model_index])
                ]
                chunks[model_index, block_ids[first_row]].append(
                    (np.array(bins, np.uint8), labels[row_indices])
                )
        for key in sorted(chunks):
            bins, labels = (
                np.concatenate(parts, axis=-1) for parts in zip(*chunks.pop(key))
            )
            yield _Block(key[0], bins, labels, np.zeros(len(labels))).packed()

    # Bin the vectors batch by batch. Grouping by block first would sort the raw vectors, at eight bytes per slot.
    partitioned_df = assigned_df.repartitionByRange(files, "block")
    return materialize(
        partitioned_df.mapInArrow(to_blocks, from_arrow_schema(_BLOCK_SCHEMA)),
        _SMALL_ROW_GROUP_OPTIONS,
    )


def _decisions(
    blocks: DataFrame, step: BoostingPass, senders: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Run one pass and return the chosen splits or leaves for each model and level.

    ``senders`` estimates how many tasks read one model's blocks. It is 1 only if no model has multiple blocks.
    """
    sums_df = blocks.mapInArrow(
        partial(_aggregate_blocks, step), from_arrow_schema(_SUMS_SCHEMA)
    )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        if len(partials) == 1:
            return partials
        key = (partials[name][0].as_py() for name in ("number", "level", "task"))
        total = sum(np.frombuffer(values.as_buffer()) for values in partials["values"])
        return pa.table(
            _build_result_batch(step, *key, sum(partials["rows"].to_pylist()), total)
        )

    while senders > 1:
        senders = math.ceil(senders / _FAN_IN)
        grouped = sums_df.withColumn("task", F.col("task") % senders).groupBy(
            "number", "level", "task"
        )
        sums_df = grouped.applyInArrow(merge_partial_sums, sums_df.schema)
    return (
        (row["number"], row["level"], np.frombuffer(row["values"]))
        for row in sums_df.toArrow().to_pylist()
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for model_index, *buffers in zip(*batch.columns):
            bins, labels, margins = (
                np.frombuffer(buffer.as_py(), np.uint8) for buffer in buffers
            )
            yield _Block(
                model_index.as_py(),
                bins.reshape(-1, len(labels)),
                labels,
                margins.view(float),
            )


def _update_margins(
    step: BoostingPass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches):
        yield block._replace(
            margins=step.margins(block.number, block.bins, block.margins)
        ).packed()


def _aggregate_blocks(
    step: BoostingPass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for model_index, blocks in groupby(_unpack_blocks(batches), attrgetter("number")):
        block_sums = ([len(block.labels), *step.sums(*block)] for block in blocks)
        row_count, *totals = reduce(
            lambda acc, x: list(map(np.add, acc, x)), block_sums
        )
        by_level = zip(step.waves, totals)
        yield pa.concat_batches(
            _build_result_batch(step, model_index, level, task, row_count, sums)
            for level, sums in by_level
        )


def _build_result_batch(
    step: BoostingPass, number: int, level: int, task: int, rows: int, sums: np.ndarray
) -> pa.RecordBatch:
    """Build a one-row batch of partial sums, or of splits or leaves if the sums cover all of the model's rows."""
    values = (
        step.decide(number, level, sums)
        if rows == step.class_sizes[number].sum()
        else sums
    )
    return pa.record_batch(
        [[number], [level], [task], [rows], [values.tobytes()]], schema=_SUMS_SCHEMA
    )
