"""Stateful sessionization of a stream into *spells*: runs of a key's events at most ``max_gap`` apart.

Spark's session windows close at the watermark and then drop late events. This operator accepts arbitrarily late
events, so a spell can always be extended or merged with an adjacent one. Spells are kept per key in Spark's state
store, and a micro-batch updates only the keys it contains. Times are integers in any unit.

A *span* is a partial aggregate of one spell: its ``key``, ``first`` and ``last`` time, number of ``events``, and the
bitwise OR of their ``flags``. Spells are more than ``max_gap`` apart, so the time range bounds the state size per key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPAN_COLUMNS = ["first", "last", "events", "flags"]
_CHANGES_SCHEMA = "key string, first long, last long, events long, flags long, next_first long, is_current boolean"
_SLOT_AGGREGATES = [("first", "min"), ("last", "max"), ("events", "sum")]
# A task aggregates its buffer at this many rows, and flushes it if more than half this many remain.
_HELD_ROWS = 400_000


def preaggregate_spans(
    events: DataFrame, key: Column, time: Column, flags: Column, max_gap: int
) -> DataFrame:
    """Pre-aggregate each partition's events into spans per fixed time slot, reducing the shuffle for hot keys.

    Events with a null time are dropped; null keys are kept. A stream cannot aggregate before a stateful
    operator, so this serves as the map-side partial aggregation.
    """
    slot = time - F.pmod(time, F.lit(max_gap + 1))
    numeric_cols = {
        "slot": slot,
        "flags": flags,
        "first": time,
        "last": time,
        "events": F.lit(1),
    }
    spans = events.where(time.isNotNull()).select(
        key.cast("string").alias("key"),
        *(value.cast("long").alias(name) for name, value in numeric_cols.items()),
    )
    return spans.mapInArrow(_aggregate_slot_batches, spans.schema.toNullable()).drop(
        "slot"
    )


def stream_spell_changes(spans: DataFrame, max_gap: int) -> DataFrame:
    """Emit a changelog of spells for each micro-batch of spans.

    A changed spell emits both its old version, with ``is_current`` false, and its new version. ``next_first`` is the
    start of the key's next spell, or null; a change to ``next_first`` also counts as a change to the spell.
    """
    schema = StructType.fromDDL(_CHANGES_SCHEMA)

    def update_state(
        key: tuple[str | None], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = current = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(_SPAN_COLUMNS))
        for batch in batches:
            current = _merge_spans(
                np.vstack(
                    [current, np.column_stack([batch[name] for name in _SPAN_COLUMNS])]
                ),
                max_gap,
            )
        state.update((current.tobytes(),))
        old = _with_next_starts(previous)
        new = _with_next_starts(current)
        yield pd.DataFrame(
            [(*key, *spell, spell in new) for spell in old ^ new],
            columns=schema.names,
            dtype=object,
        )

    grouped = spans.groupBy("key")
    return grouped.applyInPandasWithState(
        update_state, schema, "spells binary", "append", GroupStateTimeout.NoTimeout
    )


def _aggregate_slot_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(pa.table(batch))
        if sum(map(len, buffer)) >= _HELD_ROWS:
            buffer = [_aggregate_by_slot(buffer)]
            if 2 * len(buffer[0]) > _HELD_ROWS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _aggregate_by_slot(buffer).to_batches()


def _aggregate_by_slot(tables: list[pa.Table]) -> pa.Table:
    slots = (
        pa.concat_tables(tables)
        .group_by(["key", "slot", "flags"], use_threads=False)
        .aggregate(_SLOT_AGGREGATES)
    )
    return slots.rename_columns(
        {f"{name}_{agg}": name for name, agg in _SLOT_AGGREGATES}
    ).cast(tables[0].schema)


def _merge_spans(spans: np.ndarray, max_gap: int) -> np.ndarray:
    """Merge one key's spans into spells, sorted by start time."""
    first, last, events, flags = spans[spans[:, 0].argsort()].T
    start_indices = np.flatnonzero(
        np.append(True, first[1:] - np.maximum.accumulate(last)[:-1] > max_gap)
    )
    aggregations = (
        (np.minimum, first),
        (np.maximum, last),
        (np.add, events),
        (np.bitwise_or, flags),
    )
    return np.column_stack(
        [ufunc.reduceat(values, start_indices) for ufunc, values in aggregations]
    )


def _with_next_starts(spells: np.ndarray) -> set[tuple[int | None, ...]]:
    return {
        (*spell, next_start)
        for spell, next_start in zip(spells.tolist(), [*spells[1:, 0].tolist(), None])
    }
