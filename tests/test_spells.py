"""Tests comparing the stateful spell (sessionization) operator with a sort-based batch reference."""

import random
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termwatch.operators import spells
from termwatch.operators.spells import preaggregate_spans, stream_spell_changes
from tests.support import rows_of, session_settings

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPAN_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        **dict.fromkeys(("first", "last", "events", "flags"), pa.int64()),
    }
)


def collect_changes_by_batch(spark, folder, input_batches, operator):
    """Collect the changes for each batch of spans, restarting the query so state is restored from the checkpoint."""
    (folder / "inbox").mkdir()
    output_batches = []
    for batch_id, rows in enumerate(input_batches):
        pq.write_table(
            pa.table(list(zip(*rows)), schema=SPAN_SCHEMA),
            folder / "inbox" / f"{batch_id}.parquet",
        )
        reader = spark.readStream.schema(
            "key string, first long, last long, events long, flags long"
        )
        writer = operator(reader.parquet(str(folder / "inbox"))).writeStream.trigger(
            availableNow=True
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: output_batches.append(
                [tuple(row) for row in batch_df.collect()]
            )
        )
        writer.start(checkpointLocation=str(folder / "state")).awaitTermination()
    return output_batches


def reference_spells(events, max_gap):
    all_spells = set()
    for key, key_events in groupby(
        sorted(events, key=lambda event: (str(event[0]), event[1])),
        lambda event: event[0],
    ):
        runs = []
        for _, time, _, _, flags in key_events:
            if not runs or time - runs[-1][1] > max_gap:
                runs.append((time, time, 0, 0))
            runs[-1] = runs[-1][0], time, runs[-1][2] + 1, runs[-1][3] | flags
        all_spells |= {
            (key, *run, next_run[0]) for run, next_run in zip(runs, [*runs[1:], [None]])
        }
    return all_spells


def test_spells_merge_across_contained_spans_and_exact_gaps(spark, tmp_path):
    spans = [
        ("a", 0, 20, 1, 0),
        ("a", 2, 3, 1, 0),
        ("a", 24, 24, 1, 0),
        ("a", 29, 30, 1, 0),
        ("b", 21, 22, 1, 0),
    ]
    first_batch, second_batch = collect_changes_by_batch(
        spark,
        tmp_path,
        [spans, [("a", 31, 31, 1, 2)]],
        lambda df: stream_spell_changes(df, 4),
    )
    assert {change[:4] for change in first_batch} == {
        ("a", 0, 24, 3),
        ("a", 29, 30, 1),
        ("b", 21, 22, 1),
    }
    assert sorted(second_batch) == [
        ("a", 29, 30, 1, 0, None, False),
        ("a", 29, 31, 2, 2, None, True),
    ]


@pytest.mark.parametrize(("max_gap", "origin"), [(0, -200), (5, 2**60)])
def test_accumulated_changes_match_reference_after_each_batch(
    spark, tmp_path, monkeypatch, max_gap, origin
):
    def sessionize(stream_df):
        return stream_spell_changes(
            preaggregate_spans(
                stream_df, F.col("key"), F.col("first"), F.col("flags"), max_gap
            ),
            max_gap,
        )

    rng = random.Random(max_gap)
    keys = ["busy"] * 4 + ["", "я", "quiet", None]
    times = [origin + rng.randrange(400) for _ in range(600)]
    events = [
        (rng.choice(keys), time, time, 1, 1 << rng.randrange(3)) for time in times
    ]
    input_batches = [
        [*events[start : start + 200], ("busy", None, None, 1, 8)]
        for start in (0, 200, 400)
    ]
    monkeypatch.setattr(spells, "_HELD_ROWS", 50)
    with session_settings(
        spark, {BATCH_ROWS_SETTING: 16, "spark.sql.shuffle.partitions": 2}
    ):
        output_batches, current_spells = (
            collect_changes_by_batch(spark, tmp_path, input_batches, sessionize),
            set(),
        )
    assert len(output_batches) == len(input_batches)
    for batch_number, changes in enumerate(output_batches, 1):
        assert all((change[:-1] in current_spells) != change[-1] for change in changes)
        current_spells ^= {change[:-1] for change in changes}
        assert current_spells == reference_spells(events[: 200 * batch_number], max_gap)


def test_hot_key_is_preaggregated_to_one_row_per_partition_and_time_bucket(spark):
    spans = rows_of(
        preaggregate_spans(
            spark.range(0, 1_000_000, 1, 2),
            F.lit("busy"),
            F.col("id") % 100,
            F.lit(0),
            9,
        )
    )
    assert (len(spans), sum(span["events"] for span in spans)) == (2 * 10, 1_000_000)
