"""Data skew tests on a synthetic swipe log in which one badge GUID (the hot key) has most of the swipes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from termwatch.features import movement
from termwatch.operators.ordered import GROUP_ROWS_SETTING
from termwatch.plans import features, modelling, reports, sql, streams
from termwatch.session import materialize
from termwatch.sources.tables import read_sources_as_list
from termwatch.streaming import ingest
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    session_settings,
    write_tables,
)

HOT_KEY_SWIPES = 600
# Simulate a large log: the identity map is too large to broadcast, and the hot key has too many rows for one task.
LARGE_SCALE_CONF = {
    GROUP_ROWS_SETTING: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    guids = (
        ["Hot"] * HOT_KEY_SWIPES
        + [None] * 150
        + ["unmapped"] * 120
        + [f"p{n % 10}" for n in range(50)]
    )
    swipes = [
        {
            "swipe_id": n,
            "guid": guid,
            "swipe_date": f"2023-03-{n % 20 + 1:02d}",
            "swipe_time": f"{n % 7 + 8:02d}:{n % 3:02d}:00",
            "building": "Общежитие" if n % 11 < 4 else "Главный корпус",
        }
        for n, guid in enumerate(guids)
    ]
    identity_pairs = [
        ("hot", 1),
        ("HOT", 1),
        ("hot", 2),
        ("hot", None),
        (None, 3),
        *((f"p{n}", n) for n in range(10)),
    ]
    term = {
        "cohort": "spring",
        "global_start_date": datetime(2023, 3, 2),
        "end_date": datetime(2023, 3, 18),
    }
    tables = {
        "swipes": swipes,
        "identity_map": [
            {"guid": guid, "student_id": student_id}
            for guid, student_id in identity_pairs
        ],
        "targets": [{"target_id": n, "student_id": n, **term} for n in range(10)],
    }
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


def max_swipes_per_task(swipes_df):
    partition_counts_df = swipes_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("swipe_id").alias("swipes")
    )
    return max(row.swipes for row in partition_counts_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_and_matches_plain_join(spark, log_dir, how):
    swipes_df, identity_df = read_sources_as_list(
        spark, log_dir, "swipes", "identity_map"
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        plain_df = swipes_df.join(identity_df, "guid", how)
        result_df = movement.join_by_pass(swipes_df, identity_df, how)
        assert_same_rows(result_df, plain_df)
        assert (
            max_swipes_per_task(result_df) < HOT_KEY_SWIPES / 2
            and max_swipes_per_task(plain_df) >= HOT_KEY_SWIPES
        )


def test_hot_key_slicing_avoids_sort_merge_join_and_preserves_dwell_counts(
    spark, log_dir, capsys
):
    targets_df, *source_dfs = read_sources_as_list(
        spark, log_dir, "targets", "swipes", "identity_map"
    )
    expected = rows_of(movement.dwell_counts(targets_df, *source_dfs))
    with session_settings(spark, LARGE_SCALE_CONF):
        movement.aggregate_swipes(*source_dfs).explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert_same_rows(movement.dwell_counts(targets_df, *source_dfs), expected)


@pytest.mark.parametrize(
    "job", [features.movement_features, features.swipe_dwell_timeline]
)
def test_jobs_match_sql_when_hot_key_is_sliced(spark, log_dir, job):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            job(spark, log_dir), run_sql(log_dir, sql.build_query(job.__name__))
        )


def test_resolved_swipes_distributes_hot_key(spark, log_dir):
    with session_settings(spark, LARGE_SCALE_CONF):
        resolved_df = features.resolved_swipes(spark, log_dir)
        assert max_swipes_per_task(resolved_df) < HOT_KEY_SWIPES / 2
        assert_same_rows(
            resolved_df, run_sql(log_dir, sql.build_query("resolved_swipes"))
        )


def test_stream_swipe_ingest_distributes_hot_key(spark, log_dir, monkeypatch):
    max_task_sizes = []

    def materialize_spy(validated_df):
        max_task_sizes.append(
            max_swipes_per_task(
                validated_df.filter(F.col("outcome") == ingest.ACCEPTED)
            )
        )
        return materialize(validated_df)

    monkeypatch.setattr(ingest, "materialize", materialize_spy)
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = streams.stream_swipe_ingest(spark, log_dir)
        assert_same_rows(
            result_df, run_sql(log_dir, sql.build_query("stream_swipe_ingest"))
        )
    assert max(max_task_sizes) < HOT_KEY_SWIPES / 2


def test_stream_movement_features_distributes_hot_key(spark, log_dir, monkeypatch):
    original_join = movement.join_by_pass
    max_task_sizes = []

    def join_spy(*args):
        joined_df = original_join(*args)
        max_task_sizes.append(max_swipes_per_task(joined_df))
        return joined_df

    monkeypatch.setattr(movement, "join_by_pass", join_spy)
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = streams.stream_movement_features(spark, log_dir)
        assert_same_rows(
            result_df, run_sql(log_dir, sql.build_query("stream_movement_features"))
        )
    assert max(max_task_sizes) < HOT_KEY_SWIPES / 2


class SwipesJoined(Exception):
    """Raised to abort a job after swipes are joined to the identity map; ``args`` holds the joined DataFrame."""


@pytest.mark.parametrize(
    "job",
    [
        modelling.presence_segments,
        reports.dropout_by_gpa_and_presence,
        modelling.at_risk_students,
        modelling.calibrated_dropout_forecast,
        modelling.combined_dropout_model,
        modelling.risk_explanations,
        features.student_feature_table,
        features.movement_preview,
        modelling.movement_dropout_model,
        features.movement_features,
        modelling.validated_round_selection,
        reports.feature_label_correlation,
        reports.approx_feature_deciles,
    ],
)
def test_jobs_using_presence_features_distribute_hot_key(
    spark, log_dir, monkeypatch, job
):
    original_join = movement.join_by_pass

    def join_and_abort(*args):
        raise SwipesJoined(original_join(*args))

    monkeypatch.setattr(movement, "join_by_pass", join_and_abort)
    with session_settings(spark, LARGE_SCALE_CONF):
        with pytest.raises(SwipesJoined) as exc_info:
            job(spark, log_dir)
        assert max_swipes_per_task(*exc_info.value.args) < HOT_KEY_SWIPES / 2
