"""Steps that hold their rows in memory get more tasks as the data grows. All rows are made up for the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from termwatch.features import attestation, movement
from termwatch.models import binning, vectors
from termwatch.models.settings import ModelSettings
from termwatch.operators.ordered import GROUP_ROWS_SETTING, in_order
from termwatch.operators.sizing import TASK_ROWS_SETTING
from termwatch.plans import features, modelling, reports, sql, streams
from tests.support import (
    assert_same_rows,
    make_records_df,
    rows_of,
    run_sql,
    session_settings,
    write_tables,
)

NUM_ROWS = 600


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    swipes = [
        {
            "swipe_id": n,
            "guid": f"p{n % 29}",
            "swipe_date": f"2023-03-{n % 7 + 1:02d}",
            "swipe_time": f"{n % 11 + 8:02d}:00:00" if n % 13 else None,
            "building": "Общежитие" if n % 5 < 2 else "Главный корпус",
        }
        for n in range(NUM_ROWS)
    ]
    term = {
        "cohort": "spring",
        "global_start_date": datetime(2023, 3, 1),
        "end_date": datetime(2023, 3, 7),
    }
    tables = {
        "swipes": swipes,
        "identity_map": [{"guid": f"p{n}", "student_id": n} for n in range(29)],
        "targets": [{"target_id": n, "student_id": n, **term} for n in range(29)],
    }
    return write_tables(tmp_path_factory.mktemp("sized"), tables)


def force_small_tasks(spark, num_rows=NUM_ROWS):
    """Simulate a large table by lowering the rows per task so ``num_rows`` needs more tasks than there are cores."""
    return session_settings(
        spark,
        {
            TASK_ROWS_SETTING: max(
                1, num_rows // (spark.sparkContext.defaultParallelism + 8)
            )
        },
    )


def max_task_row_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def sorted_shares(monkeypatch):
    """Record the fraction of rows in the largest partition each time ticks are sorted."""
    with_dwell, fractions = movement._with_dwell, []

    def spy_with_dwell(ticks_df):
        fractions.append(max_task_row_fraction(with_dwell(ticks_df)))
        return with_dwell(ticks_df)

    monkeypatch.setattr(movement, "_with_dwell", spy_with_dwell)
    return fractions


def test_dwell_quantiles_sort_ticks_in_small_tasks(spark, log_dir, sorted_shares):
    with force_small_tasks(spark):
        quantiles = rows_of(reports.approx_dwell_quantiles(spark, log_dir))
    assert quantiles and max(sorted_shares) < 0.25
    assert_same_rows(quantiles, reports.approx_dwell_quantiles(spark, log_dir))


@pytest.mark.parametrize("group_rows", [20, NUM_ROWS])
def test_ordered_groups_are_partitioned_by_row_count(spark, group_rows):
    df = spark.range(NUM_ROWS).selectExpr("id", "if(id < 60, 0, id DIV 3) AS key")
    with force_small_tasks(spark), session_settings(
        spark, {GROUP_ROWS_SETTING: group_rows}
    ):
        ranked_df = in_order(df, ["key"], ["id"], position="place", load=NUM_ROWS)
        assert max_task_row_fraction(ranked_df) < 0.3
        assert_same_rows(
            ranked_df.drop("key"),
            [{"id": n, "place": n if n < 60 else n % 3} for n in range(NUM_ROWS)],
        )


def test_movement_features_match_sql_with_small_tasks(spark, log_dir, sorted_shares):
    with force_small_tasks(spark):
        features_df = features.movement_features(spark, log_dir)
        assert_same_rows(
            features_df, run_sql(log_dir, sql.build_query("movement_features"))
        )
    assert max(sorted_shares) < 0.25


class StopAfterTickSort(Exception):
    """Raised to abort a job after the tick sort, with the sorted DataFrame as its argument."""


@pytest.mark.parametrize(
    "job",
    [
        modelling.presence_segments,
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
def test_jobs_using_movement_features_sort_ticks_in_small_tasks(
    spark, log_dir, monkeypatch, job
):
    with_dwell = movement._with_dwell

    def stop_after_sort(ticks_df):
        raise StopAfterTickSort(with_dwell(ticks_df))

    monkeypatch.setattr(movement, "_with_dwell", stop_after_sort)
    with force_small_tasks(spark), pytest.raises(StopAfterTickSort) as exc_info:
        job(spark, log_dir)
    assert max_task_row_fraction(*exc_info.value.args) < 0.25


def test_results_are_deduplicated_in_small_tasks(spark):
    assessments = [
        {"student_id": 1, "semester": n // 2, "src_file": f"{n % 2}.xlsx"}
        for n in range(NUM_ROWS)
    ]
    with force_small_tasks(spark):
        results_df = attestation.deduplicate_results(
            make_records_df(spark, "assessments", assessments)
        )
    assert max_task_row_fraction(results_df) < 0.25
    assert sorted(row.semester for row in results_df.collect()) == list(
        range(NUM_ROWS // 2)
    )


@pytest.mark.parametrize("out_of_fold", [False, True])
def test_target_encoding_uses_shuffle_join_only_for_rare_values(
    spark, tmp_path, monkeypatch, capsys, out_of_fold
):
    feature_exprs = (
        "string(nullif(id % 3, 0)) AS level",
        "string(id DIV 2) AS room",
        "concat('a b ', id % 200) AS events",
    )
    df = spark.range(NUM_ROWS).selectExpr(
        "id AS target_id",
        "'m' AS model",
        "int(id % 6 < 2) AS is_dropout",
        *feature_exprs,
    )
    encoder = vectors.TargetEncoder.fit(
        df.filter("target_id < 500"), ModelSettings(), str(tmp_path / "encodings")
    )
    expected = rows_of(encoder.encode(df, out_of_fold=out_of_fold))
    monkeypatch.setattr(vectors, "_BROADCAST_BYTES", 5_000)
    with force_small_tasks(spark, 6 * NUM_ROWS), session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        encoded_df = encoder.encode(df, out_of_fold=out_of_fold)
        encoded_df.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "Union" in plan
        assert len(expected) == NUM_ROWS
        assert_same_rows(encoded_df, expected)


def test_slot_values_are_ranked_in_small_tasks(spark, monkeypatch):
    slots_expr = "transform(sequence(1, 60), slot -> double((id + slot) % 10)) AS slots"
    df = spark.range(30).selectExpr("'m' AS model", "int(id % 2) AS label", slots_expr)
    fractions = []
    expected = rows_of(binning.compute_bin_borders(df))

    def spy_in_order(*args, **kwargs):
        ranked_df = in_order(*args, **kwargs)
        fractions.append(max_task_row_fraction(ranked_df))
        return ranked_df

    monkeypatch.setattr(binning, "in_order", spy_in_order)
    with force_small_tasks(spark):
        assert_same_rows(binning.compute_bin_borders(df), expected)
    assert max(fractions) < 0.3


def test_streaming_movement_features_sort_ticks_in_small_tasks(
    spark, log_dir, sorted_shares
):
    with force_small_tasks(spark):
        features_df = streams.stream_movement_features(spark, log_dir)
        assert_same_rows(
            features_df, run_sql(log_dir, sql.build_query("stream_movement_features"))
        )
    assert max(sorted_shares) < 0.25
