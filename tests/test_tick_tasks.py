"""Swipes meet their students in tasks of bounded rows. All swipes are made up for the test."""

import pytest

from termwatch.features import movement
from termwatch.operators.ordered import GROUP_ROWS_SETTING
from termwatch.operators.sizing import TASK_ROWS_SETTING
from termwatch.plans import features, sql
from tests.support import assert_same_rows, run_sql, session_settings, write_tables
from tests.test_large_joins import TERM
from tests.test_task_sizes import max_task_row_fraction

SWIPES, PASSES = 600, 200


@pytest.mark.parametrize(
    "group_rows", [50, SWIPES], ids=["sliced pass", "whole passes"]
)
def test_swipes_are_joined_and_aggregated_in_small_tasks(
    spark, tmp_path, monkeypatch, group_rows
):
    swipes = [
        {
            "swipe_id": n,
            "guid": f"p{n % PASSES if n % 10 else 0}",
            "swipe_date": f"2023-03-{n % 7 + 1:02d}",
            "swipe_time": f"{n % 3 + 8:02d}:00:00" if n % 13 else None,
            "building": ("Общежитие", "Главный корпус", None)[n % 11 % 3],
        }
        for n in range(SWIPES)
    ]
    tables = {
        "swipes": swipes,
        "identity_map": [
            {"guid": f"p{n}", "student_id": n // 2} for n in range(PASSES)
        ],
        "targets": [
            {"target_id": n, "student_id": n, **TERM} for n in range(PASSES // 2)
        ],
    }
    log_dir = write_tables(tmp_path, tables)
    join_by_pass = movement.join_by_pass
    fractions = []

    def spy_join_by_pass(*args, **kwargs):
        joined_df = join_by_pass(*args, **kwargs)
        fractions.append(max_task_row_fraction(joined_df))
        return joined_df

    monkeypatch.setattr(movement, "join_by_pass", spy_join_by_pass)
    rows_per_task = max(1, SWIPES // (spark.sparkContext.defaultParallelism + 8))
    with session_settings(
        spark, {TASK_ROWS_SETTING: rows_per_task, GROUP_ROWS_SETTING: group_rows}
    ):
        features_df = features.movement_features(spark, log_dir)
    assert_same_rows(
        features_df, run_sql(log_dir, sql.build_query("movement_features"))
    )
    assert max(fractions) < 0.3
