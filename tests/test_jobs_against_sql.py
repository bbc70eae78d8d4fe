"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from termwatch.cli import get_jobs
from termwatch.operators.ordered import GROUP_ROWS_SETTING
from termwatch.operators.range_join import SLICE_WINDOWS_SETTING
from termwatch.plans import sql
from tests.support import assert_same_rows, run_sql, session_settings, write_tables


@pytest.mark.parametrize("name", sql.list_sql_jobs())
def test_job_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        get_jobs()[name](spark, small_dir), run_sql(small_dir, sql.build_query(name))
    )


@pytest.mark.parametrize(
    "name", [name for name in sql.list_sql_jobs() if not name.startswith("stream_")]
)
def test_job_matches_sql_on_edge_cases_with_large_groups_split(spark, odd_dir, name):
    expected = run_sql(odd_dir, sql.build_query(name))
    assert expected
    group_rows = 400 if name == "swipe_dwell_timeline" else 12
    with session_settings(
        spark, {GROUP_ROWS_SETTING: group_rows, SLICE_WINDOWS_SETTING: 12}
    ):
        assert_same_rows(get_jobs()[name](spark, odd_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "movement_features",
        "dropout_rate_rollup",
        "feature_label_correlation",
        "stream_attestation_features",
    ],
)
def test_job_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, {})
    assert_same_rows(
        get_jobs()[name](spark, data_dir), run_sql(data_dir, sql.build_query(name))
    )
