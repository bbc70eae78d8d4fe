"""Tests comparing approximate and iterative jobs with exact brute-force results."""

import math
from collections import defaultdict
from statistics import fmean

import pytest
from termwatch.features.families import FAMILIES
from termwatch.features.movement import dwell_counts
from termwatch.operators.range_join import SLICE_WINDOWS_SETTING
from termwatch.plans import quality, reports, sql
from termwatch.quality.dates import DateParseError, quarantine_unparseable_dates
from termwatch.sources.schemas import RECORD_SOURCES, SOURCES
from termwatch.sources.stored import VersionedTable
from termwatch.sources.tables import read_sources_as_list
from tests.support import (
    assert_same_rows,
    make_raw_df,
    rows_of,
    run_sql,
    session_settings,
)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimate_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def test_dwell_counts_match_timeline_aggregation(spark, odd_dir):
    timeline_sql = (
        f"({sql.build_query('swipe_dwell_timeline')}) JOIN targets USING (target_id)"
    )
    columns = "cohort, building_type, dwell_seconds, count(*) AS swipe_count"
    with session_settings(spark, {SLICE_WINDOWS_SETTING: 12}):
        counts_df = dwell_counts(
            *read_sources_as_list(spark, odd_dir, "targets", "swipes", "identity_map")
        )
        assert_same_rows(
            counts_df,
            run_sql(odd_dir, f"SELECT {columns} FROM {timeline_sql} GROUP BY ALL"),
        )


def test_feature_deciles(spark, data_dir):
    values_by_group = defaultdict(list)
    features_sql = (
        f"({sql.build_query('numeric_features')}) JOIN targets USING (target_id)"
    )
    for row in run_sql(
        data_dir,
        f"SELECT family, cohort, feature, amount FROM {features_sql} WHERE amount IS NOT NULL",
    ):
        values_by_group[row["family"], row["cohort"], row["feature"]].append(
            row["amount"]
        )
    rows = rows_of(reports.approx_feature_deciles(spark, data_dir))
    assert len(rows) == 9 * len(values_by_group)
    for row in rows:
        values = values_by_group[row["family"], row["cohort"], row["feature"]]
        assert row["value_count"] == len(values)
        assert_quantile(row["border"], values, row["decile"] / 10, 0.01)


def test_source_profile(spark, data_dir):
    profile = {
        (row["source"], row["column_name"]): row
        for row in rows_of(quality.approx_source_profile(spark, data_dir))
    }
    for source in RECORD_SOURCES:
        rows = run_sql(data_dir, f"FROM {source}")
        for name, data_type, _ in SOURCES[source]:
            actual = profile.pop((source, name))
            values = [row[name] for row in rows if row[name] is not None]
            values = [
                value
                for value in values
                if data_type != "double" or not math.isnan(value)
            ]
            blank_count = (
                sum(not value.strip(" ") for value in values)
                if data_type == "string"
                else None
            )
            max_length = (
                max(map(len, values), default=None) if data_type == "string" else None
            )
            expected = {
                "row_count": len(rows),
                "non_null": len(values),
                "blank": blank_count,
                "max_length": max_length,
            }
            assert {metric: actual[metric] for metric in expected} == expected
            assert_estimate_close(actual["distinct_values"], len(set(values)))
    assert not profile


def test_feature_set_profile(spark, odd_dir):
    expected = []
    for family in FAMILIES:
        rows = run_sql(odd_dir, sql.build_query(f"{family}_features"))
        for name in rows[0]:
            non_null_count = sum(row[name] is not None for row in rows)
            expected.append(
                {
                    "family": family,
                    "column_name": name,
                    "row_count": len(rows),
                    "non_null": non_null_count,
                }
            )
    profile = rows_of(quality.feature_set_profile(spark, odd_dir))
    types = {row["column_name"]: row.pop("data_type") for row in profile}
    assert {
        "end_date": "timestamp_ntz",
        "edu_year": "int",
        "exam": "bigint",
        "gpa": "double",
    }.items() <= types.items()
    assert_same_rows(profile, expected)


def test_difficulty_adjusted_gpa(spark, odd_dir):
    exam_filter = " WHERE test_type = 'Экзамен' AND student_id IS NOT NULL AND discipline IS NOT NULL"
    by_student = defaultdict(list)
    by_discipline = defaultdict(list)
    for exam in run_sql(odd_dir, sql.build_query("results") + exam_filter):
        by_student[exam["student_id"]].append((exam["discipline"], exam["points"]))
        by_discipline[exam["discipline"]].append((exam["student_id"], exam["points"]))

    def compute_adjusted_means(exams_by_key, effects):
        return {
            key: fmean(points - effects[effect_key] for effect_key, points in exams)
            for key, exams in exams_by_key.items()
        }

    adjusted_gpa = gpa = compute_adjusted_means(by_student, defaultdict(float))
    for _ in range(10):
        adjusted_gpa = compute_adjusted_means(
            by_student, compute_adjusted_means(by_discipline, adjusted_gpa)
        )
    expected = [
        {
            "student_id": student_id,
            "exams": len(exams),
            "gpa": gpa[student_id],
            "adjusted_gpa": adjusted_gpa[student_id],
        }
        for student_id, exams in by_student.items()
    ]
    assert_same_rows(reports.difficulty_adjusted_gpa(spark, odd_dir), expected)


def test_strict_date_check_raises_only_for_strict_columns(spark, tmp_path):
    assessments_df = make_raw_df(
        spark,
        "assessments",
        [{"period": "soon", "grade": "kept"}, {"period": "1.2.2023"}, {}],
    )
    quarantine_unparseable_dates(
        {"assessments": assessments_df}, str(tmp_path), strict=True
    )
    quarantined_df = VersionedTable(spark, f"{tmp_path}/quarantine/assessments").read()
    assert [row["grade"] for row in rows_of(quarantined_df)] == ["kept"]
    with pytest.raises(DateParseError, match="noon"):
        quarantine_unparseable_dates(
            {"swipes": make_raw_df(spark, "swipes", [{"swipe_time": "noon"}])},
            str(tmp_path),
            strict=True,
        )
