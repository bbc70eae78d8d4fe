"""Worked examples of the three families. All records are made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from termwatch.features import attestation, movement, static
from termwatch.features.incremental import AttestationFeatureStore
from termwatch.operators.point_in_time import filter_with_history
from termwatch.sources.schemas import SchemaError, enforce_schema
from termwatch.sources.tables import read_sources_as_list
from tests.support import assert_same_rows, make_raw_df, make_records_df, rows_of

TERM = {
    "global_start_date": datetime(2022, 9, 1),
    "start_date": datetime(2023, 2, 6),
    "end_date": datetime(2023, 7, 1),
}


@pytest.fixture(scope="module")
def targets(spark):
    return make_records_df(
        spark,
        "targets",
        [
            {"target_id": n, "cohort": "spring", "student_id": n, **TERM}
            for n in (1, 2, 3)
        ],
    )


@pytest.fixture(scope="module")
def assessments(spark):
    rows = [
        (1, "10.01.2023", "Экзамен", "отлично", "Нет", "Нет"),
        (1, "10.1.2023 0:00:00", "Экзамен", "отлично", "Нет", "Нет"),
        (1, "12.01.2023", "Экзамен", "Неявка", "Нет", "Нет"),
        (1, "14.01.2023", "Экзамен", "хорошо", "Нет", "Нет"),
        (1, "20.12.2022", "Зачет", "зачтено", "Да", "Да"),
        (1, "21.12.2022", "Зачет", "Не зачтено", "Нет", "Нет"),
        (1, "22.12.2022", "Зачет", None, "Нет", "Нет"),
        (1, "23.12.2022", "Зачет", "Не выбрал", "Да", "Нет"),
        (1, "01.09.2022", "Экзамен", "отлично", "Нет", "Нет"),
        (1, "01.07.2023", "Экзамен", "отлично", "Нет", "Нет"),
        (1, "31.02.2023", "Экзамен", "отлично", "Нет", "Нет"),
        (2, "10.01.2023", "Экзамен", "отлично", "Нет", "Нет"),
    ]
    columns = "student_id period test_type grade has_choice chosen".split()
    return make_records_df(
        spark, "assessments", [dict(zip(columns, row)) for row in rows]
    )


def select_fields(row, names):
    return {name: row[name] for name in names}


def test_extreme_numeric_grades_count_only_inside_window(spark, targets):
    before = "01.01.2022"
    inside = "01.01.2023"
    after = "01.01.2024"
    credits_by_student = {
        1: [(before, "9" * 30), (inside, "5000"), (after, "-" + "9" * 30)],
        2: [(before, "9" * 400), (inside, "зачтено")],
        3: [
            (before, "9" * 30),
            (inside, "0.000000000000000003"),
            (inside, "Не зачтено"),
            (inside, "Не зачтено"),
        ],
    }
    rows = [
        (student_id, *credit, "Зачет")
        for student_id, student_credits in credits_by_student.items()
        for credit in student_credits
    ]
    rows += [
        (student_id, inside, "хорошо", "Экзамен") for student_id in credits_by_student
    ]
    columns = "student_id", "period", "grade", "test_type"
    assessments_df = make_records_df(
        spark,
        "assessments",
        [dict(zip(columns, row), has_choice="Нет", chosen="Нет") for row in rows * 2],
    )
    features_df = attestation.attestation_features(targets, assessments_df).orderBy(
        "student_id"
    )
    assert [row["zachot_gpa"] for row in rows_of(features_df)] == [5000.0, 1.0, 1.5e-18]


def test_attestation_counts_distinct_results_strictly_inside_window(
    targets, assessments
):
    (row,) = rows_of(attestation.attestation_features(targets, assessments))
    single_count_features = "excellent good absent passed not_passed not_chosen optional_subject_zachot chosen_subject_zachot".split()
    expected = dict.fromkeys(attestation.FEATURES, 0) | dict.fromkeys(
        single_count_features, 1
    )
    expected |= {"gpa": 3.0, "zachot_gpa": 0.5, "exam": 3, "zachot": 4}
    expected |= {"not_optional_subject": 2, "not_chosen_subject_zachot": 2}
    expected |= {
        "target_id": 1,
        "profile": " ",
        "start_date_month": 2,
        "start_date_day": 6,
        "global_start_date_month": 9,
    }
    assert select_fields(row, expected) == expected
    assert "start_date" not in row


def test_discovery_counts_unknown_types_without_changing_other_features(
    spark, targets, assessments
):
    unknown_types = [
        ("1.3.2023", "Практика"),
        ("2.3.2023", "Практика"),
        ("1.3.2023", "практика"),
        ("1.3.2019", "it's ${x}"),
    ]
    rows = [
        {"student_id": 1, "period": period, "test_type": test_type}
        for period, test_type in unknown_types
    ]
    combined_df = assessments.unionByName(make_records_df(spark, "assessments", rows))
    (baseline_row,), (discovery_row,) = (
        rows_of(attestation.attestation_features(targets, combined_df, discover_types))
        for discover_types in (False, True)
    )
    counts = {
        test_type: discovery_row.pop(column)
        for test_type, column in attestation.parse_type_features(
            list(discovery_row)
        ).items()
    }
    assert (counts, discovery_row) == (
        {"Практика": 2, "практика": 1, "it's ${x}": 0},
        baseline_row,
    )


def test_numeric_grades_before_window_do_not_affect_average_precision(
    spark, targets, assessments
):
    pre_window_row = {"student_id": 1, "period": "1.1.2020", "test_type": "Зачет"}
    rows = [pre_window_row | {"grade": grade} for grade in ("0.1", "9" * 30)]
    combined_df = assessments.unionByName(make_records_df(spark, "assessments", rows))
    assert [
        row["zachot_gpa"]
        for row in rows_of(attestation.attestation_features(targets, combined_df))
    ] == [0.5]


def test_unknown_target_columns_pass_through(targets, assessments):
    extended_targets_df = targets.withColumns(
        {"stream.name": F.lit("evening"), "GPA": F.lit(1.5)}
    )
    (row,) = rows_of(attestation.attestation_features(extended_targets_df, assessments))
    assert select_fields(row, ["stream.name", "GPA_target", "gpa"]) == {
        "stream.name": "evening",
        "GPA_target": 1.5,
        "gpa": 3.0,
    }


def test_filter_with_history_returns_each_matching_target_once(targets, assessments):
    assert sorted(
        row["target_id"] for row in rows_of(filter_with_history(targets, assessments))
    ) == [1, 2]


@pytest.mark.parametrize(("hostel_in_hours", "hostel"), [(False, 1800.0), (True, 0.5)])
def test_movement_includes_overnight_dwell_and_excludes_boundary_days(
    spark, targets, hostel_in_hours, hostel
):
    swipe_rows = [
        ("ab-1", "2022-09-01", "09:00:00", "Спорт.Корпус"),
        ("ab-1", "2023-03-01", "08:00:00", "Общежитие"),
        ("ab-1", "2023-03-01", "08:30:00", "Главный корпус"),
        ("AB-1", "2023-03-01", "10:30:00", "Научная Библиотека"),
        ("ab-1", "2023-03-01", "12:00:00", None),
        ("ab-1", "2023-03-02", "08:00:00", "Главный корпус"),
        ("ab-1", "2023-03-02", "09:00:00", "Общежитие"),
        ("ab-1", "2023-07-01", "09:00:00", "Спорт.Корпус"),
        ("zz-9", "2023-03-01", "09:00:00", "Общежитие"),
    ]
    columns = "guid swipe_date swipe_time building".split()
    swipes_df = make_records_df(
        spark,
        "swipes",
        [
            dict(zip(columns, row), swipe_id=-index)
            for index, row in enumerate(swipe_rows)
        ],
    )
    identity_map_df = make_records_df(
        spark, "identity_map", [{"guid": "AB-1", "student_id": 1}]
    )
    (row,) = rows_of(
        movement.movement_features(targets, swipes_df, identity_map_df, hostel_in_hours)
    )
    expected = dict.fromkeys(movement.FEATURES, 0) | {
        "most_visited": "Hostel",
        "most_visited_freq": 2,
    }
    expected |= {
        "freq_hostel": 2,
        "freq_main_building": 2,
        "freq_library": 1,
        "freq_academic_building": 1,
    }
    expected |= {
        "total_time_hostel": hostel,
        "total_time_main_building": 3.0,
        "total_time_library": 1.5,
    }
    expected |= {"total_time_academic_building": 20.0}
    assert select_fields(row, expected) == expected


def test_static_features_include_cutoff_date_and_preserve_padding(spark, targets):
    rows = [
        (
            1,
            1,
            "20.08.2002",
            "01.09.2022",
            "17.08.2022",
            "Да",
            "Math",
            "Phys",
            80.0,
            90.0,
            "CS",
            None,
        ),
        (
            2,
            1,
            "20.08.2002",
            "01.09.2020",
            "17.08.2020",
            "Нет",
            "Bio",
            None,
            60.0,
            None,
            "Law",
            "X",
        ),
        (
            3,
            1,
            "20.08.2002",
            "01.09.2023",
            "02.07.2023",
            "Да",
            "Art",
            None,
            99.0,
            None,
            "Art",
            "Y",
        ),
        (
            4,
            2,
            None,
            "01.09.2023",
            "01.07.2023",
            "Да",
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    ]
    columns = "admission_id student_id dob year_enrollment office_enrollment_date enrolled".split()
    columns += "subject_1 subject_2 grade_1 grade_2 spec_name country".split()
    features_df = static.static_features(
        targets,
        make_records_df(spark, "admissions", [dict(zip(columns, row)) for row in rows]),
    )
    assert {
        row["target_id"]: [row[name] for name in static.FEATURES]
        for row in rows_of(features_df)
    } == {
        1: [2, 1, 1, 730.0, 365.0, 20, " ", "Да", 85.0, "Math Phys  Bio   ", "CS Law "],
        2: [1, 1, 0, 0.0, 0.0, None, " ", "Да", None, "   ", " "],
    }


def test_enforce_schema_reports_all_errors_and_widens_compatible_types(spark):
    targets_df = make_raw_df(spark, "targets", [{"target_id": 1, "cohort": "a"}])
    with pytest.raises(
        SchemaError, match="student_id is string, not bigint; level is missing"
    ):
        enforce_schema(
            targets_df.drop("level").withColumn("student_id", F.lit("1")), "targets"
        )
    narrow_types_df = targets_df.withColumns(
        {"student_id": F.lit(1), "end_date": F.lit(date(2023, 7, 1))}
    )
    assert enforce_schema(narrow_types_df, "targets").dtypes == targets_df.dtypes


def test_extract_merge_is_incremental_and_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    targets, assessments = read_sources_as_list(
        spark, odd_dir, "targets", "assessments"
    )
    store = AttestationFeatureStore(spark, str(tmp_path))
    store.rebuild(targets, assessments.filter("src_file = 'a.xlsx'"))
    with monkeypatch.context() as interrupted_merge_patch:
        interrupted_merge_patch.setattr(
            AttestationFeatureStore, "_add_to_list", lambda *_: None
        )
        store.merge(targets, assessments, "B.xlsx")
    version = store.features.last_version()
    store.merge(targets, assessments, "B.xlsx")

    assert store.features.last_version() == version
    assert_same_rows(
        store.extracts.read(), [{"src_file": "a.xlsx"}, {"src_file": "B.xlsx"}]
    )
    ingested_df = assessments.filter("src_file IN ('a.xlsx', 'B.xlsx')")
    assert_same_rows(
        store.features.read(), attestation.attestation_features(targets, ingested_df)
    )
