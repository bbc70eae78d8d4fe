"""Small synthetic source tables with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are common. The keys are
skewed (one student and one pass account for about a third of the rows), and every nullable column has nulls.
"""

from __future__ import annotations

import random
from datetime import datetime

from termwatch.vocabulary import GRADES, TEST_TYPES

_STUDENTS = [2**40] * 5 + [-7, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
_COHORTS = ["2023_spring"] * 4 + ["2023_Spring", "осень 2023/24 %=*", "007", ""]
_YES_NO = ["Да", "Да", "Нет", "Нет", "да"]
_TEXTS = ["a b  a", "b\tc\r\nd", " ", "", "ё е\u00a0е", 'x, "y" \\ z', "😀 \uffff a"]
_UNPARSEABLE_DATES = [
    "31.02.2023",
    "",
    " 1.3.2023",
    "1.3.2023\n",
    "1.3.23",
    "1.1.1899",
    "1.3.2023 24:00:00",
    "2023-03-01",
]
_VALID_DATES = [
    "1.9.2022",
    "01.09.2022 0:00:00",
    "1.09.2022 0:00:01",
    "7.2.2023",
    "1.3.2023",
    "12.3.2023 2:30:00",
]
_VALID_DATES += [
    "13.3.2023 2:29:59",
    "1.4.2023 10:00:00",
    "30.06.2023 23:59:59",
    "1.7.2023",
    "2.7.2023",
    "29.2.2020",
]

_COLUMN_VALUES = {
    "targets": {
        "student_id": [*_STUDENTS, 99],
        "global_start_date": [datetime(2022, 9, 1)] * 4
        + [datetime(2023, 3, 1), datetime(2023, 3, 11, 12), datetime(2024, 1, 1)],
        "start_date": [
            datetime(2023, 2, 7),
            datetime(2023, 3, 1),
            datetime(2022, 12, 31, 23, 59, 59, 5),
            datetime(2025, 1, 1),
        ],
        "end_date": [datetime(2023, 7, 1)] * 3
        + [
            datetime(2023, 7, 1, 0, 0, 0, 1),
            datetime(2023, 3, 13),
            datetime(2023, 3, 1),
        ],
        "level": ["a", "a", "A", ""],
        "department": ["d1", "d2", "d2 "],
        "education_form": ["day"],
        "spec_code": ["01.03", "1.3"],
        "financing": ["budget", "contract"],
        "edu_year": [1, 2, 10],
        "last_event": ["in", "out", "😀", "\uffff"],
        "profile": _TEXTS,
        "events": _TEXTS,
        "is_dropout": [0, 0, 0, 1, 1, 2],
    },
    "assessments": {
        "student_id": _STUDENTS,
        "record_book": ["r"],
        "period": _VALID_DATES * 4 + _UNPARSEABLE_DATES,
        "discipline": ["algebra", "Algebra", "law", "music"],
        "test_type": ["Экзамен", "Зачет"] * 9 + [*TEST_TYPES, "Зачёт", "exam"],
        "semester": [1, 2, 3, 5, 8],
        "study_year": ["2022 - 2023", "2023 - 2024"],
        "grade": [grade.text for grade in GRADES] * 2
        + ["4", "-4.5", "4,5", "4.", "1e1", "NaN", "4\n", "Отлично"],
        "has_choice": _YES_NO,
        "chosen": _YES_NO,
    },
    "swipes": {
        "guid": [
            "HOT",
            "hot",
            "Hot",
            "hot",
            "p1",
            "P2",
            "p3",
            "p4",
            "p4 ",
            "ПРОПУСК",
            "staff",
        ],
        "swipe_date": [
            "2023-03-01",
            "2023-03-11",
            "2023-03-12",
            "2023-03-12",
            "2023-03-13",
        ]
        * 4
        + [
            "2022-09-01",
            "2023-03-27",
            "2023-04-11",
            "2023-06-24",
            "2023-07-01",
            "2023-07-20",
        ]
        + ["2023-02-30", "2023-3-1", "2023-03-01 ", "0000-00-00"],
        "swipe_time": [
            "0:00:00",
            "2:30:00",
            "02:30:00",
            "6:30:00",
            "10:30:01",
            "11:00:00",
            "23:59:59",
        ]
        * 3
        + ["24:00:00", "10:00", "23:59:60"],
        "building": ["Общежитие"] * 4
        + [
            "Главный корпус",
            "Научная Библиотека",
            "Центр Культуры",
            "Спорт.Корпус",
            "Общежитие ",
        ],
        "direction": ["Вход", "Выход"],
        "access": ["Разрешён"] * 5 + ["Запрещён", "Разрешен"],
    },
    "identity_map": {
        "guid": ["HOT", "P1", "p2", "P3", "P4", "пропуск", "unused"],
        "student_id": _STUDENTS,
    },
    "admissions": {
        "student_id": _STUDENTS,
        "dob": ["20.08.2002", "29.2.2004 12:00:00", "1.1.2024", "31.11.2002"],
        "year_enrollment": ["2022", "1.1.2022", "01.09.2022", "2021", "1899", "22"],
        "edu_level": ["bachelor", "Bachelor", "master"],
        "spec_name": _TEXTS,
        "spec_code": ["01.03", "1.3"],
        "enrolled": [*_YES_NO, None],
        "subject_1": ["maths", "", " art"],
        "subject_2": ["physics", None],
        "subject_3": ["history", None],
        "grade_1": [60.0, 99.5, float("nan")],
        "grade_2": [0.0, 81.0, None],
        "grade_3": [70.0, None, float("nan")],
        "country": ["X", "", "Y"],
        "office_enrollment_date": _VALID_DATES * 3 + _UNPARSEABLE_DATES,
    },
}
_ROW_COUNTS = {
    "targets": 90,
    "assessments": 400,
    "swipes": 500,
    "identity_map": 16,
    "admissions": 70,
}
_ID_COLUMNS = {
    "targets": "target_id",
    "swipes": "swipe_id",
    "admissions": "admission_id",
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for the five source tables, keyed by source name."""
    rng, tables = random.Random(seed), {}
    for source, columns in _COLUMN_VALUES.items():
        rows = [
            {
                name: None if rng.random() < 0.06 else rng.choice(values)
                for name, values in columns.items()
            }
            for _ in range(_ROW_COUNTS[source])
        ]
        rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 4)]
        if source in _ID_COLUMNS:
            ids = [
                -(2**63),
                2**63 - 1,
                *rng.sample(range(-5_000, 5_000), len(rows) - 2),
            ]
            for row, row_id in zip(rows, ids):
                row[_ID_COLUMNS[source]] = row_id
        tables[source] = rows
    for row in tables["targets"]:
        row["cohort"] = rng.choice(_COHORTS)
    tables["targets"][-1]["cohort"] = "alone"
    for row in tables["assessments"]:
        row["src_file"] = rng.choice(["a.xlsx", "B.xlsx", "я.xlsx"])
    return tables
