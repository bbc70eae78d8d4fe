"""Categorical values used in the university's records. Matching is exact, including case and whitespace."""

from __future__ import annotations

from typing import NamedTuple

YES = "Да"
NO = "Нет"

EXAM = "Экзамен"
CREDIT = "Зачет"

# Maps each assessment type to its count feature.
TEST_TYPES = {
    EXAM: "exam",
    CREDIT: "zachot",
    "Дифференцированный зачет": "diff_zachot",
    "Государственный экзамен": "state_exam",
    "Контрольная работа": "test",
    "Курсовая работа": "course_work",
    "Курсовой проект": "course_project",
    "Реферат": "abstract",
    "Выпускная квалификационная работа": "thesis",
}

ABSENT = "Неявка"
NOT_CHOSEN = "Не выбрал"


class Grade(NamedTuple):
    text: str
    feature: str
    exam_points: int
    passing: bool | None


# Each grade with its count feature, exam points and pass/fail status.
GRADES = (
    Grade("отлично", "excellent", 5, True),
    Grade("хорошо", "good", 4, True),
    Grade("удовлетворительно", "satisfactory", 3, True),
    Grade("зачтено", "passed", 0, True),
    Grade("академическая разница", "academic_diff", 0, True),
    Grade("неудовлетворительно", "unsatisfactory", 2, False),
    Grade("Не зачтено", "not_passed", 0, False),
    Grade(ABSENT, "absent", 0, False),
    Grade(NOT_CHOSEN, "not_chosen", 0, None),
)

# Swipe direction and access values in the gate log.
ENTRY = "Вход"
EXIT = "Выход"
GRANTED = "Разрешён"
DENIED = "Запрещён"


class BuildingType(NamedTuple):
    name: str
    building: str | None
    count_feature: str
    dwell_feature: str


# Building types in alphabetical order, each with its source building name and feature names.
# The first type is the default for unlisted buildings.
BUILDING_TYPES = (
    BuildingType(
        "Academic Building",
        None,
        "freq_academic_building",
        "total_time_academic_building",
    ),
    BuildingType(
        "Cultural Centre",
        "Центр Культуры",
        "freq_cultural_centre",
        "total_time_cultural_center",
    ),
    BuildingType("Hostel", "Общежитие", "freq_hostel", "total_time_hostel"),
    BuildingType("Library", "Научная Библиотека", "freq_library", "total_time_library"),
    BuildingType(
        "Main Building",
        "Главный корпус",
        "freq_main_building",
        "total_time_main_building",
    ),
    BuildingType(
        "Sport Complex", "Спорт.Корпус", "freq_sport_complex", "total_time_sport"
    ),
)

# An observation's label column, and the columns that models use as categorical and free-text features.
LABEL = "is_dropout"
CATEGORY_COLUMNS = (
    "level",
    "department",
    "education_form",
    "spec_code",
    "financing",
    "edu_year",
    "last_event",
)
TEXT_COLUMNS = ("profile", "events")
