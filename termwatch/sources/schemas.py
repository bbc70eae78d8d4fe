"""Source schemas and the corresponding column headers in the files delivered by offices."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limit on columns inferred from the data. Exceeding it is an error because the Spark plan would be too large.
MAX_EXTRA_COLUMNS = 10_000


class Field(NamedTuple):
    name: str
    data_type: str = "string"
    header: str | None = None


# Column name, type in the source table, and header in the delivered file if it differs from the name.
SOURCES = {
    "targets": (
        Field("target_id", "bigint"),
        Field("cohort"),
        Field("student_id", "bigint"),
        Field("global_start_date", "timestamp_ntz"),
        Field("start_date", "timestamp_ntz"),
        Field("end_date", "timestamp_ntz"),
        Field("level"),
        Field("department"),
        Field("education_form"),
        Field("spec_code"),
        Field("financing"),
        Field("edu_year", "int"),
        Field("last_event"),
        Field("profile"),
        Field("events"),
        Field("is_dropout", "int"),
    ),
    "assessments": (
        Field("student_id", "bigint", "НСИ ИД"),
        Field("record_book", "string", "GUIDЗачетной книги"),
        Field("study_plan", "string", "GUIDУчебного плана"),
        Field("period", "string", "Период сдачи"),
        Field("discipline", "string", "Дисциплина"),
        Field("test_type", "string", "Вид контроля"),
        Field("test_period", "string", "Период контроля"),
        Field("semester", "int", "Порядковый номер периода контроля"),
        Field("study_year", "string", "Учебный год"),
        Field("half_year", "string", "Полугодие"),
        Field("grade", "string", "Отметка"),
        Field("type_grade_report", "string", "Тип ведомости"),
        Field("has_choice", "string", "Есть выборы"),
        Field("chosen", "string", "Выбрана"),
        Field("src_file"),
    ),
    "swipes": (
        Field("swipe_id", "bigint"),
        Field("guid", "string", "GUID"),
        Field("swipe_date", "string", "Дата"),
        Field("swipe_time", "string", "Время"),
        Field("building", "string", "Корпус"),
        Field("direction", "string", "Направление"),
        Field("access", "string", "Допуск"),
    ),
    "identity_map": (
        Field("guid", "string", "ФизическоеЛицо"),
        Field("student_id", "bigint", "НСИ_ИД"),
    ),
    "admissions": (
        Field("admission_id", "bigint"),
        Field("student_id", "bigint", "ВУЗ_НСИ_Ид"),
        Field("dob", "string", "ДатаРождения"),
        Field("year_enrollment", "string", "ГодПоступления"),
        Field("edu_level", "string", "УровеньПодготовки"),
        Field("spec_name", "string", "СпециальностьНаименование"),
        Field("spec_code", "string", "СпециальностьКодСпециальности"),
        Field("profile", "string", "Профиль"),
        Field("enrolled", "string", "Поступил"),
        Field("funding", "string", "ОснованиеПоступления"),
        Field("edu_form", "string", "ФормаОбучения"),
        Field("subject_1", "string", "Предмет1"),
        Field("subject_2", "string", "Предмет2"),
        Field("subject_3", "string", "Предмет3"),
        Field("grade_1", "double", "Оценка1"),
        Field("grade_2", "double", "Оценка2"),
        Field("grade_3", "double", "Оценка3"),
        Field("individual_achievement", "string", "ИндивидуальныеДостижения"),
        Field("no_entrance_test", "string", "БезВступительныхИспытаний"),
        Field("status_person_bwi", "string", "СтатусЛицаБВИ"),
        Field("olympiad", "string", "Олимпиада"),
        Field("basis_of_acceptance_bwi", "string", "ОснованиеПриемаБВИ"),
        Field("benefit", "string", "Льгота"),
        Field("country", "string", "Страна"),
        Field("region", "string", "Регион"),
        Field("address", "string", "Представление"),
        Field(
            "office_enrollment_order", "string", "КанцелярскийНомерПриказаОЗачислении"
        ),
        Field("office_enrollment_date", "string", "КанцелярскаяДатаПриказаОЗачислении"),
    ),
    "export_files": (
        Field("file_id", "bigint"),
        Field("folder"),
        Field("file_name"),
        Field("content", "binary"),
    ),
}

RECORD_SOURCES = ("targets", "assessments", "swipes", "identity_map", "admissions")

# Maps each declared type to the input types that may be cast to it.
_ALLOWED_UPCASTS = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def get_schema_ddl(source: str) -> str:
    """Return the source's schema as a DDL string."""
    return ", ".join(f"{field.name} {field.data_type}" for field in SOURCES[source])


def enforce_schema(
    df: DataFrame, source: str, date_columns: Collection[str] = ()
) -> DataFrame:
    """Validate ``df`` against the source's schema and upcast compatible types; undeclared columns pass through.

    Columns in ``date_columns`` may be either strings or timestamps.
    """
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for name, data_type, _ in SOURCES[source]:
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] == "void" or actual_types[name] in _ALLOWED_UPCASTS.get(
            data_type, ()
        ):
            casts[name] = F.col(name).cast(data_type)
        elif actual_types[name] != data_type and not (
            name in date_columns and actual_types[name] in ("string", "timestamp_ntz")
        ):
            errors.append(f"{name} is {actual_types[name]}, not {data_type}")
    if errors:
        raise SchemaError(f"{source}: " + "; ".join(errors))
    return df.withColumns(casts) if casts else df
