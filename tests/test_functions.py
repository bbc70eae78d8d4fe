from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from termwatch.functions import buildings, dates, grades, text
from termwatch.functions.sql import string_literal, select_columns
from termwatch.session import create_local_dataframe
from tests.support import rows_of, session_settings


def apply(spark, function, schema, inputs):
    df = create_local_dataframe(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
        schema,
    )
    return [
        row["result"]
        for row in rows_of(df.select(function(*map(F.col, df.columns)).alias("result")))
    ]


def assert_cases(spark, function, schema, cases):
    assert dict(zip(cases, apply(spark, function, schema, cases))) == cases


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_day_first_dates(any_mode):
    invalid_inputs = [
        "29.2.2023",
        "1.13.2023",
        "0.1.2023",
        "1.1.1899",
        "1.1.2200",
        " 1.2.2023",
        "1.2.2023\n",
        "1.2.23",
    ]
    invalid_inputs += [
        "1.2.2023 24:00:00",
        "1.2.2023 23:59:60",
        "1.2.2023 1:2:3",
        "١.2.2023",
        "2023",
        "",
        None,
    ]
    valid_cases = {
        "1.2.2023": datetime(2023, 2, 1),
        "29.02.2024 7:05:09": datetime(2024, 2, 29, 7, 5, 9),
        "12.03.2023 02:30:00": datetime(2023, 3, 12, 2, 30),
        "1.1.1900": datetime(1900, 1, 1),
        "31.12.2199 23:59:59": datetime(2199, 12, 31, 23, 59, 59),
    }
    assert_cases(
        any_mode,
        dates.parse_day_first,
        "text string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_formats_uses_first_valid_match(any_mode):
    formats = ["MM/dd/yyyy[ HH:mm:ss]", "dd/MM/yyyy", "d.M.yyyyTH:mm"]
    valid_cases = {
        "01/02/2023": datetime(2023, 1, 2),
        "13/02/2023": datetime(2023, 2, 13),
        "03/12/2023 02:30:00": datetime(2023, 3, 12, 2, 30),
        "1.2.2023T7:05": datetime(2023, 2, 1, 7, 5),
    }
    invalid_inputs = [
        "02/30/2023",
        "1/2/2023",
        "01/02/1899",
        "01/02/2023 ",
        "01/02/2023 23:59:60",
        "1x2x2023T7:05",
        None,
    ]
    assert_cases(
        any_mode,
        lambda column: dates.parse_formats(column, formats),
        "text string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize("date_format", ["dd.MM.yy", "yyyy-MMM", "yyyy[-MM", "yyyy Q"])
def test_rejects_unsupported_date_formats(spark, date_format):
    with pytest.raises(ValueError):
        dates.parse_with_format(F.col("text"), date_format)


def test_parse_intake_accepts_year_only_values(any_mode):
    cases = {
        "2021": datetime(2021, 1, 1),
        "1.9.2021": datetime(2021, 9, 1),
        "1899": None,
        "21": None,
    }
    assert_cases(any_mode, dates.parse_intake, "text string", cases)


def test_iso_dates_and_times(any_mode):
    invalid_cases = dict.fromkeys(
        ["2023-3-1", "2023-02-30", "2023-03-01 ", "2023-03-01T00:00:00", "0000-00-00"]
    )
    assert_cases(
        any_mode,
        dates.parse_iso_date,
        "text string",
        {"2023-03-01": date(2023, 3, 1)} | invalid_cases,
    )
    timestamp_cases = {
        "2023-03-01 08:00:01": datetime(2023, 3, 1, 8, 0, 1),
        "2023-03-01 8:00:01": None,
    }
    assert_cases(
        any_mode,
        dates.parse_iso_timestamp,
        "text string",
        timestamp_cases | invalid_cases,
    )
    date_time_cases = {
        ("2023-03-12", "2:30:00"): datetime(2023, 3, 12, 2, 30),
        ("2023-03-12", "25:61:00"): None,
        ("2023-03-12", None): None,
        ("2023-02-30", "2:30:00"): None,
    }
    assert_cases(
        any_mode, dates.combine_date_time, "day string, clock string", date_time_cases
    )


def test_excel_serial_dates_round_to_nearest_second(any_mode):
    cases = {
        43819.0: datetime(2019, 12, 20),
        43819.499999: datetime(2019, 12, 20, 12),
        1.0: None,
        1e300: None,
    }
    assert_cases(any_mode, dates.from_serial_days, "days double", cases)


def test_elapsed_time_ignores_daylight_saving_and_rounds_down(spark):
    noon = datetime(2023, 3, 11, 12)
    days_by_offset = {
        timedelta(days=1): 1,
        timedelta(days=1, seconds=-1): 0,
        timedelta(seconds=-1): -1,
    }
    cases = {(noon, noon + offset): days for offset, days in days_by_offset.items()}
    assert_cases(
        spark, dates.periods_between, "start timestamp_ntz, stop timestamp_ntz", cases
    )


def test_time_bucket_start_is_inclusive(spark):
    cases = {
        datetime(1950, 1, 1, 7, 59, 59): datetime(1950, 1, 1, 4),
        datetime(2023, 3, 12, 8): datetime(2023, 3, 12, 8),
    }
    assert_cases(
        spark,
        lambda timestamp: dates.time_bucket_start(timestamp, timedelta(hours=4)),
        "moment timestamp_ntz",
        cases,
    )


def test_exam_and_credit_points(any_mode):
    assert_cases(
        any_mode,
        grades.exam_points,
        "grade string",
        {"отлично": 5, "неудовлетворительно": 2, "Неявка": 0, "5": 0, None: 0},
    )
    credit_cases = {
        "зачтено": 1.0,
        "хорошо": 1.0,
        "Неявка": 0.0,
        "-4.5": -4.5,
        "4,5": None,
        "NaN": None,
        "Не выбрал": None,
    }
    assert_cases(any_mode, grades.credit_points, "grade string", credit_cases)


def test_mean_score_skips_null_and_nan(any_mode):
    scores = [(80.0, 90.0), (80.0, None), (float("nan"), 60.0), (None, float("nan"))]
    assert apply(any_mode, grades.mean_score, "a double, b double", scores) == [
        85.0,
        80.0,
        60.0,
        None,
    ]


def test_unknown_buildings_default_to_academic(spark):
    cases = {
        "Общежитие": "Hostel",
        "Спорт.Корпус": "Sport Complex",
        "Общежитие ": "Academic Building",
        None: "Academic Building",
    }
    assert_cases(
        spark,
        lambda building: buildings.building_type_name(
            buildings.building_type_code(building)
        ),
        "building string",
        cases,
    )


def test_text_functions(any_mode):
    assert_cases(
        any_mode,
        text.pad_and_concat,
        "a string, b string",
        {("x", None): "x  ", (None, None): "  "},
    )
    assert_cases(
        any_mode,
        text.distinct_tokens,
        "a string",
        {"b a\tb\r\nA\u00a0c": ["b", "a", "A\u00a0c"], " ": [], None: []},
    )
    integer_cases = {
        "-12": -12,
        "007": 7,
        "2147483648": None,
        "+1": None,
        " 1": None,
        "1.0": None,
    }
    assert_cases(
        any_mode,
        lambda value: text.parse_integer(value, "int"),
        "a string",
        integer_cases,
    )


def test_folder_names_are_safe_and_distinct(spark):
    names = [
        "2023_spring",
        "",
        "..",
        "_hidden",
        "a/b",
        "a b",
        "осень",
        "весна",
        "x" * 300,
    ]
    folders = apply(spark, text.folder_name, "name string", names)
    assert folders[0] == "2023_spring"
    assert len(set(folders)) == len(names)
    assert all(
        name.isascii() and "/" not in name and len(name) <= 100 and name[0] not in "._"
        for name in folders
    )


def test_sql_quoting_preserves_special_characters_and_prevents_variable_substitution(
    spark,
):
    name = "it's `a`.b \\"
    value = "it's \\ ${env:HOME}"
    df = spark.range(1).select(F.expr(string_literal(value)).alias(name))
    assert rows_of(select_columns(df, [name])) == [{name: value}]
    with pytest.raises(ValueError, match="variable"):
        select_columns(df.toDF(value), [value])
