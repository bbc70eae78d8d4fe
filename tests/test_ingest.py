"""Tests for source file ingestion. All files, including the corrupt ones, are synthetic."""

import csv
import io
import random
import zipfile
from contextlib import suppress
from datetime import date, datetime
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from termwatch.plans import ingest as ingest_jobs, sql
from termwatch.quality.dates import DateParseError
from termwatch.session import create_local_dataframe
from termwatch.sources.csv_text import read_csv
from termwatch.sources.decoding import partition_by_size
from termwatch.sources.deliveries import (
    FIELDS,
    LAYOUTS,
    audit_files,
    ingest,
    read_source_folders,
)
from termwatch.sources.stored import VersionedTable
from tests.support import assert_same_rows, make_raw_df, rows_of, session_settings
from tests.workbooks import RichTextXml, build_workbook


def make_file_rows(files):
    columns = ("folder", "file_name", "content")
    return [
        dict(zip(columns, file), file_id=file_id)
        for file_id, file in enumerate(files, start=1)
    ]


def make_export_files_df(spark, *files):
    return make_raw_df(spark, "export_files", make_file_rows(files))


def values(df, *columns):
    return [
        tuple(row.values())
        for row in rows_of(df.orderBy(*df.columns[:2]).select(*columns))
    ]


def to_csv_bytes(rows, encoding="utf-8", **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode(encoding)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('aё;,"\\ \r\n'), min_size=1, max_size=4), max_size=5))
def test_read_csv_round_trips_stdlib_output(rows):
    parsed_rows = read_csv(
        to_csv_bytes(rows, "windows-1251", delimiter=";"), "windows-1251", ";"
    ).to_pylist()
    assert [[field or "" for field in row] for row in parsed_rows] == rows


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.text('a,"\n', max_size=14))
def test_read_csv_matches_stdlib_on_arbitrary_text(text):
    *expected, last_row = csv.reader(io.StringIO(text + "\nend"))
    if last_row != ["end"]:
        with pytest.raises(ValueError, match="never closed"):
            read_csv(text.encode(), "utf-8", ",")
    else:
        parsed_rows = read_csv(text.encode(), "utf-8", ",").to_pylist()
        assert [[field or "" for field in row] for row in parsed_rows] == list(
            filter(None, expected)
        )


def test_quote_inside_unquoted_field_is_literal():
    parsed_rows = read_csv(b'5" disk,"a"b,"",\n\r\nlast', "utf-8", ",")
    assert parsed_rows.to_pylist() == [['5" disk', "ab", "", None], ["last"]]
    with pytest.raises(ValueError, match="never closed"):
        read_csv(b'a\n"b""\n', "utf-8", ",")


def test_cohort_ingest_maps_columns_by_header_and_numbers_records(spark, tmp_path):
    csv_text = (
        "\ufeffevents,student_id,id,zone,end_date,Stream,edu_year\r\n"
        '"a,""b""\r\n\\",1,77,z,2023-07-01, x ,2\r\n'
        "\r\n"
        "too,2,many,fields,in,this,one,record\r\n"
        '"",1.0,,,2023-02-30,,2147483648\n'
        "short,4"
    )
    files_df = make_export_files_df(
        spark,
        ("targets", "осень 1.csv", csv_text.encode()),
        ("targets", "b.csv", b"student_id,cohort\n5,old\n"),
    )
    result = ingest(files_df, "targets", str(tmp_path))
    columns = [
        "id",
        "cohort",
        "student_id",
        "events",
        "end_date",
        "edu_year",
        "extra_columns",
        "Stream",
    ]
    assert values(result.rows, *columns) == [
        (0, "осень 1", 1, 'a,"b"\r\n\\', datetime(2023, 7, 1), 2, "Stream,zone", " x "),
        (2, "осень 1", None, None, None, None, "Stream,zone", None),
        (3, "осень 1", 4, "short", None, None, "Stream,zone", None),
        (0, "b", 5, None, None, None, "cohort", None),
    ]
    assert values(result.rows, "cohort_extra")[-1] == ("old",)
    assert values(result.set_aside, "file_id", "row_no") == [(1, 1)]
    assert values(result.unreadable_dates, "row_no", "column_name", "bad_text") == [
        (2, "end_date", "2023-02-30")
    ]


def test_swipe_ingest_preserves_text_fields(spark, tmp_path):
    log = 'Время;GUID;Дата;Корпус\n8:00:00;AB ;2023-03-01;"Корпус №1; ""Ёлка"" "\n25:61:00;;2023-03-01\n'
    result = ingest(
        make_export_files_df(
            spark, ("swipes", "gates.csv", log.encode("windows-1251"))
        ),
        "swipes",
        str(tmp_path),
    )
    assert values(
        result.rows,
        "record_no",
        "guid",
        "swipe_date",
        "swiped_at",
        "building",
        "access",
    ) == [
        (
            0,
            "ab ",
            date(2023, 3, 1),
            datetime(2023, 3, 1, 8),
            'Корпус №1; "Ёлка" ',
            None,
        ),
        (1, None, date(2023, 3, 1), None, None, None),
    ]
    assert values(result.unreadable_dates, "column_name", "bad_text") == [
        ("swipe_time", "25:61:00")
    ]


@pytest.mark.parametrize(("shared", "from_1904"), [(True, False), (False, True)])
def test_assessment_ingest_is_independent_of_string_storage_and_date_system(
    spark, tmp_path, shared, from_1904
):
    rich_text = RichTextXml(
        "<r><rPr/><t>al</t></r><r><t>gebra </t></r><rPh><t>hint</t></rPh>"
    )
    sheet = {
        1: [None] * 24 + ["Отметка", "НСИ ИД", "Период сдачи", "Дисциплина"],
        2: [1] * 24 + [4.50, 2**62 + 1, datetime(2023, 1, 10, 9, 30, 1), rich_text],
        3: ["total"] * 24,
        5: [None] * 24 + [5.0, "-7", "10.1.2023", "a\r\n<b>"],
        6: [None] * 24 + [1e-7, 1.5, 44936, ""],
    }
    result = ingest(
        make_export_files_df(
            spark, ("assessments", "a.xlsx", build_workbook(sheet, shared, from_1904))
        ),
        "assessments",
        str(tmp_path),
    )
    assert values(
        result.rows,
        "sheet_row",
        "grade",
        "student_id",
        "period",
        "discipline",
        "semester",
    ) == [
        (2, "4.5", 2**62 + 1, datetime(2023, 1, 10, 9, 30, 1), "algebra ", None),
        (5, "5", -7, datetime(2023, 1, 10), "a\r\n<b>", None),
        (6, "0.0000001", None, None, None, None),
    ]


def test_admission_ingest_raises_on_invalid_date_only_in_strict_mode(spark, tmp_path):
    sheet = {
        1: ["Applicants"],
        3: ["ГодПоступления", "Оценка1", "ДатаРождения"],
        4: [2021, 85.5, datetime(2002, 8, 20)],
        5: ["2022", "85", "31.11.2002"],
    }
    files_df = make_export_files_df(
        spark, ("admissions", "a.xlsx", build_workbook(sheet))
    )
    result = ingest(files_df, "admissions", str(tmp_path / "a"))
    assert values(result.rows, "sheet_row", "year_enrollment", "grade_1", "dob") == [
        (4, datetime(2021, 1, 1), 85.5, datetime(2002, 8, 20)),
        (5, datetime(2022, 1, 1), None, None),
    ]
    with pytest.raises(DateParseError, match="31.11.2002"):
        ingest(files_df, "admissions", str(tmp_path / "b"), strict=True)
    assert not VersionedTable(spark, str(tmp_path / "b" / "rows")).exists()


def test_audit_assigns_status_to_every_file(spark):
    workbook = build_workbook({1: ["ФизическоеЛицо"], 2: ["AB"], 3: [None, "stray"]})
    cases = {
        ("identity_map", "a.xlsx", workbook): ("ok", 1, "НСИ_ИД"),
        ("identity_map", "a.XLSX", workbook): ("ignored", None, None),
        ("other", "a.xlsx", workbook): ("ignored", None, None),
        ("identity_map", "cut.xlsx", workbook[:-40]): ("broken", None, None),
        (
            "identity_map",
            "flipped.xlsx",
            workbook.replace(b"sheetData", b"sheetDate", 2),
        ): ("broken", None, None),
        ("identity_map", "~$lock.xlsx", b"\x06office"): ("broken", None, None),
        ("admissions", "no rows.xlsx", workbook): ("empty", 0, None),
        ("assessments", "none.xlsx", b""): ("empty", 0, None),
        ("targets", "header.csv", b"student_id\n\n"): ("empty", 0, None),
        ("targets", "legacy.csv", "имя\n1".encode("windows-1251")): (
            "broken",
            None,
            None,
        ),
        ("swipes", "open.csv", b'GUID\n"a\n'): ("broken", None, None),
        ("swipes", "undefined.csv", b"GUID\n\x98\n"): ("broken", None, None),
        (
            "swipes",
            "wide.csv",
            "Дата;Время;Корпус;Допуск\n;;;;;\n;".encode("windows-1251"),
        ): ("ok", 2, "GUID,Направление"),
    }
    audit_df = audit_files(make_export_files_df(spark, *cases))
    assert values(audit_df, "status", "data_rows", "missing_headers") == list(
        cases.values()
    )


def test_chunked_log_ingest_matches_whole_file_ingest(spark, tmp_path):
    rng = random.Random(11)
    buildings = [
        "Корпус",
        '"two\nlines"',
        '"a;""b""\r\n\n"',
        '5" gate',
        '"' + "long\n" * 90 + '"',
        "x;surplus",
        '"\n""\n"',
    ]
    lines = [
        f"G{i};{rng.choice(buildings)}" + rng.choice(["\n", "\r\n", "\n\n"])
        for i in range(150)
    ]
    log = ("\nGUID;Корпус\r\n" + "".join(lines) + "last;unended").encode("windows-1251")
    contents = {
        "a log+1 %.csv": log,
        "b unclosed.csv": log + b'\nx;"open\n' + b"y;z\n" * 200,
        "c undefined.csv": log + b"\x98",
        "d empty.csv": b"",
        "e header.csv": b"GUID" + b"\n" * 900,
        "f notes.txt": log,
        "g small.csv": b"GUID\nA",
    }
    (tmp_path / "logs").mkdir()
    for name, content in contents.items():
        (tmp_path / "logs" / name).write_bytes(content)

    whole_file_result = ingest(
        make_export_files_df(spark, *(("swipes", *file) for file in contents.items())),
        "swipes",
        str(tmp_path / "whole"),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5_000}):
        chunks_df = read_source_folders(
            spark, {"swipes": str(tmp_path / "logs")}, piece_bytes=130
        )
    chunked_result = ingest(chunks_df, "swipes", str(tmp_path / "cut"))
    assert chunks_df.filter("file_id = 1").count() > 30
    assert_same_rows(chunked_result.rows, whole_file_result.rows)
    assert_same_rows(chunked_result.set_aside, whole_file_result.set_aside)
    assert_same_rows(
        chunked_result.files.drop("problem"), whole_file_result.files.drop("problem")
    )


def test_large_sheet_is_read_in_batches_and_rejected_if_tail_is_corrupt(
    spark, tmp_path
):
    layout = LAYOUTS["identity_map"]
    rows = {
        1: layout.headers,
        **{row_no: [f"pass{row_no}", row_no] for row_no in range(2, 12_000)},
    }
    valid_xlsx = build_workbook(rows, shared=False)
    corrupt_xlsx = build_workbook(rows | {12_000: [RichTextXml("<t>")]}, shared=False)
    batches = iter(layout.read(corrupt_xlsx)[1])
    assert len(next(batches)) == 10_000
    with pytest.raises(ElementTree.ParseError):
        next(batches)

    file_rows = make_file_rows(
        [
            ("identity_map", "good.xlsx", valid_xlsx),
            ("identity_map", "broken.xlsx", corrupt_xlsx),
        ]
    )
    result = ingest(
        make_raw_df(spark, "export_files", file_rows), "identity_map", str(tmp_path)
    )
    assert dict(result.rows.groupBy("file_id").count().collect()) == {1: 11_998}
    assert dict(result.files.select("status", "data_rows").collect()) == {
        "ok": 11_998,
        "broken": None,
    }


@pytest.mark.parametrize(("tasks", "slack"), [(8, 1.05), (130, 2)])
def test_files_are_bin_packed_into_partitions_by_size(spark, tasks, slack):
    sizes = [5_000] * (tasks // 2) + [50] * (50 * tasks) + [0, None]
    partitioned_df = partition_by_size(
        create_local_dataframe(
            spark, enumerate(sizes), "file_id long, size_bytes long"
        ),
        tasks,
    )
    partition_stats = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("size_bytes"))
        .collect()
    )
    assert sum(file_count for _, file_count, _ in partition_stats) == len(sizes)
    assert max(total_bytes for _, _, total_bytes in partition_stats) <= 5_000 * slack


def test_read_source_folders_accepts_single_workbook_path(spark, tmp_path):
    (tmp_path / "passes.xlsx").write_bytes(
        build_workbook({1: ["НСИ_ИД", "ФизическоеЛицо"], 2: [1, "AB "], 3: ["x"]})
    )
    files_df = read_source_folders(
        spark, {"identity_map": str(tmp_path / "passes.xlsx")}, piece_bytes=10
    )
    result = ingest(files_df, "identity_map", str(tmp_path / "out"))
    assert values(result.rows, "guid", "student_id") == [("ab ", 1), (None, None)]


@pytest.mark.parametrize(
    ("job", "folder", "number", "column", "header"),
    [
        (ingest_jobs.ingest_cohort_files, "targets", "id", "events", "events"),
        (ingest_jobs.ingest_swipe_logs, "swipes", "record_no", "building", "Корпус"),
    ],
)
def test_sample_csv_ingest_matches_stdlib_reader(
    spark, medium_dir, job, folder, number, column, header
):
    layout, expected = LAYOUTS[folder], []
    for file in (
        pq.read_table(f"{medium_dir}/export_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    ):
        if file["folder"] == folder and file["file_name"].endswith(".csv"):
            with suppress(UnicodeDecodeError):
                buffer = io.StringIO(
                    file["content"].decode(layout.encoding), newline=""
                )
                rows = enumerate(
                    csv.DictReader(
                        buffer, delimiter=layout.separator, restkey="surplus"
                    )
                )
                expected += [
                    (file["file_id"], row_no, row[header] or None)
                    for row_no, row in rows
                    if "surplus" not in row
                ]
    assert values(job(spark, medium_dir), "file_id", number, column) == expected


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (ingest_jobs.ingest_assessment_workbooks, "assessments"),
        (ingest_jobs.ingest_admission_workbooks, "admissions"),
        (ingest_jobs.ingest_identity_workbooks, "identity_map"),
    ],
)
def test_sample_workbook_row_counts_match_audit(spark, small_dir, job, folder):
    audit_rows = rows_of(ingest_jobs.export_file_audit(spark, small_dir))
    assert (
        job(spark, small_dir).count()
        == sum(row["data_rows"] or 0 for row in audit_rows if row["folder"] == folder)
        > 0
    )


def test_sample_identity_pairs_match_raw_workbook_xml(spark, small_dir):
    expected = []
    for file in pq.read_table(f"{small_dir}/export_files.parquet").to_pylist():
        if file["folder"] == "identity_map" and zipfile.is_zipfile(
            io.BytesIO(file["content"])
        ):
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            parts = [
                ElementTree.fromstring(archive.read(name))
                for name in archive.namelist()
                if name.endswith(".xml")
            ]
            shared_strings = [
                "".join(item.itertext())
                for part in parts
                for item in part.iterfind("{*}si")
            ]
            for row in (row for part in parts for row in part.iterfind(".//{*}row")):
                cells = [(cell.get("t"), "".join(cell.itertext())) for cell in row]
                texts = sorted(
                    (
                        shared_strings[int(text)] if cell_type == "s" else text
                        for cell_type, text in cells
                    ),
                    key=len,
                )
                if len(texts) == 2 and texts[0].isdigit():
                    expected.append((texts[1].lower(), int(texts[0])))
    actual = values(
        ingest_jobs.ingest_identity_workbooks(spark, small_dir).dropna(),
        "guid",
        "student_id",
    )
    assert sorted(actual) == sorted(expected) != []


@pytest.mark.parametrize("count", [5, 501])
def test_any_number_of_extra_headers_become_columns(spark, tmp_path, count):
    extras = {f"extra{i}": i if i % 2 else f"no. {i}" for i in range(count)}
    files_df = make_export_files_df(
        spark,
        (
            "targets",
            "wide.csv",
            to_csv_bytes([["student_id", *extras], [1, *extras.values()]]),
        ),
    )
    (row,) = rows_of(ingest(files_df, "targets", str(tmp_path)).rows)
    assert extras.items() <= row.items() and "extras" not in row
