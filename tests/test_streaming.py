"""Tests that streaming results match batch results despite out-of-order input, a crash and a replayed batch."""

import io
import random
import zipfile
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termwatch.features.attestation import RESULT_COLUMNS
from termwatch.features.families import STATIC
from termwatch.models.boosting import fit_models
from termwatch.models.settings import ModelSettings
from termwatch.models.train_sets import assign_pooled_model
from termwatch.plans import sql
from termwatch.plans.features import build_family_table
from termwatch.plans.ingest import ingest_assessment_workbooks
from termwatch.session import materialize, create_local_dataframe
from termwatch.sources.stored import VersionedTable
from termwatch.sources.tables import read_sources_as_list
from termwatch.streaming import campus, features, ingest
from termwatch.streaming.base import stream_records
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_records_df,
    rows_of,
    run_sql,
)


def write_and_process_batch(job, input_dir, source, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(source, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return job.catch_up(
        stream_records(job.spark, str(input_dir), source, files_per_batch=1)
    )


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Stream shuffled rows in three batches, crashing the job right after the second batch's first commit."""
    original_write = VersionedTable._write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("a stop made up for the test")

    def run(job, source, rows):
        rows = random.Random(2).sample(rows, len(rows))
        input_dir = tmp_path / "inbox"
        first_end = len(rows) // 10
        second_end = len(rows) // 2
        write_and_process_batch(job, input_dir, source, rows[:first_end])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(VersionedTable, "_write", write_then_fail)
            write_and_process_batch(job, input_dir, source, rows[first_end:second_end])
        return write_and_process_batch(job, input_dir, source, rows[second_end:])

    return run


@pytest.mark.parametrize(
    ("name", "job_class", "source", "fixed"),
    [
        ("stream_swipe_ingest", ingest.SwipeIngest, "swipes", ["identity_map"]),
        (
            "stream_attestation_features",
            features.AttestationFeatures,
            "assessments",
            ["targets"],
        ),
        (
            "stream_movement_features",
            features.MovementFeatures,
            "swipes",
            ["targets", "identity_map"],
        ),
        ("stream_latest_application", features.LatestApplication, "admissions", []),
        ("stream_building_traffic", campus.BuildingTraffic, "swipes", []),
        ("stream_campus_sessions", campus.CampusSessions, "swipes", []),
        ("stream_absence_alerts", campus.AbsenceAlerts, "swipes", ["identity_map"]),
    ],
)
def test_stream_matches_sql_despite_reordering_and_restart(
    spark, odd_dir, tmp_path, feed, name, job_class, source, fixed
):
    job = job_class(
        spark, str(tmp_path / "job"), *read_sources_as_list(spark, odd_dir, *fixed)
    )
    expected = run_sql(odd_dir, sql.build_query(name))
    assert expected
    assert_same_rows(feed(job, source, generate_edge_case_tables()[source]), expected)


def test_quarantined_swipe_keeps_raw_text_and_is_accepted_once_when_corrected(
    spark, tmp_path
):
    identity_df = make_records_df(
        spark, "identity_map", [{"guid": "A", "student_id": 1}]
    )
    job = ingest.SwipeIngest(spark, str(tmp_path / "job"), identity_df)
    input_dir = tmp_path / "inbox"

    def make_swipe(swipe_id, guid="A", day="2023-03-01"):
        return {
            "swipe_id": swipe_id,
            "guid": guid,
            "swipe_date": day,
            "swipe_time": "8:15:00",
        }

    def collect_outputs():
        accepted = sorted(
            (row["swipe_id"], row["swiped_at"]) for row in rows_of(job.accepted())
        )
        return accepted, sorted(
            map(
                tuple,
                job.quarantine().select("swipe_id", "swipe_date", "outcome").collect(),
            )
        )

    swiped_at = datetime(2023, 3, 1, 8, 15)
    write_and_process_batch(
        job,
        input_dir,
        "swipes",
        [make_swipe(1), make_swipe(2, day="01.03.2023"), make_swipe(3, "B", None)],
    )
    assert collect_outputs() == (
        [(1, swiped_at)],
        [(2, "01.03.2023", "bad_date"), (3, None, "bad_date")],
    )
    corrections = [
        (1, "2000-01-01"),
        (2, "2023-03-01"),
        (2, "2023-03-01"),
        (3, "2023-03-01"),
        (9, None),
    ]
    for _ in range(2):
        job.replay(
            create_local_dataframe(
                spark, corrections, "swipe_id long, swipe_date string"
            )
        )
        assert collect_outputs() == (
            [(1, swiped_at), (2, swiped_at)],
            [(3, "2023-03-01", "unmapped")],
        )
    write_and_process_batch(job, input_dir, "swipes", [make_swipe(4)])
    job.compact()
    job.replay(create_local_dataframe(spark, [(3, "a")], "swipe_id long, guid string"))
    assert collect_outputs() == (
        [(swipe_id, swiped_at) for swipe_id in (1, 2, 3, 4)],
        [],
    )
    assert {row["guid"] for row in rows_of(job.quarantine_history())} == {"A", "B"}


def test_absence_alert_is_opened_extended_closed_and_retracted(spark, tmp_path):
    job = campus.AbsenceAlerts(
        spark,
        str(tmp_path / "job"),
        make_records_df(spark, "identity_map", [{"guid": "A", "student_id": 1}]),
    )
    steps = [
        ([("a", "01"), ("staff", "15")], []),
        ([("staff", "16")], [(False, 15)]),
        ([("staff", "25")], [(False, 24)]),
        ([("a", "20")], [(True, 19)]),
        ([("a", "10")], []),
    ]
    for swipes, expected in steps:
        rows = [{"guid": guid, "swipe_date": f"2023-03-{day}"} for guid, day in swipes]
        alerts = rows_of(
            write_and_process_batch(job, tmp_path / "inbox", "swipes", rows)
        )
        assert [
            (alert["returned_on"] is not None, alert["gap_days"]) for alert in alerts
        ] == expected


def test_late_swipe_merges_sessions_without_reading_stored_sessions(
    spark, tmp_path, monkeypatch
):
    job = campus.CampusSessions(spark, str(tmp_path / "job"))
    read_calls = []
    original_read = VersionedTable._read
    monkeypatch.setattr(
        VersionedTable,
        "_read",
        lambda *args: read_calls.append(1) or original_read(*args),
    )
    # 2:30 falls in a daylight saving gap on this date in the Spark session time zone.
    steps = [
        ([], []),
        (["2:30", "10:30"], [(2, 2, 1), (10, 10, 1)]),
        (["6:30", "6:30"], [(2, 10, 4)]),
    ]
    for times, expected in steps:
        rows = [
            {"guid": "A", "swipe_date": "2023-03-12", "swipe_time": f"{time}:00"}
            for time in times
        ]
        sessions = rows_of(
            write_and_process_batch(job, tmp_path / "inbox", "swipes", rows)
        )
        assert (
            sorted(
                (row["first_at"].hour, row["last_at"].hour, row["swipe_count"])
                for row in sessions
            )
            == expected
        )
    assert len(read_calls) == len(steps)


def test_workbook_ingest_deduplicates_results(spark, medium_dir, tmp_path, feed):
    file_ids_by_result = defaultdict(list)
    for row in rows_of(ingest_assessment_workbooks(spark, medium_dir)):
        file_ids_by_result[tuple(row[name] for name in RESULT_COLUMNS)].append(
            row["file_id"]
        )
    expected = [
        dict(
            zip(RESULT_COLUMNS, result),
            first_file_id=min(file_ids),
            files=len(set(file_ids)),
            copies=len(file_ids),
        )
        for result, file_ids in file_ids_by_result.items()
    ]
    files = pq.read_table(f"{medium_dir}/export_files.parquet").to_pylist()
    job = ingest.WorkbookIngest(spark, str(tmp_path / "job"))
    assert_same_rows(feed(job, "export_files", files), expected)
    corrupt_files = [
        file
        for file in files
        if file["folder"] == "assessments"
        and not zipfile.is_zipfile(io.BytesIO(file["content"]))
    ]
    assert_same_rows(job.quarantine.read().drop("problem"), corrupt_files)


def test_streaming_scores_match_batch_scores(spark, odd_dir, tmp_path, feed):
    features_df = materialize(
        assign_pooled_model(build_family_table(spark, odd_dir, STATIC))
    )
    models = fit_models(features_df, ModelSettings(rounds=2), str(tmp_path / "model"))
    job = features.DropoutScoring(
        spark,
        str(tmp_path / "job"),
        *read_sources_as_list(spark, odd_dir, "admissions"),
        models,
    )
    assert_same_rows(
        feed(job, "targets", generate_edge_case_tables()["targets"]),
        models.score(features_df, ["cohort", "is_dropout"]).drop("model"),
    )
