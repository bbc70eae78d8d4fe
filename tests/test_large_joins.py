"""Joins of tables that grow with the data, on rows that are made up for the test."""

import re
from datetime import datetime

from termwatch.features.static import static_features
from termwatch.models.settings import ModelSettings
from termwatch.models.vectors import TargetEncoder
from termwatch.operators.point_in_time import WINDOW_KEY, assemble_features
from termwatch.session import materialize, create_local_dataframe
from tests.support import make_records_df

TERM = {
    "cohort": "spring",
    "global_start_date": datetime(2023, 2, 1),
    "end_date": datetime(2023, 7, 1),
}


def get_broadcast_join_keys(df, capsys):
    """Return the join keys of the broadcast hash joins in the physical plan of ``df``."""
    df.explain()
    joins = re.findall(r"BroadcastHashJoin.*", capsys.readouterr().out)
    return set(re.findall(r"(\w+)#", " ".join(joins)))


def test_target_encoding_does_not_broadcast_input_rows_despite_small_files(
    spark, tmp_path, capsys
):
    schema = "target_id long, model string, is_dropout int, gpa double, level string"
    df = materialize(
        create_local_dataframe(
            spark, [(n, "m", n % 2, 3.5, "ab"[n % 2]) for n in range(40)], schema
        )
    )
    vectors_df = TargetEncoder.fit(
        df, ModelSettings(), str(tmp_path / "encodings")
    ).encode(df)
    assert "target_id" not in get_broadcast_join_keys(vectors_df, capsys)
    assert sorted(row.target_id for row in vectors_df.collect()) == list(range(40))


def test_assemble_features_does_not_broadcast_targets_or_features(spark, capsys):
    targets_df = materialize(
        make_records_df(
            spark,
            "targets",
            [{"target_id": n, "student_id": n % 5, **TERM} for n in range(10)],
        )
    )
    assembled_df = assemble_features(
        targets_df, materialize(targets_df.groupBy(*WINDOW_KEY).count())
    )
    assert not get_broadcast_join_keys(assembled_df, capsys)
    assert [row["count"] for row in assembled_df.collect()] == [2] * 10


def test_static_features_does_not_broadcast_cutoffs_or_applications(spark, capsys):
    targets_df = make_records_df(
        spark, "targets", [{"target_id": 0, "student_id": 1, **TERM}]
    )
    application = {
        "admission_id": 0,
        "student_id": 1,
        "enrolled": "Да",
        "office_enrollment_date": "01.08.2022",
    }
    features_df = static_features(
        materialize(targets_df),
        materialize(make_records_df(spark, "admissions", [application])),
    )
    assert not get_broadcast_join_keys(features_df, capsys)
    assert [row.num_times_enrolled for row in features_df.collect()] == [1]
