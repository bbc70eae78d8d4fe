"""Tests for the built-in model and stage jobs on the sample tables, mostly with few boosting iterations."""

import math
from collections import Counter
from statistics import fmean, pvariance

import pytest

from termwatch.plans import modelling, sql, streams
from termwatch.plans.ingest import ingest_cohort_files
from tests.support import roc_auc, rows_of, run_sql, session_settings


@pytest.fixture
def run(spark, medium_dir):
    def run_job(job, expected_schema, *key_columns, data_dir=medium_dir, rounds=5):
        with session_settings(spark, {modelling.ROUNDS_SETTING: rounds}):
            result_df = job(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
            expected_schema.split()
        )
        rows = rows_of(result_df)
        assert (
            len({tuple(row[name] for name in key_columns) for row in rows})
            == len(rows)
            > 0
        )
        return rows

    return run_job


def get_cohort_sizes(data_dir, feature_family):
    return Counter(
        row["cohort"]
        for row in run_sql(data_dir, sql.build_query(f"{feature_family}_features"))
    )


class StopAfterSettings(Exception):
    """Raised to abort a job once its settings have been captured."""


def test_cohort_models_have_exact_split_sizes_and_meet_auc_threshold(run, medium_dir):
    schema = "target_id bigint, cohort string, is_dropout int, split string, probability double, prediction int"
    rows = run(modelling.static_dropout_model, schema, "target_id")
    cohort_sizes = get_cohort_sizes(medium_dir, "static")
    for (cohort, split), count in Counter(
        (row["cohort"], row["split"]) for row in rows
    ).items():
        test_size = math.ceil(cohort_sizes[cohort] / 5)
        assert count == (
            test_size if split == "test" else cohort_sizes[cohort] - test_size
        )
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in rows)
    assert (
        min(
            roc_auc([row for row in rows if row["split"] == split])
            for split in ("train", "test")
        )
        >= 0.65
    )


def test_feature_importance_ranks_all_37_features(run):
    schema = "cohort string, feature string, base_logloss double, shuffled_logloss double, importance_rank int"
    rows = run(modelling.feature_importance, schema, "cohort", "feature")
    cohorts = {row["cohort"] for row in rows}
    assert Counter(row["importance_rank"] for row in rows) == dict.fromkeys(
        range(1, 38), len(cohorts)
    )


def test_department_models_fit_small_training_sets(run, large_dir):
    schema = """
        target_id bigint, cohort string, department string, is_dropout int, set_rows bigint, split string,
        probability double
    """
    rows = run(
        modelling.department_dropout_models,
        schema,
        "target_id",
        data_dir=large_dir,
        rounds=1000,
    )
    scored_rows = [row for row in rows if row["probability"] is not None]
    assert len(rows) == get_cohort_sizes(large_dir, "attestation").total()
    assert (
        roc_auc(
            [
                row
                for row in scored_rows
                if row["split"] == "train" and row["set_rows"] < 100
            ]
        )
        >= 0.9
    )
    assert roc_auc([row for row in scored_rows if row["split"] == "test"]) >= 0.7


def test_forecast_is_calibrated_for_unseen_students(run, large_dir):
    schema = """
        target_id bigint, cohort string, department string, student_id bigint, is_dropout int, split string,
        score double, probability double, expected_dropouts double
    """
    rows = run(
        modelling.calibrated_dropout_forecast,
        schema,
        "target_id",
        data_dir=large_dir,
        rounds=100,
    )
    test_rows = [
        row for row in rows if row["split"] == "test" and row["is_dropout"] in (0, 1)
    ]
    errors = [row["probability"] - row["is_dropout"] for row in test_rows]
    assert (
        abs(fmean(errors))
        < 0.03
        < fmean(row["score"] - row["is_dropout"] for row in test_rows)
    )
    assert fmean(error**2 for error in errors) < 0.85 * pvariance(
        row["is_dropout"] for row in test_rows
    )
    probability_sums = Counter()
    for row in rows:
        probability_sums[row["cohort"], row["department"]] += row["probability"]
    assert all(
        row["expected_dropouts"]
        == pytest.approx(probability_sums[row["cohort"], row["department"]])
        for row in rows
    )


def test_streaming_scores_cover_all_rows_and_match_batch_scores(run, medium_dir):
    schema = "target_id bigint, cohort string, is_dropout int, probability double, batch_probability double"
    rows = run(streams.stream_dropout_scoring, schema, "target_id")
    assert len(rows) == get_cohort_sizes(medium_dir, "static").total()
    assert all(row["probability"] == row["batch_probability"] for row in rows)
    assert roc_auc(rows) >= 0.65
