"""Model tests on synthetic data where a numeric, a categorical and a text feature each affect dropout risk."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwatch.features.movement import COUNT_FEATURES
from termwatch.models import boosting, calibration, experiments, explaining, segments
from termwatch.models.boosting import fit_models
from termwatch.models.linear import PENALTY, fit_logistic_baseline
from termwatch.models.saved import ModelSet
from termwatch.models.settings import ModelSettings
from termwatch.models.train_sets import (
    POOLED_MODEL_NAME,
    assign_cohort_models,
    assign_pooled_model,
)
from termwatch.operators.splitting import select_split
from termwatch.session import materialize, create_local_dataframe
from tests.support import assert_same_rows, roc_auc, rows_of

SETTINGS = ModelSettings(rounds=4, depth=3)
SCHEMA = """
    target_id long, cohort string, student_id long, end_date timestamp_ntz, is_dropout int,
    gpa double, constant int, `odd.name` boolean, edu_year int, level string, nickname string, events string
"""


@pytest.fixture(scope="module")
def features(spark):
    rng, rows = random.Random(8), []
    for cohort, year, size in [
        ("early", 2021, 500),
        ("поздний", 2022, 500),
        ("open", 2023, 60),
        ("stayers", 2024, 5),
    ]:
        for student_id in range(size):
            gpa = rng.uniform(2, 5)
            level = rng.choice(["a", "b", None])
            warned = rng.random() < 0.3
            log_odds = 2 * (3 - gpa) + 2 * (level == "b") + 3 * warned - 2
            label = {"open": None, "stayers": 0}.get(
                cohort, int(rng.random() < 1 / (1 + math.exp(-log_odds)))
            )
            gpa = {1: None, 2: float("nan"), 3: float("inf")}.get(student_id, gpa)
            events = (
                f"order{len(rows)} warned"
                if warned
                else rng.choice([None, "", "enrolled"])
            )
            feature_values = (
                gpa,
                7,
                student_id % 2 == 0,
                student_id % 4,
                level,
                f"unique{len(rows)}",
                events,
            )
            rows.append(
                (
                    len(rows),
                    cohort,
                    student_id,
                    datetime(year, 7, 1),
                    None if student_id == 9 else label,
                    *feature_values,
                )
            )
    return materialize(create_local_dataframe(spark, rows, SCHEMA).coalesce(2))


@pytest.fixture(scope="module")
def fitted(spark, features, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    _, df = experiments.fit_cohort_models(features, SETTINGS, path, with_curves=True)
    models = ModelSet.load(spark, path)
    return models, df, rows_of(models.score(df, ["is_dropout", "split"]))


def load_saved_trees(spark, path, model_name):
    return rows_of(
        ModelSet.load(spark, str(path)).trees().filter(F.col("model") == model_name)
    )


def loss(row):
    return -math.log(
        row["probability"] if row["is_dropout"] else 1 - row["probability"]
    )


def is_right(row):
    return (row["probability"] > 0.5) == row["is_dropout"]


def filter_labeled_rows(rows, **filters):
    return [
        row
        for row in rows
        if row["is_dropout"] is not None and filters.items() <= row.items()
    ]


def test_trained_models_score_all_rows_and_generalize_to_test_split(fitted):
    models, _, scores = fitted
    outcomes = {
        row["model"]: (row["status"], row["rounds"]) for row in rows_of(models.outcomes)
    }
    assert outcomes == {
        "early": ("trained", 4),
        "поздний": ("trained", 4),
        "open": ("skipped", None),
        "stayers": ("failed", None),
    }
    assert sorted(row["target_id"] for row in scores) == list(range(1_000))
    assert roc_auc(filter_labeled_rows(scores, split="test")) > 0.8
    # A categorical feature with a unique value per row must not cause target leakage.
    assert roc_auc(filter_labeled_rows(scores, split="train")) < 0.97


def test_rare_tokens_and_categories_are_predictive_and_unique_values_do_not_leak(
    spark, tmp_path
):
    rng, rows = random.Random(9), []
    for target_id in range(3_000):
        cohort = ("word", "category", "unique")[target_id % 3]
        group = target_id % 100
        label = rng.randrange(2)
        tokens = [f"common{index}" for index in range(100) if rng.random() < 0.8]
        values_by_cohort = {
            "word": (
                label,
                None,
                " ".join([*tokens, f"rare{label}-{rng.randrange(10)}"]),
            ),
            "category": (group % 2, f"group{group}", " ".join(tokens)),
            "unique": (label, f"own{target_id}", f"own{target_id}"),
        }
        rows.append((target_id, cohort, *values_by_cohort[cohort]))
    df = create_local_dataframe(
        spark,
        rows,
        "target_id long, cohort string, is_dropout int, level string, events string",
    )
    scores = rows_of(
        experiments.score_cohort_splits(
            materialize(df.coalesce(2)), SETTINGS, str(tmp_path)
        )
    )
    assert roc_auc(filter_labeled_rows(scores, cohort="word", split="test")) > 0.9
    assert roc_auc(filter_labeled_rows(scores, cohort="category", split="test")) > 0.9
    assert roc_auc(filter_labeled_rows(scores, cohort="unique", split="train")) == 0.5


def test_scores_are_independent_of_models_per_group(fitted, tmp_path):
    _, df, scores = fitted
    ungrouped_models = fit_models(
        select_split(df, "train"), replace(SETTINGS, models_per_group=1), str(tmp_path)
    )
    assert_same_rows(ungrouped_models.score(df, ["is_dropout", "split"]), scores)


def test_model_excludes_constant_and_uninformative_features(fitted):
    models, _, _ = fitted
    slots = models.encoder.inputs.slots
    used_columns = {
        name
        for slot_index in models.train_set("early").used_slots
        for name in slots[slot_index].columns
    }
    assert used_columns == {"gpa", "odd.name", "level", "events"}


def test_model_is_independent_of_test_labels_and_partitioning(spark, fitted, tmp_path):
    _, df, scores = fitted
    label = F.col("is_dropout")
    flipped_df = df.withColumn(
        "is_dropout", F.when(F.col("split") == "test", 1 - label).otherwise(label)
    )
    models, refit_df = experiments.fit_cohort_models(
        flipped_df.drop("split", "model").repartition(3), SETTINGS, str(tmp_path)
    )
    expected = [
        {name: row[name] for name in ("target_id", "model", "probability")}
        for row in scores
    ]
    assert_same_rows(models.score(refit_df), expected)


def test_training_loss_decreases_and_final_metrics_match_reloaded_model(fitted):
    models, _, scores = fitted
    curve = rows_of(
        models.training_curves().filter("model = 'поздний'").orderBy("iteration")
    )
    rows_by_class = [
        filter_labeled_rows(scores, model="поздний", split="train", is_dropout=label)
        for label in (0, 1)
    ]
    assert [point["iteration"] for point in curve] == [0, 1, 2, 3]
    assert curve[-1]["logloss"] < curve[0]["logloss"] < math.log(2)
    assert curve[-1]["logloss"] == pytest.approx(
        fmean(fmean(map(loss, rows)) for rows in rows_by_class)
    )
    assert curve[-1]["accuracy"] == pytest.approx(
        fmean(fmean(map(is_right, rows)) for rows in rows_by_class)
    )
    (curve_path,) = Path(models.folder_of(models.train_set("early"))).glob("*.tsv")
    assert curve_path.read_text().startswith("iteration\taccuracy\tlogloss\n0\t")


def test_truncated_model_metrics_match_evaluation_curve(spark, fitted, tmp_path):
    models, df, _ = fitted
    test_df = select_split(df, "test").dropna(subset=["is_dropout"])
    (point,) = rows_of(
        models.curves_on(test_df, "is_dropout").filter(
            "model = 'early' AND iteration = 1"
        )
    )
    models.cut(
        create_local_dataframe(spark, [("early", 2)], "model string, rounds int"),
        str(tmp_path),
    )
    scores = filter_labeled_rows(
        rows_of(ModelSet.load(spark, str(tmp_path)).score(test_df, ["is_dropout"])),
        model="early",
    )
    assert (fmean(map(loss, scores)), fmean(map(is_right, scores))) == pytest.approx(
        (point["logloss"], point["accuracy"])
    )


def test_permutation_importance_identifies_informative_features(fitted):
    models, df, scores = fitted
    importance = rows_of(
        explaining.permutation_importance(
            models, select_split(df, "test"), SETTINGS
        ).filter("model = 'early'")
    )
    by_feature = {row["feature"]: row for row in importance}
    assert sorted(row["importance_rank"] for row in importance) == list(range(1, 8))
    assert {
        by_feature["gpa"]["importance_rank"],
        by_feature["events"]["importance_rank"],
    } <= {1, 2, 3}
    assert (
        by_feature["constant"]["shuffled_logloss"]
        == by_feature["constant"]["base_logloss"]
    )
    assert by_feature["gpa"]["base_logloss"] == pytest.approx(
        fmean(map(loss, filter_labeled_rows(scores, model="early", split="test")))
    )


def test_feature_contributions_sum_to_predicted_log_odds(fitted):
    models, df, scores = fitted
    explanations = defaultdict(list)
    for row in rows_of(explaining.explain_scores(models, df).orderBy("influence_rank")):
        explanations[row["target_id"]].append(row)
    for score in scores:
        contributions = [
            row["contribution"] for row in explanations[score["target_id"]]
        ]
        log_odds = explanations[score["target_id"]][0]["base_log_odds"] + sum(
            contributions
        )
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(score["probability"])
        assert list(map(abs, contributions)) == sorted(
            map(abs, contributions), reverse=True
        )
    warned_rows = [
        row
        for rows in explanations.values()
        for row in rows
        if "warned" in (row["value"] or "")
    ]
    assert fmean(row["direction"] == "up" for row in warned_rows) > 0.9


def test_failed_fit_does_not_abort_other_models(features, tmp_path, monkeypatch):
    original_boost = boosting.boost

    def fail_for_early_cohort(vectors, group, *args):
        if any(train_set.name == "early" for train_set in group):
            raise OSError("a failure made up for the test")
        return original_boost(vectors, group, *args)

    monkeypatch.setattr(boosting, "boost", fail_for_early_cohort)
    numeric_df = assign_cohort_models(
        features.select("target_id", "cohort", "is_dropout", "gpa")
    )
    models = fit_models(
        numeric_df, replace(SETTINGS, rounds=1), str(tmp_path), with_curves=True
    )
    assert [
        row["model"] for row in rows_of(models.outcomes) if row["status"] == "trained"
    ] == ["поздний"]
    with pytest.raises(RuntimeError, match="made up"):
        models.raise_on_error()


def test_each_group_is_split_fitted_and_reported_independently(features, tmp_path):
    df = features.withColumn(
        "level", F.when(F.col("target_id") == 0, "null").otherwise(F.col("level"))
    )
    scores, report = map(
        rows_of,
        experiments.fit_and_score_by_group(
            df, ["cohort", "level"], SETTINGS, str(tmp_path)
        ),
    )
    outcomes = {(row["cohort"], row["level"]): row for row in report}
    assert sorted(row["target_id"] for row in scores) == list(range(features.count()))
    assert (outcomes["early", "null"]["reason"], outcomes["early", None]["rounds"]) == (
        "too small to split",
        4,
    )
    for key, outcome in outcomes.items():
        group_rows = [row for row in scores if (row["cohort"], row["level"]) == key]
        test_size = math.ceil(len(group_rows) / 5)
        split_sizes = (
            {"test": test_size, "train": len(group_rows) - test_size}
            if len(group_rows) > 1
            else {None: 1}
        )
        has_both_classes = (
            len(
                {
                    row["is_dropout"]
                    for row in filter_labeled_rows(group_rows, split="train")
                }
            )
            == 2
        )
        assert (
            Counter(row["split"] for row in group_rows) == split_sizes
            and (outcome["status"] == "trained") == has_both_classes
        )
        assert {
            (row["set_rows"], row["probability"] is not None) for row in group_rows
        } == {(len(group_rows), has_both_classes)}


def test_calibration_is_monotonic_and_corrects_mean_bias(spark, features, tmp_path):
    df = features.withColumn("department", F.col("level"))
    scores = rows_of(
        calibration.score_calibrated(df, SETTINGS, str(tmp_path)).orderBy("score")
    )
    student_splits = {(row["student_id"], row["split"]) for row in scores}
    assert Counter(split for _, split in student_splits) == {
        "train": 300,
        "calibration": 100,
        "test": 100,
    }
    assert [row["probability"] for row in scores] == sorted(
        row["probability"] for row in scores
    )
    for split, tolerance in (("calibration", 1e-9), ("test", 0.06)):
        assert (
            abs(
                fmean(
                    row["probability"] - row["is_dropout"]
                    for row in filter_labeled_rows(scores, split=split)
                )
            )
            < tolerance
        )

    loaded_calibration = calibration.Calibration.load(
        ModelSet.load(spark, str(tmp_path))
    )
    calibrated_df = loaded_calibration.apply(
        create_local_dataframe(
            spark, [(row["score"],) for row in scores], "score double"
        )
    )
    assert_same_rows(
        calibrated_df,
        [{name: row[name] for name in ("score", "probability")} for row in scores],
    )


@pytest.mark.parametrize("kept", ["cohort = 'stayers'", "student_id < 4"])
def test_calibration_requires_both_classes_in_train_and_calibration_splits(
    features, tmp_path, kept
):
    df = features.filter(kept).withColumn("department", F.col("level"))
    assert calibration.forecast_dropouts(
        calibration.score_calibrated(df, SETTINGS, str(tmp_path))
    ).isEmpty()


def test_training_set_without_label_column_is_skipped(features, tmp_path):
    df = assign_pooled_model(features.drop("is_dropout"))
    models = fit_models(df, SETTINGS, str(tmp_path))
    assert [row["status"] for row in rows_of(models.outcomes)] == ["skipped"]
    assert (
        models.score(df).count() == explaining.explain_scores(models, df).count() == 0
    )


def test_students_do_not_overlap_across_splits(features, tmp_path):
    scores = rows_of(
        experiments.score_unseen_students(features, SETTINGS, str(tmp_path))
    )
    student_splits = {(row["student_id"], row["split"]) for row in scores}
    assert Counter(split for _, split in student_splits) == {"train": 400, "test": 100}
    assert len(scores) == features.count()
    assert roc_auc(filter_labeled_rows(scores, split="test")) > 0.8


def test_backtest_trains_only_on_earlier_cohorts(features, tmp_path):
    targets_df = features.withColumn("start_date", F.expr("end_date - INTERVAL 1 YEAR"))
    scores = rows_of(
        experiments.backtest(
            targets_df, features, replace(SETTINGS, models_per_group=3), str(tmp_path)
        )
    )
    score_counts = Counter((row["cohort"], row["past_rows"]) for row in scores)
    assert score_counts == {
        ("поздний", 499): 500,
        ("open", 998): 60,
        ("stayers", 998): 5,
    }
    assert roc_auc(filter_labeled_rows(scores, cohort="поздний")) > 0.8


def test_round_selection_saves_model_at_best_iteration(spark, features, tmp_path):
    curve = rows_of(
        experiments.select_rounds(
            features.filter("cohort <> 'early'"), SETTINGS, str(tmp_path)
        )
    )
    best = min(curve, key=lambda point: (-point["accuracy"], point["iteration"]))
    assert [point for point in curve if point["is_best"]] == [best]
    assert (len(curve), best["validation_rows"]) == (4, 100)
    assert len(load_saved_trees(spark, tmp_path, "поздний")) == best["iteration"] + 1


def test_hyperparameter_tuning_selects_deeper_trees(spark, features, tmp_path):
    results = rows_of(
        experiments.tune_hyperparameters(
            features, replace(SETTINGS, rounds=1), str(tmp_path), (1, 4), (0.1,)
        ).orderBy("depth")
    )
    assert [(row["depth"], row["scored_rows"], row["is_best"]) for row in results] == [
        (1, 1_003, False),
        (4, 1_003, True),
    ]
    assert results[1]["mean_auc"] >= results[1]["min_auc"] > 0.8
    assert [
        len(tree["slots"])
        for tree in load_saved_trees(spark, tmp_path, POOLED_MODEL_NAME)
    ] == [4]


def test_select_top_at_risk_ranks_by_probability_then_id(spark):
    rows = [(i, "c", None, i, min(i, 3) / 10) for i in range(6)] + [
        (9, "c", "law", 9, 0.1)
    ]
    scores_df = create_local_dataframe(
        spark,
        rows,
        "target_id long, cohort string, department string, student_id long, probability double",
    )
    rankings = {
        row["target_id"]: (row["risk_rank"], row["candidates"])
        for row in rows_of(explaining.select_top_at_risk(scores_df, 2))
    }
    assert rankings == {3: (1, 6), 4: (2, 6), 9: (1, 1)}


def test_logistic_baseline_matches_newton_method_solution(features):
    df = assign_cohort_models(features.filter("student_id NOT IN (2, 3)"))
    feature_columns = ["gpa", "edu_year", "constant"]
    coefficients = {
        (row["model"], row["term"]): row["coefficient"]
        for row in rows_of(fit_logistic_baseline(df, feature_columns))
    }
    assert {model for model, _ in coefficients} == {"early", "поздний"}

    train_rows = filter_labeled_rows(rows_of(df), cohort="early")
    x = np.array(
        [[1, *(row[name] or 0 for name in feature_columns)] for row in train_rows],
        float,
    )
    y = np.array([row["is_dropout"] for row in train_rows])
    weights = 0.5 / np.bincount(y)[y]
    ridge = 2 * PENALTY * np.diag([0, 1, 1, 1])
    beta = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + ridge,
            x.T @ (weights * (p - y)) + ridge @ beta,
        )
    assert [
        coefficients["early", term] for term in ["intercept", *feature_columns]
    ] == pytest.approx(beta, abs=1e-5)


def make_presence_df(spark, counts):
    rows = [(target_id, "c", *point) for target_id, point in enumerate(counts)]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(
            [
                "target_id long, cohort string",
                *(f"{name} long" for name in COUNT_FEATURES),
            ]
        ),
    )


def test_segmentation_recovers_known_clusters_and_is_deterministic(spark):
    rng = random.Random(6)
    expected_segments = [
        segment
        for segment, size in enumerate([60, 50, 40, 30, 20])
        for _ in range(size)
    ]
    presence_df = make_presence_df(
        spark,
        [
            [rng.randrange(5) + 50 * (axis == segment) for axis in range(6)]
            for segment in expected_segments
        ],
    )
    segments_df, centroids_df = segments.find_segments(presence_df)
    rows = rows_of(segments_df.orderBy("target_id"))
    assert [row["segment"] for row in rows] == expected_segments
    points = np.array(
        [[row[column] for column in segments.SHARE_COLUMNS] for row in rows[:60]]
    )
    assert [row["distance"] for row in rows[:60]] == pytest.approx(
        np.linalg.norm(points - points.mean(axis=0), axis=1)
    )
    assert [row["observations"] for row in rows_of(centroids_df)] == [
        60,
        50,
        40,
        30,
        20,
    ]
    assert_same_rows(segments.find_segments(presence_df.repartition(3))[0], rows)


@pytest.mark.parametrize(
    ("first_counts", "expected"),
    [([], []), ([1, 1], [0, 0]), ([1, 2, 2, 3], [1, 0, 0, 2])],
)
def test_fewer_distinct_points_than_clusters_yields_one_segment_per_point(
    spark, first_counts, expected
):
    segments_df, _ = segments.find_segments(
        make_presence_df(spark, [(count, 1, 0, 0, 0, 0) for count in first_counts])
    )
    assert [
        row["segment"] for row in rows_of(segments_df.orderBy("target_id"))
    ] == expected


def test_empty_clusters_are_repopulated(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_cluster", lambda df, *_: df.withColumn("prediction", F.lit(0))
    )
    segments_df, _ = segments.find_segments(
        make_presence_df(spark, [(count, 1, 0, 0, 0, 0) for count in range(9)]),
        segments=3,
    )
    assert {row["segment"] for row in rows_of(segments_df)} == {0, 1, 2}
