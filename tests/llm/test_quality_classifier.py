"""Tests for the quality classifier. The low-quality texts and their sources are synthetic."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwatch.llm import jobs
from termwatch.llm.calibration import fit_calibration
from termwatch.llm.logistic import FeatureMatrix, fit_calibrated
from termwatch.llm.quality_classifier import (
    VIEWS,
    CoTrainingSettings,
    extract_document_views,
    fit_quality_model,
    score_quality,
    with_quality_scores,
)
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    assert_only_column_added,
    index_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of

FAST_CO_TRAINING = CoTrainingSettings(
    metadata_columns=("source",), exchanges=1, confidence=0.9
)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int").coalesce(1)


def test_calibration_recovers_true_log_odds(spark):
    rng = random.Random(1)
    margins = [rng.uniform(-10, 10) for _ in range(4_000)]
    rows = [
        (margin, int(rng.random() < 1 / (1 + math.exp(1 - 0.4 * margin))))
        for margin in margins
    ]
    calibration = fit_calibration(
        create_local_dataframe(spark, rows, "margin double, label int")
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.4, -1), rel=0.12
    )
    # The strong L2 penalty shrinks the weights, so calibration has to rescale them.
    features = FeatureMatrix.of_numbers(np.array(margins)[:, None])
    model = fit_calibrated(
        features, np.array(rows)[:, 1].astype(int), np.arange(4_000) > 200, 10
    )
    assert (model.weights[0], model.intercept) == pytest.approx((0.4, -1), rel=0.12)


def test_content_view_learns_from_metadata_pseudo_labels(spark):
    # Labelled negatives are uppercase. Unlabelled negatives are digit-heavy, so only the shared source identifies them.
    vowels_to_digits = str.maketrans("aeiou", "43105")
    rows = [(n, generate_text(n), "library") for n in range(200)] + [
        (n, generate_text(n).upper(), "mill") for n in range(200, 260)
    ]
    rows += [
        (n, generate_text(n).translate(vowels_to_digits), "mill")
        for n in range(300, 400)
    ]
    rows += [(999, generate_text(999).translate(vowels_to_digits), "elsewhere")] + [
        (*row, None) for row in make_edge_case_rows()[-4:]
    ]
    rows += [(1_000, None, None), (1_001, "", "library"), (1_001, "", "library")]
    docs = with_clashing_columns(
        create_local_dataframe(
            spark, rows, "doc_id long, text string, source string"
        ).coalesce(2)
    )
    labels_df = labels(
        spark,
        [(n, 1) for n in range(10, 70)]
        + [(n, 0) for n in range(200, 260)]
        + [(999, None)],
    )

    baseline_rows, co_trained_rows = (
        rows_of(score_quality(docs, labels_df, replace(FAST_CO_TRAINING, exchanges=n)))
        for n in (0, 1)
    )
    assert sorted(map(repr, (row["doc_id"] for row in co_trained_rows))) == sorted(
        repr(row[0]) for row in rows
    )
    assert all(
        0 <= row[name] <= 1
        for row in co_trained_rows
        for name in ("score", "content_score", "metadata_score")
    )
    baseline_by_id, co_trained_by_id = (
        {row["doc_id"]: row for row in scores}
        for scores in (baseline_rows, co_trained_rows)
    )
    assert (
        co_trained_by_id[999]["content_score"]
        < 0.2
        < baseline_by_id[999]["content_score"]
    )
    assert all(co_trained_by_id[n]["score"] > 0.5 for n in range(70, 200))
    assert all(co_trained_by_id[n]["score"] < 0.5 for n in range(300, 400))


def generate_text_for_label(seed, label):
    """Generate 100 random six-letter words, five of them from a label-specific vocabulary."""
    rng = random.Random(seed)
    word_ids = rng.choices(range(5_000), k=95) + rng.choices(
        range(6_000 + label, 6_200, 2), k=5
    )
    return " ".join(
        "".join(random.Random(word_id).choices("abcdefghijklmnop", k=6))
        for word_id in word_ids
    )


def test_learns_from_word_features_alone(spark):
    docs = documents(
        spark, [(n, generate_text_for_label(n, n % 2)) for n in range(2_000)]
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(1_500)])
    scores = index_by_id(
        score_quality(docs, labels_df, CoTrainingSettings(metadata_columns=()))
    )
    assert (
        np.mean([(scores[n]["score"] >= 0.5) == n % 2 for n in range(1_500, 2_000)])
        > 0.95
    )


def reference_margins(numeric_features, word_features, targets, is_train, penalty):
    """Fit a dense logistic regression with Newton's method and return the margin for every row."""
    numeric_features = numeric_features[
        :, np.ptp(numeric_features[is_train], axis=0) > 0
    ]
    x = np.column_stack(
        [
            np.ones(len(targets)),
            (numeric_features - numeric_features[is_train].mean(0))
            / numeric_features[is_train].std(0),
            word_features,
        ]
    )
    ridge = np.diag([0, *[penalty * is_train.sum()] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (is_train * (p - targets)) + ridge @ weights
        weights -= np.linalg.solve((x.T * is_train * p * (1 - p)) @ x + ridge, gradient)
    return x @ weights


def test_scores_match_reference_co_training(spark):
    rng = random.Random(4)
    true_labels = np.arange(300) % 2
    texts = [
        generate_text(n, 30) + " cheap" * (n % 2 == 0 and n % 7 > 0) for n in range(300)
    ]
    rows = [
        (n, text, f"site{(n + (rng.random() < 0.1)) % 2}")
        for n, text in enumerate(texts)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    settings = replace(FAST_CO_TRAINING, confidence=0.8)
    calibration_condition = (
        F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    )
    views = rows_of(
        extract_document_views(docs, ["source"])
        .withColumn("held_back", calibration_condition)
        .orderBy("doc_id")
    )
    is_labelled = np.arange(300) < 120
    is_calibration = is_labelled & [row["held_back"] for row in views]
    n_negative, n_positive = np.bincount(true_labels[is_calibration])

    def compute_log_odds(view, targets, has_target):
        slots = sorted({slot for row in views for slot in row[view]["slots"]})
        word_features = np.array(
            [
                np.isin(slots, row[view]["slots"]) * 10 / len(row[view]["slots"]) ** 0.5
                for row in views
            ]
        )
        numeric_features = np.array([row[view]["numbers"] for row in views], float)
        margins = reference_margins(
            numeric_features,
            word_features,
            targets,
            has_target & ~is_calibration,
            settings.regularisation,
        )
        smoothed_targets = np.where(
            true_labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        return reference_margins(
            margins[:, None],
            word_features[:, :0],
            smoothed_targets,
            is_calibration,
            1e-4,
        )

    initial_log_odds = [
        compute_log_odds(view, true_labels, is_labelled) for view in VIEWS
    ]
    confidence_masks = [
        ~is_labelled & (abs(log_odds) >= math.log(4)) for log_odds in initial_log_odds
    ]
    assert all(0 < is_confident.sum() for is_confident in confidence_masks)
    co_trained_log_odds = [
        compute_log_odds(
            view,
            np.where(is_labelled, true_labels, log_odds > 0),
            is_labelled | is_confident,
        )
        for view, log_odds, is_confident in zip(
            VIEWS, initial_log_odds[::-1], confidence_masks[::-1]
        )
    ]
    scores_df = score_quality(
        docs, labels(spark, [(n, n % 2) for n in range(120)]), settings
    ).orderBy("doc_id")
    expected = 1 / (
        1
        + np.exp(
            math.log((n_positive + 1) / (n_negative + 1)) - sum(co_trained_log_odds)
        )
    )
    assert [row["score"] for row in rows_of(scores_df)] == pytest.approx(
        expected, abs=0.01
    )


def test_fitted_model_matches_score_quality_in_batch_and_streaming(spark, tmp_path):
    rows = [
        (n, generate_text(n).upper() if n % 2 else generate_text(n))
        for n in range(100, 160)
    ] + make_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(100, 150)])
    settings = CoTrainingSettings(metadata_columns=("page",), exchanges=0)
    model = fit_quality_model(docs, labels_df, settings)
    expected = rows_of(score_quality(docs, labels_df, settings))

    scored_df = with_quality_scores(docs, model)
    assert_only_column_added(docs, scored_df, "quality")
    assert_same_rows(scored_df.select("doc_id", "quality.*"), expected)

    docs.write.parquet(f"{tmp_path}/new")
    scored_stream = with_quality_scores(
        spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/new"), model
    )
    writer = scored_stream.select("doc_id", "quality.*").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/scored", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/scored"), expected)


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([(0, 1), (1, 1), (2, None), (77, 0)], 0.75)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, known, expected):
    scores_df = score_quality(
        documents(spark, make_edge_case_rows()),
        labels(spark, known),
        CoTrainingSettings(metadata_columns=()),
    )
    assert [row["score"] for row in rows_of(scores_df)] == [expected] * len(
        make_edge_case_rows()
    )


def test_empty_table(spark):
    assert (
        rows_of(
            score_quality(
                documents(spark, []),
                labels(spark, [(1, 1)]),
                CoTrainingSettings(metadata_columns=()),
            )
        )
        == []
    )


def test_job_meets_recall_thresholds_on_held_out_labels(spark, medium_dir):
    scores = index_by_id(jobs.quality_scores(spark, medium_dir))
    assert len(scores) == len(read_table_rows(medium_dir, "documents"))
    held_out_rows = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        predictions = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out_rows
            if row["quality"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
