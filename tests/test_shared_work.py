"""Work that the vectors or trees of a fit share is done once. All rows are made up for the test."""

import numpy as np
import pytest

from termwatch.models import vectors, waves
from termwatch.models.boosting import fit_models
from termwatch.models.settings import ModelSettings
from termwatch.session import materialize


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "id % 7 AS age",
        "string(nullif(id % 3, 0)) AS level",
        "concat('a b ', id % 40) AS events",
    )
    label_expr = "if(id < 90, int(id % 6 < 2), NULL) AS is_dropout"
    return materialize(
        spark.range(0, 100, 1, 1).selectExpr(
            "id AS target_id", "'m' AS model", label_expr, *feature_exprs
        )
    )


def test_fit_with_curves_looks_up_encodings_once(rows, tmp_path, monkeypatch):
    with_effects = vectors.TargetEncoder._with_effects
    calls = []
    monkeypatch.setattr(
        vectors.TargetEncoder,
        "_with_effects",
        lambda *args: calls.append(1) or with_effects(*args),
    )
    models = fit_models(
        rows, ModelSettings(rounds=2, depth=1), str(tmp_path), with_curves=True
    )
    assert (len(calls), models.training_curves().count()) == (1, 2)


def test_combined_encoding_matches_separate_encoding(rows, tmp_path, monkeypatch):
    encoder = vectors.TargetEncoder.fit(
        rows, ModelSettings(), str(tmp_path / "encodings")
    )
    expected = [
        sorted(encoder.labelled_vectors(rows, "is_dropout", out_of_fold).collect())
        for out_of_fold in (True, False)
    ]
    monkeypatch.setattr(vectors, "_BROADCAST_BYTES", 2_000)
    assert [
        sorted(df.collect()) for df in encoder.labelled_both_ways(rows, "is_dropout")
    ] == expected
    assert len(expected[0]) == 90 and expected[0] != expected[1]


def test_new_trees_compute_each_feature_histogram_once(monkeypatch):
    bins = np.random.default_rng(0).integers(0, waves.NUM_BINS, (20, 100), np.uint8)
    labels = np.arange(100) % 2
    trees = (
        np.zeros((1, 10, 6), np.int32),
        np.zeros((1, 10, 6), np.uint8),
        np.zeros((1, 0, 64), np.float32),
    )
    boosting_pass = waves.BoostingPass(
        ModelSettings(), 0, {0: slice(0, 10)}, np.array([[50, 50]]), [20], *trees
    )
    compute_histograms = waves._histograms
    input_sizes = []
    monkeypatch.setattr(
        waves,
        "_histograms",
        lambda input_bins, *args: input_sizes.append(input_bins.size)
        or compute_histograms(input_bins, *args),
    )
    (sums,) = boosting_pass.sums(0, bins, labels, np.zeros(100))
    expected = [
        np.transpose(
            [
                np.bincount(feature_bins, weights, waves.NUM_BINS)
                for feature_bins in bins[feature_indices]
            ]
        )
        for feature_indices in boosting_pass._draw(0, 0)[0]
        for weights in (labels - 0.5, np.full(100, 0.25))
    ]
    assert np.array_equal(sums, np.ravel(expected)) and sum(input_sizes) <= bins.size
