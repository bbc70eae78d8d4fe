"""Tests for the boosting passes shared across models, using small synthetic datasets."""

import random
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from termwatch.models import experiments, passes, waves
from termwatch.models.binning import compute_bin_borders
from termwatch.models.boosting import fit_models
from termwatch.models.ensembles import Ensembles
from termwatch.models.settings import MAX_GROUP_BYTES, ModelSettings
from termwatch.models.trees import TreeEnsemble
from termwatch.models.waves import NUM_BINS
from termwatch.operators.ordered import GROUP_ROWS_SETTING
from termwatch.session import materialize, create_local_dataframe
from tests.support import assert_same_rows, roc_auc, rows_of, session_settings


def generate_training_rows(model, num_rows, seed=0):
    """Generate rows whose dropout risk rises with ``a`` and is high when exactly one of ``b`` and ``c`` is large."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (num_rows, 3)).astype(float)
    log_odds = (x[:, 0] - 9) / 3 + 2 * ((x[:, 1] > 5) != (x[:, 2] > 5)) - 1
    labels = rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))
    return [
        (target_id, model, int(label), *row)
        for target_id, (label, row) in enumerate(zip(labels, x.tolist()))
    ]


def table(spark, rows):
    schema = (
        "target_id long, model string, is_dropout int, a double, b double, c double"
    )
    return materialize(create_local_dataframe(spark, rows, schema).coalesce(2))


def get_model_trees(models, model_name):
    rows = rows_of(
        models.trees().filter(F.col("model") == model_name).orderBy("iteration")
    )
    return TreeEnsemble(
        *(np.array([row[field] for row in rows]) for field in TreeEnsemble._fields)
    )


def reference_boosting(rows, trees, settings):
    """Run sequential Newton boosting on the given splits, yielding each tree's residuals, Hessians and leaf values."""
    x = np.array([row[3:] for row in rows])
    y = np.array([row[2] for row in rows])
    sample_weights = np.bincount(y).max() / np.bincount(y)[y]
    log_odds = np.zeros(len(y))
    for slots, borders in zip(trees.slots, trees.borders):
        p, leaf_ids = (
            1 / (1 + np.exp(-log_odds)),
            (x[:, slots] > borders) @ 2 ** np.arange(len(slots))[::-1],
        )
        residuals, hessians = sample_weights * (y - p), sample_weights * p * (1 - p)
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 2 ** len(slots))
            for values in (residuals, hessians)
        )
        leaf_values = (
            settings.learning_rate
            * residual_sums
            / (hessian_sums + settings.leaf_penalty)
        )
        log_odds += leaf_values[leaf_ids]
        yield residuals, hessians, leaf_values


@pytest.mark.parametrize(("trees_per_pass", "tolerance"), [(1, 1e-5), (10, 0.01)])
def test_leaf_values_match_sequential_boosting(
    spark, tmp_path, trees_per_pass, tolerance
):
    rows = generate_training_rows("m", 600)
    settings = ModelSettings(rounds=23, depth=3, trees_per_pass=trees_per_pass)
    trees = get_model_trees(
        fit_models(table(spark, rows), settings, str(tmp_path)), "m"
    )
    expected = np.array(
        [leaf_values for *_, leaf_values in reference_boosting(rows, trees, settings)]
    )
    assert trees.leaves.shape == (23, 8) and trees.leaves == pytest.approx(
        expected, abs=tolerance
    )


def test_each_level_maximises_split_gain_given_completed_trees(spark, tmp_path):
    rows = generate_training_rows("m", 600)
    settings = ModelSettings(rounds=8, depth=3, trees_per_pass=1)
    trees = get_model_trees(
        fit_models(table(spark, rows), settings, str(tmp_path)), "m"
    )
    x = np.array([row[3:] for row in rows])
    history = list(reference_boosting(rows, trees, settings))
    for tree_index, (slots, borders) in enumerate(zip(trees.slots, trees.borders)):
        nodes = np.zeros(len(rows), int)
        for level, (slot, border) in enumerate(zip(slots, borders)):
            residuals, hessians, _ = history[
                max(tree_index + level - settings.depth, 0)
            ]

            def compute_gain(
                split_mask, nodes=nodes, residuals=residuals, hessians=hessians
            ):
                parent_score, child_score = (
                    (
                        np.bincount(node_ids, residuals) ** 2
                        / (np.bincount(node_ids, hessians) + settings.leaf_penalty)
                    ).sum()
                    for node_ids in (nodes, 2 * nodes + split_mask)
                )
                return child_score - parent_score

            best_gain = max(
                compute_gain(column > value) for column in x.T for value in range(12)
            )
            assert compute_gain(x[:, slot] > border) == pytest.approx(
                best_gain, abs=1e-3
            )
            nodes = 2 * nodes + (x[:, slot] > border)


def test_model_is_independent_of_block_layout_and_other_train_sets(
    spark, tmp_path, monkeypatch
):
    rows = generate_training_rows("large", 900)
    settings = ModelSettings(rounds=9, depth=2, trees_per_pass=3, inputs_per_split=2)
    baseline_models = fit_models(table(spark, rows), settings, str(tmp_path))
    monkeypatch.setattr(passes, "_FAN_IN", 3)
    monkeypatch.setattr(passes, "_TREES_BETWEEN_SAVES", 3)
    with session_settings(
        spark, {passes.BLOCK_ROWS_SETTING: 50, GROUP_ROWS_SETTING: 5}
    ):
        multi_block_models = fit_models(
            table(spark, generate_training_rows("small", 30, 1) + rows[::-1]),
            settings,
            str(tmp_path),
        )
    assert all(
        map(
            np.array_equal,
            get_model_trees(baseline_models, "large"),
            get_model_trees(multi_block_models.raise_on_error(), "large"),
        )
    )


def test_models_share_training_passes_and_score_in_one_scan(
    spark, tmp_path, monkeypatch, capsys
):
    run_pass, calls = passes._decisions, []
    monkeypatch.setattr(
        passes, "_decisions", lambda *args: calls.append(1) or run_pass(*args)
    )
    train_df = table(
        spark,
        [row for i in range(40) for row in generate_training_rows(f"set {i}", 60, i)],
    )
    models = fit_models(train_df, ModelSettings(rounds=40), str(tmp_path))
    assert (len(calls), models.trained.count()) == (40 // 10 + 6, 40)
    Ensembles.read(models.trees()).score(models.encoder.encode(train_df)).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_scores_match_sql_evaluation_of_saved_trees(spark, tmp_path):
    train_df = table(
        spark,
        generate_training_rows("one", 200) + generate_training_rows("другой", 300, 1),
    )
    models = fit_models(train_df, ModelSettings(rounds=12, depth=3), str(tmp_path))
    with duckdb.connect() as connection:
        connection.register("observations", train_df.toArrow())
        expected = connection.sql(f"""
            SELECT target_id, model, 1 / (1 + exp(-sum(leaves[1 + leaf]::DOUBLE))) AS probability
            FROM (
                SELECT *,
                    list_sum([([a, b, c][slots[n] + 1] > borders[n])::INT << (3 - n) FOR n IN [1, 2, 3]])::INT AS leaf
                FROM observations JOIN read_parquet('{models.folder}/models/*/*.parquet') USING (model))
            GROUP BY ALL
        """).fetchall()
    assert_same_rows(
        models.score(train_df),
        [dict(zip(("target_id", "model", "probability"), row)) for row in expected],
    )


def test_default_settings_fit_small_separable_dataset(spark, tmp_path):
    train_df = table(
        spark, [(i, "m", int(i >= 47), float(i), i % 7.0, None) for i in range(60)]
    )
    models = fit_models(train_df, ModelSettings(), str(tmp_path), with_curves=True)
    scores = rows_of(models.score(train_df, ["is_dropout"]))
    assert all(abs(row["probability"] - row["is_dropout"]) < 0.05 for row in scores)
    losses = [
        row["logloss"] for row in rows_of(models.training_curves().orderBy("iteration"))
    ]
    assert len(losses) == 1000 and losses == sorted(losses, reverse=True)


def test_learns_categorical_interactions_and_bigrams(spark, tmp_path):
    rng, rows = random.Random(2), []
    for target_id in range(2_000):
        level = rng.randrange(4)
        form = rng.randrange(4)
        label = rng.randrange(2)
        events = ("leave granted return refused", "return granted leave refused")[label]
        cohort_fields = (
            ("words", label, events)
            if target_id % 2
            else ("categories", (level + form) % 2, "enrolled")
        )
        rows.append(
            (target_id, str(level), str(form) if form else None, *cohort_fields)
        )
    schema = "target_id long, level string, form string, cohort string, is_dropout int, events string"
    features_df = materialize(create_local_dataframe(spark, rows, schema).coalesce(2))
    scores = rows_of(
        experiments.score_cohort_splits(
            features_df, ModelSettings(rounds=10, depth=1), str(tmp_path)
        )
    )
    for cohort in ("categories", "words"):
        assert (
            roc_auc(
                [
                    row
                    for row in scores
                    if (row["cohort"], row["split"]) == (cohort, "test")
                ]
            )
            > 0.99
        )


def test_bin_borders_separate_rare_values_and_detect_label_changes(spark):
    vectors = [([float(max(i - 990, 0)), float(i), 7.0], i) for i in range(1_000)]
    rows = [("noise", slots, label) for slots, _ in vectors for label in (0, 1)]
    rows += [("step", slots, int(i > 612)) for slots, i in vectors]
    border_rows = rows_of(
        compute_bin_borders(
            create_local_dataframe(
                spark, rows, "model string, slots array<double>, label int"
            )
        )
    )
    borders = {(row["model"], row["slot"]): row["borders"] for row in border_rows}
    assert borders["noise", 0] == [value + 0.5 for value in range(9)]
    assert (
        len(borders["noise", 1]) == NUM_BINS - 1
        and np.ptp(np.diff(borders["noise", 1])) <= 1
    )
    assert (borders["step", 1], borders["step", 2]) == ([612.5], [])


def test_settings_limit_group_memory_and_reject_invalid_values():
    settings = ModelSettings(rounds=10_000, depth=8)
    assert (
        ModelSettings().group_size == 256
        and 0 < settings.group_size * 10_000 * 2**8 * 8 <= MAX_GROUP_BYTES
    )
    for invalid_overrides in ({"rounds": 10**6}, {"depth": 9}, {"leaf_penalty": 0.0}):
        with pytest.raises(ValueError):
            replace(settings, **invalid_overrides)


@pytest.mark.parametrize(
    ("inputs", "node_count"), [(1, 1), (8, 1), (3, 4), (16, 128), (40, 128)]
)
def test_histograms_are_exact_without_bincount(inputs, node_count, monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, NUM_BINS, (2, inputs, 300), np.uint8)
    nodes = rng.integers(0, node_count, (2, 300), np.uint8)
    weights = rng.integers(-999, 999, (2, 300)) / 1024
    expected = np.zeros((2, 2, NUM_BINS, node_count, inputs))
    for (tree, feature, row), bin_index in np.ndenumerate(bins):
        expected[tree, :, bin_index, nodes[tree, row], feature] += weights[:, row]
    monkeypatch.delattr(np, "bincount")
    assert np.array_equal(
        waves._histograms(bins, nodes, node_count, weights), expected.ravel()
    )
