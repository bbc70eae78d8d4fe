"""Jobs for model training, evaluation, scoring and explanation.

Per-cohort models use the ``ModelSettings`` default of 1000 boosting rounds. Pooled models stop at 100, because
they are used to score unseen rows, where more rounds do not help. The session config
``spark.termwatch.rounds`` overrides both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.features.families import ATTESTATION, MOVEMENT, STATIC, FeatureFamily
from termwatch.models import calibration, experiments, explaining
from termwatch.models.boosting import fit_models
from termwatch.models.linear import fit_logistic_baseline
from termwatch.models.saved import ModelSet
from termwatch.models.segments import find_segments
from termwatch.models.settings import ModelSettings
from termwatch.models.train_sets import assign_cohort_models, assign_pooled_model
from termwatch.models.vectors import MODEL_COLUMN
from termwatch.operators.joins import join_lookup
from termwatch.operators.splitting import select_split
from termwatch.plans.features import build_family_table, student_feature_table
from termwatch.session import materialize, new_shared_path
from termwatch.sources.stored import save
from termwatch.sources.tables import read_records
from termwatch.vocabulary import LABEL

ROUNDS_SETTING = "spark.termwatch.rounds"
POOLED_ROUNDS = 100


def get_model_settings(
    spark: SparkSession, rounds: int = ModelSettings.rounds
) -> ModelSettings:
    """Return the default model settings with ``rounds``, unless the session config overrides it."""
    return ModelSettings(rounds=int(spark.conf.get(ROUNDS_SETTING, str(rounds))))


def _prepare_experiment(
    spark: SparkSession,
    data_dir: str,
    family: FeatureFamily,
    rounds: int = ModelSettings.rounds,
) -> tuple[DataFrame, ModelSettings, str]:
    """Return the materialized feature table, model settings and model output path for an experiment."""
    features = materialize(build_family_table(spark, data_dir, family))
    return (
        features,
        get_model_settings(spark, rounds),
        new_shared_path(spark, f"{family.name}-models"),
    )


def attestation_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model per cohort on academic results, and score its train and test rows."""
    return experiments.score_cohort_splits(
        *_prepare_experiment(spark, data_dir, ATTESTATION)
    )


def movement_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model per cohort on campus presence, and score its train and test rows."""
    return experiments.score_cohort_splits(
        *_prepare_experiment(spark, data_dir, MOVEMENT)
    )


def static_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model per cohort on admission records, and score its train and test rows."""
    return experiments.score_cohort_splits(
        *_prepare_experiment(spark, data_dir, STATIC)
    )


def department_dropout_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an academic model per cohort and department, score all rows, and save a per-group training report."""
    features, settings, path = _prepare_experiment(spark, data_dir, ATTESTATION)
    scores, report = experiments.fit_and_score_by_group(
        features, ["cohort", "department"], settings, path
    )
    save(report, f"{path}/report")
    return scores


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and loss per boosting round for each cohort's academic model."""
    models, _ = experiments.fit_cohort_models(
        *_prepare_experiment(spark, data_dir, ATTESTATION), with_curves=True
    )
    return models.training_curves().withColumnRenamed(MODEL_COLUMN, "cohort")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance on the test set for each cohort's academic model."""
    features, settings, path = _prepare_experiment(spark, data_dir, ATTESTATION)
    models, split_df = experiments.fit_cohort_models(features, settings, path)
    return explaining.permutation_importance(
        models, select_split(split_df, "test"), settings
    ).withColumnRenamed(MODEL_COLUMN, "cohort")


def validated_round_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of boosting rounds for each cohort's presence model on a validation set."""
    return experiments.select_rounds(*_prepare_experiment(spark, data_dir, MOVEMENT))


def dropout_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate by cross-validation, and save the best academic model."""
    return experiments.tune_hyperparameters(
        *_prepare_experiment(spark, data_dir, ATTESTATION, POOLED_ROUNDS)
    )


def forward_cohort_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, training only on outcomes known before each scored cohort started."""
    targets = read_records(spark, data_dir, "targets")
    return experiments.backtest(
        targets, *_prepare_experiment(spark, data_dir, ATTESTATION, POOLED_ROUNDS)
    )


def dropout_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline logistic regression per cohort on academic features and return its coefficients."""
    features = assign_cohort_models(build_family_table(spark, data_dir, ATTESTATION))
    return fit_logistic_baseline(features).withColumnRenamed(MODEL_COLUMN, "cohort")


def combined_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model on all feature families and cohorts, with a test set of held-out students."""
    features = materialize(student_feature_table(spark, data_dir))
    settings = get_model_settings(spark, POOLED_ROUNDS)
    return experiments.score_unseen_students(
        features, settings, new_shared_path(spark, "combined-model")
    )


def calibrated_dropout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrated probabilities with expected dropouts per cohort and department, and save the forecast."""
    features = materialize(student_feature_table(spark, data_dir))
    path = new_shared_path(spark, "calibrated-model")
    scores = calibration.score_calibrated(
        features, get_model_settings(spark, POOLED_ROUNDS), path
    )
    forecast = save(calibration.forecast_dropouts(scores), f"{path}/forecast")
    join_keys = calibration.FORECAST_KEY
    return join_lookup(
        scores, forecast.select(*join_keys, "expected_dropouts"), join_keys
    )


def _fit_model_and_get_unlabelled(
    spark: SparkSession, data_dir: str
) -> tuple[ModelSet, DataFrame]:
    features = materialize(assign_pooled_model(student_feature_table(spark, data_dir)))
    models = fit_models(
        features,
        get_model_settings(spark, POOLED_ROUNDS),
        new_shared_path(spark, "combined-model"),
    )
    return models.raise_on_error(), features.filter(F.col(LABEL).isNull())


def at_risk_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all unlabelled observations, save the scores, and return the top 20 by risk per department."""
    models, unlabelled = _fit_model_and_get_unlabelled(spark, data_dir)
    scores = models.score(unlabelled, ["cohort", "department", "student_id"])
    return explaining.select_top_at_risk(
        save(scores, new_shared_path(spark, "risk-scores"))
    )


def risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the risk score of every unlabelled observation."""
    return explaining.explain_scores(*_fit_model_and_get_unlabelled(spark, data_dir))


def presence_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by swipe location, and save the segment means."""
    segments, means = find_segments(build_family_table(spark, data_dir, MOVEMENT))
    save(means, new_shared_path(spark, "segment-means"))
    return segments
