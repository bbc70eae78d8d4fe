"""Calibrate the scores of a class-balanced model into probabilities that can be summed.

Balanced class weights imply a 50% dropout rate, so the scores rank well but overestimate risk. An isotonic
regression fitted on held-out rows maps each score to its observed dropout rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions.labels import is_labelled
from termwatch.models.boosting import fit_models
from termwatch.models.saved import ModelSet
from termwatch.models.settings import ModelSettings
from termwatch.models.train_sets import assign_pooled_model
from termwatch.models.vectors import MODEL_COLUMN
from termwatch.operators.joins import join_lookup
from termwatch.operators.splitting import select_split, with_random_rank
from termwatch.session import materialize

FORECAST_KEY = ("cohort", "department")

# Scores are binned by rounding to this many decimals, so the regression has at most 1,001 points for any row count.
_DECIMALS = 3
# One in this many students is held out for testing, and the same fraction for calibration.
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from ``score`` to ``probability`` that matches the mean label of its calibration data."""

    mapping: IsotonicRegressionModel

    @classmethod
    def fit(cls, scores: DataFrame, label: str) -> Calibration | None:
        """Fit on the rows labelled 0 or 1. Return None unless both classes are present."""
        by_score = scores.filter(is_labelled(label)).groupBy(
            F.round("score", _DECIMALS).alias("_point")
        )
        score_bins = materialize(
            by_score.agg(F.count("*").alias("rows"), F.avg(label).alias("rate"))
        )
        if not score_bins.agg((F.min("rate") < 1) & (F.max("rate") > 0)).first()[0]:
            return None
        params = {
            "featuresCol": "_point",
            "labelCol": "rate",
            "weightCol": "rows",
            "predictionCol": "probability",
        }
        return cls(IsotonicRegression(**params).fit(score_bins.coalesce(1)))

    @classmethod
    def load(cls, models: ModelSet) -> Calibration:
        """Load the calibration saved with ``models``."""
        return cls(IsotonicRegressionModel.load(f"{models.folder}/calibration"))

    def save(self, models: ModelSet) -> None:
        """Save the mapping in the folder of the models it calibrates."""
        self.mapping.save(f"{models.folder}/calibration")

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add the calibrated ``probability`` for each ``score``."""
        return self.mapping.transform(
            scores.withColumn("_point", F.round("score", _DECIMALS))
        ).drop("_point")


def score_calibrated(
    features: DataFrame, settings: ModelSettings, path: str
) -> DataFrame:
    """Fit and calibrate one model, save both under ``path``, and return each row's ``score`` and ``probability``.

    Rows are split by student into ``test``, ``calibration`` and ``train``. The result is empty unless the last
    two each contain both classes. ``features`` is read several times.
    """
    label = settings.label
    rank = F.col("draw")
    holdout_size = F.col("group_rows") / _HOLDOUT_MODULUS
    split = F.when(rank < F.ceil(holdout_size), "test").when(
        rank < F.ceil(holdout_size) + F.floor(holdout_size), "calibration"
    )
    students = with_random_rank(
        materialize(features.select("student_id").distinct()),
        (),
        "student_id",
        settings.seed,
    )
    students = students.select("student_id", split.otherwise("train").alias("split"))
    split_rows = materialize(
        assign_pooled_model(join_lookup(features, students, ["student_id"]))
    )

    models = fit_models(
        select_split(split_rows, "train"), settings, path
    ).raise_on_error()
    scores = models.score(
        split_rows, [*FORECAST_KEY, "student_id", label, "split"]
    ).drop(MODEL_COLUMN)
    scores = scores.withColumnRenamed("probability", "score")
    calibration = Calibration.fit(select_split(scores, "calibration"), label)
    if calibration is None:
        return scores.withColumn("probability", F.col("score")).limit(0)
    calibration.save(models)
    return calibration.apply(scores)


def forecast_dropouts(probabilities: DataFrame) -> DataFrame:
    """Aggregate ``observations`` and ``expected_dropouts`` by cohort and department.

    ``standard_deviation`` is that of the dropout count, assuming students' outcomes are independent.
    """
    probability = F.col("probability")
    return probabilities.groupBy(*FORECAST_KEY).agg(
        F.count("*").alias("observations"),
        F.sum(probability).alias("expected_dropouts"),
        F.sqrt(F.sum(probability * (1 - probability))).alias("standard_deviation"),
    )
