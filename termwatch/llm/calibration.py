"""Platt scaling (Platt, 1999): converts classifier margins to calibrated log odds, on the JVM."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.session import materialize


@dataclass(frozen=True)
class Calibration:
    """A linear mapping from margins to log odds, plus the prior log odds of the positive class."""

    slope: float
    intercept: float
    prior: float

    def log_odds(self, margin: Column) -> Column:
        """Return the calibrated log odds of the positive class (label 1)."""
        return self.slope * margin + self.intercept


def fit_calibration(holdout: DataFrame) -> Calibration:
    """Fit Platt scaling on a holdout set of bounded size with ``margin`` and ``label`` columns.

    Targets are smoothed away from 0 and 1, so the slope stays finite when the classes are perfectly separable.
    If the input is empty, or has a single class or a constant margin, every margin maps to the prior.
    """
    samples = materialize(holdout.select("margin", "label").repartition(1))
    num_positive, num_negative, margin_stddev = samples.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0)), F.stddev("margin")
    ).first()
    prior = math.log((num_positive + 1) / (num_negative + 1))
    if not (num_positive and num_negative and margin_stddev > 1e-6):
        return Calibration(0.0, prior, prior)
    smoothed_label = F.when(
        F.col("label") == 1, (num_positive + 1) / (num_positive + 2)
    ).otherwise(1 / (num_negative + 2))
    training_data = VectorAssembler(
        inputCols=["margin"], outputCol="features"
    ).transform(samples.withColumn("label", smoothed_label))
    model = GeneralizedLinearRegression(family="binomial", tol=1e-3).fit(training_data)
    return Calibration(float(model.coefficients[0]), float(model.intercept), prior)
