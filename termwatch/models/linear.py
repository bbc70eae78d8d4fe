"""An interpretable linear baseline for comparison with the boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions.labels import is_labelled
from termwatch.models.train_sets import (
    HAS_BOTH_CLASSES,
    TrainSet,
    summarize_train_sets,
    iter_train_set_groups,
)
from termwatch.models.vectors import MODEL_COLUMN, ROW_KEY, VectorTable
from termwatch.session import materialize_parts, parallel_map, create_local_dataframe
from termwatch.vocabulary import LABEL

BASELINE_INPUTS = ("gpa", "zachot_gpa", "absent", "unsatisfactory", "not_passed")
PENALTY = 0.005

_COEFFICIENTS_SCHEMA = (
    f"{MODEL_COLUMN} string, term string, coefficient double, train_rows bigint"
)
_MODELS_PER_GROUP = 1_000


def fit_logistic_baseline(
    train: DataFrame,
    input_cols: Sequence[str] = BASELINE_INPUTS,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit a class-balanced logistic regression for each ``model`` with both classes and return the coefficients.

    The objective is the weighted mean log loss plus ``penalty`` times the sum of squared coefficients (L2). Inputs
    are not standardized, so each coefficient is the change in log odds per unit. Null inputs are treated as 0.
    """
    spark = train.sparkSession
    slots = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in input_cols)
    )
    labelled = train.filter(is_labelled())
    vectors = VectorTable.write(
        labelled.select(*ROW_KEY, F.col(LABEL).alias("label"), slots.alias("slots"))
    )

    def fit_coefficients(train_set: TrainSet) -> list[tuple]:
        estimator = LogisticRegression(
            weightCol="weight", regParam=2 * penalty, standardization=False, tol=1e-13
        )
        model = estimator.setMaxIter(500).fit(train_set.weighted(vectors))
        terms = zip(
            ("intercept", *input_cols), (model.intercept, *model.coefficients.toArray())
        )
        return [
            (train_set.name, term, float(value), train_set.labelled_rows)
            for term, value in terms
        ]

    def fit_group(group: tuple[TrainSet, ...]) -> DataFrame:
        return create_local_dataframe(
            spark,
            chain.from_iterable(parallel_map(spark, fit_coefficients, group)),
            _COEFFICIENTS_SCHEMA,
        )

    groups = iter_train_set_groups(
        summarize_train_sets(vectors.rows, "label").filter(HAS_BOTH_CLASSES),
        _MODELS_PER_GROUP,
    )
    return materialize_parts(
        map(fit_group, groups), create_local_dataframe(spark, [], _COEFFICIENTS_SCHEMA)
    )
