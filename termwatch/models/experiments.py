"""Training and evaluation strategies for dropout models.

Each function reads the feature table several times, so it should already be saved or materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions.labels import is_labelled
from termwatch.functions.sql import quoted
from termwatch.models.boosting import TrainingData, fit_models
from termwatch.models.metrics import classification_metrics, predicts_dropout
from termwatch.models.saved import ModelSet
from termwatch.models.settings import ModelSettings
from termwatch.models.train_sets import (
    SKIPPED,
    assign_cohort_models,
    assign_models_by_columns,
    assign_pooled_model,
)
from termwatch.models.vectors import MODEL_COLUMN, ROW_KEY
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.splitting import assign_folds, select_split, train_test_split
from termwatch.session import (
    materialize,
    materialize_parts,
    new_scratch_path,
    parallel_map,
    create_local_dataframe,
)


def fit_cohort_models(
    features: DataFrame, settings: ModelSettings, path: str, with_curves: bool = False
) -> tuple[ModelSet, DataFrame]:
    """Split each cohort and fit a model on its train rows. Return the models and the split rows."""
    split_rows = materialize(
        assign_cohort_models(train_test_split(features, seed=settings.seed))
    )
    return (
        fit_models(
            select_split(split_rows, "train"), settings, path, with_curves
        ).raise_on_error(),
        split_rows,
    )


def score_cohort_splits(
    features: DataFrame, settings: ModelSettings, path: str
) -> DataFrame:
    """Fit and save a model per cohort, reload it, and score the cohort's train and test rows."""
    _, split_rows = fit_cohort_models(features, settings, path)
    scores = ModelSet.load(features.sparkSession, path).score(
        split_rows, ["cohort", settings.label, "split"]
    )
    return scores.drop(MODEL_COLUMN).withColumn(
        "prediction", predicts_dropout(F.col("probability")).cast("int")
    )


def fit_and_score_by_group(
    features: DataFrame, group_cols: Sequence[str], settings: ModelSettings, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split, fit and score each group defined by ``group_cols`` independently, regardless of its size.

    Return every row with its ``set_rows``, its ``split`` (null for single-row groups) and its ``probability`` from the
    reloaded model (null for groups without a model), plus a per-group status report. Failed fits are recorded in the
    report rather than raised.
    """
    assigned = assign_models_by_columns(features, group_cols)
    split_rows = materialize(
        train_test_split(assigned, [MODEL_COLUMN], seed=settings.seed)
    )
    fit_models(select_split(split_rows, "train"), settings, path)
    models = ModelSet.load(features.sparkSession, path)

    sizes = materialize(
        assigned.groupBy(MODEL_COLUMN, *group_cols).agg(F.count("*").alias("set_rows"))
    )
    reason = F.when(F.col("status").isNull(), "too small to split").otherwise(
        F.col("reason")
    )
    report = sizes.join(models.report(), MODEL_COLUMN, "left").withColumn(
        "reason", reason
    )
    with_sizes = join_lookup(
        assigned.select(*ROW_KEY, *group_cols, settings.label),
        sizes.select(MODEL_COLUMN, "set_rows"),
        [MODEL_COLUMN],
    )
    scored = with_sizes.join(
        split_rows.select(*ROW_KEY, "split"), ROW_KEY, "left"
    ).join(models.score(split_rows), ROW_KEY, "left")
    return scored.drop(MODEL_COLUMN), report.fillna(
        {"status": SKIPPED, "train_rows": 0}
    )


def score_unseen_students(
    features: DataFrame, settings: ModelSettings, path: str
) -> DataFrame:
    """Fit one model on all cohorts and score every row, keeping each student's rows in the same split."""
    students = train_test_split(
        materialize(features.select("student_id").distinct()),
        (),
        "student_id",
        seed=settings.seed,
    )
    split_rows = materialize(
        assign_pooled_model(join_lookup(features, students, ["student_id"]))
    )
    models = fit_models(
        select_split(split_rows, "train"), settings, path
    ).raise_on_error()
    return models.score(
        split_rows, ["cohort", "student_id", settings.label, "split"]
    ).drop(MODEL_COLUMN)


def backtest(
    targets: DataFrame, features: DataFrame, settings: ModelSettings, path: str
) -> DataFrame:
    """Score each cohort with a model trained on other cohorts' outcomes known as of its start date.

    Cohorts are processed in groups, so rows are replicated for only one group's models at a time. Each group is a
    separate run.
    """
    label = settings.label

    def score_group(cohort_starts: Sequence[tuple[str, str]]) -> DataFrame:
        # Add each row to the train set of every other cohort that starts at or after the time its outcome is known.
        cohort_names = F.lit([name for name, _ in cohort_starts])
        start_times = F.lit([start for _, start in cohort_starts]).cast(
            "array<timestamp_ntz>"
        )
        later_cohorts = F.filter(
            cohort_names,
            lambda name, index: (name != F.col("cohort"))
            & (F.col("end_date") <= start_times[index]),
        )
        models = fit_models(
            features.filter(is_labelled(label)).withColumn(
                MODEL_COLUMN, F.explode(later_cohorts)
            ),
            settings,
            path,
        )
        sizes = (
            models.raise_on_error()
            .report()
            .select(MODEL_COLUMN, F.col("train_rows").alias("past_rows"))
        )
        return (
            models.score(assign_cohort_models(features), ["cohort", label])
            .join(sizes, MODEL_COLUMN)
            .drop(MODEL_COLUMN)
        )

    cohorts = (
        targets.groupBy("cohort")
        .agg(F.min("start_date").cast("string"))
        .dropna()
        .toLocalIterator()
    )
    empty_df = features.selectExpr(
        "target_id", "cohort", quoted(label), "0L AS past_rows", "0D AS probability"
    ).limit(0)
    return materialize_parts(
        map(score_group, batched(cohorts, settings.group_size)), empty_df
    )


def select_rounds(features: DataFrame, settings: ModelSettings, path: str) -> DataFrame:
    """Evaluate every boosting round on validation rows and save each cohort's model truncated to its most accurate round."""
    models, split_rows = fit_cohort_models(
        features.filter(is_labelled(settings.label)), settings, path
    )
    validation = select_split(split_rows, "test")
    sizes = validation.groupBy(MODEL_COLUMN).agg(F.count("*").alias("validation_rows"))
    is_best = (
        F.row_number().over(
            Window.partitionBy(MODEL_COLUMN).orderBy(F.desc("accuracy"), "iteration")
        )
        == 1
    )
    curves = materialize(
        models.curves_on(validation, settings.label)
        .join(sizes, MODEL_COLUMN)
        .withColumn("is_best", is_best)
    )
    models.cut(
        curves.filter("is_best").withColumn("rounds", F.col("iteration") + 1), path
    )
    return curves.select(
        F.col(MODEL_COLUMN).alias("cohort"),
        "iteration",
        "validation_rows",
        "accuracy",
        "logloss",
        "is_best",
    )


def tune_hyperparameters(
    features: DataFrame,
    settings: ModelSettings,
    path: str,
    depths: Sequence[int] = (4, 6),
    learning_rates: Sequence[float] = (0.03, 0.1),
    num_folds: int = 3,
) -> DataFrame:
    """Grid-search depth and learning rate, cross-validating by student, then refit the best on all rows and save it.

    Each fold's encodings are fitted once on the other folds and shared by all candidates.
    """
    spark = features.sparkSession
    label = settings.label
    labelled = features.filter(is_labelled(label))
    students = assign_folds(
        materialize(labelled.select("student_id").distinct()),
        "student_id",
        num_folds,
        settings.seed,
    )
    student_folds = students.select(
        "student_id", F.col("fold").cast("string").alias(MODEL_COLUMN)
    )
    rows = materialize(join_lookup(labelled, student_folds, ["student_id"]))
    other_folds = F.array_remove(
        F.lit([str(fold) for fold in range(num_folds)]), F.col(MODEL_COLUMN)
    )
    train = rows.withColumn(MODEL_COLUMN, F.explode(other_folds))
    training_data = TrainingData.prepare(train, settings, new_scratch_path(spark))
    validation = materialize(training_data.encoder.encode(rows, [label]))

    def score_candidate(candidate: tuple[int, float]) -> DataFrame:
        params = dict(zip(("depth", "learning_rate"), candidate))
        models = training_data.fit(
            replace(settings, **params), new_scratch_path(spark)
        ).raise_on_error()
        return models.predict(validation).withColumns(
            {name: F.lit(value) for name, value in params.items()}
        )

    grid = list(product(depths, learning_rates))
    param_cols = ["depth", "learning_rate"]
    fold_metrics = classification_metrics(
        union_by_name(parallel_map(spark, score_candidate, grid)),
        [*param_cols, MODEL_COLUMN],
        label,
    )
    cv_metrics = fold_metrics.groupBy(*param_cols).agg(
        F.avg("auc").alias("mean_auc"), F.min("auc").alias("min_auc")
    )
    row_count = F.lit(rows.count()).cast("long")
    candidates = create_local_dataframe(
        spark, grid, "depth int, learning_rate double"
    ).withColumn("scored_rows", row_count)
    results = materialize(candidates.join(cv_metrics, param_cols, "left"))

    best_params = (
        results.orderBy(F.desc_nulls_last("mean_auc"), *param_cols)
        .select(*param_cols)
        .first()
    )
    fit_models(
        assign_pooled_model(labelled), replace(settings, **best_params.asDict()), path
    ).raise_on_error()
    is_best = (F.col("depth") == best_params.depth) & (
        F.col("learning_rate") == best_params.learning_rate
    )
    return results.withColumn("is_best", is_best)
