"""Train sets of class-balanced gradient-boosted tree classifiers.

Encodings for all models are computed in a few shared passes over the data, and the models also share their
boosting passes. Models are trained in groups of bounded size, so there is no limit on their number.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.models.binning import build_bin_grids
from termwatch.models.ensembles import Ensembles
from termwatch.models.passes import boost
from termwatch.models.saved import ModelSet, new_run_path, find_interrupted_runs
from termwatch.models.settings import ModelSettings
from termwatch.models.snapshots import Snapshots
from termwatch.models.train_sets import (
    FAILED,
    HAS_BOTH_CLASSES,
    SKIPPED,
    TRAIN_SETS_SCHEMA,
    TRAINED,
    TrainSet,
    summarize_train_sets,
    iter_groups_with_rows,
)
from termwatch.models.trees import TreeEnsemble
from termwatch.models.vectors import MODEL_COLUMN, TargetEncoder
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.session import (
    materialize,
    materialize_parts,
    scratch_scope,
    create_local_dataframe,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """Encoded train sets that can be reused across tree hyperparameter settings.

    Training curves evaluate the saved model, so they use ``as_scored``: the rows encoded with the effects of all folds.
    """

    encoder: TargetEncoder
    vectors: DataFrame
    sets: DataFrame
    as_scored: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        train: DataFrame,
        settings: ModelSettings,
        encodings_path: str,
        with_curves: bool = False,
    ) -> TrainingData:
        """Fit and save encodings for the train sets that contain both classes, and encode their labelled rows."""
        if settings.label not in train.columns:
            train = train.withColumn(settings.label, F.lit(None).cast("int"))
        train_sets = materialize(summarize_train_sets(train, settings.label))
        trainable_rows = join_lookup(
            train,
            train_sets.filter(HAS_BOTH_CLASSES).select(MODEL_COLUMN),
            [MODEL_COLUMN],
            "left_semi",
        )
        encoder = TargetEncoder.fit(trainable_rows, settings, encodings_path)
        if with_curves:
            vectors, scoring_vectors = encoder.labelled_both_ways(
                trainable_rows, settings.label
            )
            return cls(encoder, vectors, train_sets, scoring_vectors)
        return cls(
            encoder,
            materialize(
                encoder.labelled_vectors(
                    trainable_rows, settings.label, out_of_fold=True
                )
            ),
            train_sets,
        )

    def fit(
        self, settings: ModelSettings, folder: str, resume_from: Sequence[str] = ()
    ) -> ModelSet:
        """Fit all models and save them to the new ``folder``, with training curves if prepared.

        A failed fit does not stop the others. A group resumes from a snapshot of one of the runs in ``resume_from``
        if that run used the same rows and settings.
        """
        spark = self.encoder.spark
        models = ModelSet(spark, folder, self.encoder, settings.group_size)
        snapshots = Snapshots(spark, folder, resume_from)
        curve_inputs = [] if self.as_scored is None else [self.as_scored]

        def fit_group(
            group: Sequence[TrainSet],
            vectors: DataFrame,
            curve_vectors: DataFrame | None = None,
        ) -> DataFrame:
            with scratch_scope(spark):
                results = self._fit_or_halve(group, vectors, settings, snapshots)
                trees_by_model = {
                    train_set.name: trees for train_set, trees in results if trees
                }
                with closing(Ensembles(spark, trees_by_model)) as ensembles:
                    models.add_trees(ensembles.table())
                    if curve_vectors is not None:
                        models.add_curves(
                            ensembles.curves(
                                _filter_by_models(curve_vectors, trees_by_model),
                                balanced=True,
                            )
                        )
            for train_set, _ in results:
                log.info(
                    "model %r: %s (%s)",
                    train_set.name,
                    train_set.status,
                    train_set.reason or f"{train_set.rounds} rounds",
                )
            return create_local_dataframe(
                spark,
                (astuple(train_set) for train_set, _ in results),
                TRAIN_SETS_SCHEMA,
            ).coalesce(1)

        # Sort so that a resumed run forms the same groups.
        trainable_sets = self.sets.filter(HAS_BOTH_CLASSES).orderBy(MODEL_COLUMN)
        groups = iter_groups_with_rows(
            trainable_sets, settings.group_size, self.vectors, *curve_inputs
        )
        fitted = materialize_parts(
            (fit_group(*group) for group in groups),
            create_local_dataframe(spark, [], TRAIN_SETS_SCHEMA),
        )
        has_labels = F.col("dropouts") + F.col("stayers") > 0
        status_columns = {
            "status": F.when(has_labels, FAILED).otherwise(SKIPPED),
            "reason": F.when(has_labels, "only one class").otherwise(
                "no labelled rows"
            ),
        }
        models.commit(
            union_by_name(
                [
                    fitted,
                    self.sets.filter(f"NOT ({HAS_BOTH_CLASSES})").withColumns(
                        status_columns
                    ),
                ]
            )
        )
        snapshots.clear()
        return models

    def _fit_or_halve(
        self,
        group: Sequence[TrainSet],
        vectors: DataFrame,
        settings: ModelSettings,
        snapshots: Snapshots,
    ) -> list[tuple[TrainSet, TreeEnsemble | None]]:
        """Return each train set's status and trees. On failure, bisect the group and retry to isolate the failing sets."""
        try:
            grids = build_bin_grids(vectors, group, self.encoder.inputs)
            models = boost(vectors, group, grids, settings, snapshots)
        except Exception as error:
            log.exception(
                "fitting %d models, from %r on, failed", len(group), group[0].name
            )
            if len(group) == 1:
                return [
                    (
                        replace(
                            group[0],
                            status=FAILED,
                            reason=f"{type(error).__name__}: {error}",
                        ),
                        None,
                    )
                ]
            return [
                result
                for half in (group[: len(group) // 2], group[len(group) // 2 :])
                for result in self._fit_or_halve(
                    half,
                    _filter_by_models(vectors, (train_set.name for train_set in half)),
                    settings,
                    snapshots,
                )
            ]
        return [
            (
                replace(
                    train_set,
                    used_slots=grid.slots.tolist(),
                    status=TRAINED,
                    rounds=settings.rounds,
                ),
                trees,
            )
            for train_set, grid, trees in zip(group, grids, models)
        ]


def _filter_by_models(rows: DataFrame, model_names: Iterable[str]) -> DataFrame:
    return rows.filter(F.col(MODEL_COLUMN).isin(list(model_names)))


def fit_models(
    train: DataFrame, settings: ModelSettings, path: str, with_curves: bool = False
) -> ModelSet:
    """Fit one classifier per value of ``model`` on its rows labelled 0 or 1, as a new run under ``path``.

    ``target_id`` must be unique within a model's rows. If the last run under ``path`` was interrupted, training
    resumes from the trees it had saved.
    """
    folder = new_run_path(train.sparkSession, path)
    training_data = TrainingData.prepare(
        train, settings, f"{folder}/encodings", with_curves
    )
    return training_data.fit(
        settings, folder, find_interrupted_runs(train.sparkSession, folder)
    )
