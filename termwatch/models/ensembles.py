"""Apply a group of models in a single scan to compute scores, learning curves and explanations.

The group's trees are broadcast once, and each row is evaluated with the trees of its assigned model.
``ModelSettings.group_size`` bounds the size of the broadcast.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.models.trees import TreeEnsemble
from termwatch.models.vectors import MODEL_COLUMN
from termwatch.session import create_local_dataframe

for _name in (__name__, TreeEnsemble.__module__):
    cloudpickle.register_pickle_by_value(sys.modules[_name])

TREES_SCHEMA = f"""
    {MODEL_COLUMN} string, iteration int, slots array<int>, borders array<double>, leaves array<float>, covers array<float>
"""
_SCORING_BATCH_SIZE = 256


class Ensembles:
    """Broadcast tree ensembles, keyed by model name. Close only after all dependent results have been written."""

    def __init__(self, spark: SparkSession, models: Mapping[str, TreeEnsemble]) -> None:
        self._spark, self._names = spark, list(models)
        self._shared = spark.sparkContext.broadcast(
            {name: tuple(trees) for name, trees in models.items()}
        )

    @classmethod
    def read(cls, trees_df: DataFrame) -> Ensembles:
        """Load one group's trees from a DataFrame with ``TREES_SCHEMA``."""
        table = trees_df.toArrow().sort_by("iteration")
        models = {}
        for name, indices in _group_indices_by_name(
            table[MODEL_COLUMN].combine_chunks()
        ):
            models[name] = TreeEnsemble(
                *(
                    _lists_to_matrix(table[field].take(indices).combine_chunks())
                    for field in TreeEnsemble._fields
                )
            )
        return cls(trees_df.sparkSession, models)

    def close(self) -> None:
        """Destroy the broadcast variable."""
        self._shared.destroy()

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per model and tree."""
        broadcast_trees = self._shared

        def serialize_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch[MODEL_COLUMN].to_pylist()
            ):
                trees = TreeEnsemble(*broadcast_trees.value[name])
                iterations = np.arange(len(trees.slots), dtype=np.int32)
                columns = {
                    field: _matrix_to_lists(values)
                    for field, values in trees._asdict().items()
                }
                yield pa.record_batch(
                    {
                        MODEL_COLUMN: pa.repeat(name, len(iterations)),
                        "iteration": iterations,
                        **columns,
                    }
                )

        return create_local_dataframe(
            self._spark, zip(self._names), f"{MODEL_COLUMN} string"
        ).mapInArrow(serialize_trees, TREES_SCHEMA)

    def score(self, vectors: DataFrame) -> DataFrame:
        """Replace ``slots`` with the predicted dropout ``probability``."""
        broadcast_trees = self._shared

        def predict_probability(model_names: pa.Array, slots: pa.Array) -> pa.Array:
            log_odds = np.zeros(len(model_names))
            for _, trees, indices, features in _split_batch_by_model(
                broadcast_trees, model_names, slots
            ):
                log_odds[indices] = trees.steps(features).sum(axis=0, dtype=float)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        # Mark the UDF nondeterministic so Spark does not inline it into a later filter and evaluate it twice.
        probability = F.arrow_udf(predict_probability, "double").asNondeterministic()(
            MODEL_COLUMN, "slots"
        )
        return vectors.withColumn("probability", probability).drop("slots")

    def curves(self, vectors: DataFrame, balanced: bool) -> DataFrame:
        """Compute each model's ``accuracy`` and ``logloss`` on its labelled ``vectors`` after each ``iteration``.

        With ``balanced``, both classes are weighted equally, as they are in training.
        """
        broadcast_trees = self._shared

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = batch["label"].to_numpy()
                for name, trees, indices, features in _split_batch_by_model(
                    broadcast_trees, batch[MODEL_COLUMN], batch["slots"]
                ):
                    for label in np.unique(labels[indices]).tolist():
                        log_odds = trees.steps(
                            features[:, labels[indices] == label]
                        ).cumsum(axis=0, dtype=float)
                        sums = {
                            "right": ((log_odds > 0) == label).sum(axis=1),
                            "loss": np.logaddexp(
                                0, -log_odds if label else log_odds
                            ).sum(axis=1),
                        }
                        row = {
                            MODEL_COLUMN: name,
                            "label": label,
                            "rows": log_odds.shape[1],
                            **sums,
                        }
                        yield pa.RecordBatch.from_pylist([row])

        schema = f"{MODEL_COLUMN} string, label long, rows long, right array<long>, loss array<double>"
        partial_sums = vectors.select(
            MODEL_COLUMN, F.col("label").cast("int"), "slots"
        ).mapInArrow(compute_partial_sums, schema)
        iteration_sums = partial_sums.select(
            "*", F.posexplode(F.arrays_zip("right", "loss")).alias("iteration", "sums")
        )
        metrics = iteration_sums.groupBy(
            MODEL_COLUMN, "iteration", *(["label"] if balanced else [])
        ).agg(
            (F.sum("sums.right") / F.sum("rows")).alias("accuracy"),
            (F.sum("sums.loss") / F.sum("rows")).alias("logloss"),
        )
        return metrics.groupBy(MODEL_COLUMN, "iteration").agg(
            *(F.avg(name).alias(name) for name in ("accuracy", "logloss"))
        )

    def explain(self, vectors: DataFrame, slot_weights: np.ndarray) -> DataFrame:
        """Replace ``slots`` with ``base_log_odds`` and per-input ``contributions``, which together sum to the log odds.

        Each split on a row's decision path changes the expected prediction. The change is attributed to the slot
        that was split on. ``slot_weights`` has one row per slot, which distributes its contribution across the inputs.
        """
        broadcast_trees = self._shared

        def compute_contributions(model_names: pa.Array, slots: pa.Array) -> pa.Array:
            base_log_odds = np.zeros(len(model_names))
            contributions = np.zeros((len(model_names), slot_weights.shape[1]))
            for _, trees, indices, features in _split_batch_by_model(
                broadcast_trees, model_names, slots
            ):
                base_log_odds[indices], contributions[indices] = (
                    trees.expected(0).sum(),
                    trees.contributions(features) @ slot_weights,
                )
            return pa.StructArray.from_arrays(
                [base_log_odds, _matrix_to_lists(contributions)],
                ["base_log_odds", "contributions"],
            )

        explain_udf = F.arrow_udf(
            compute_contributions, "base_log_odds double, contributions array<double>"
        ).asNondeterministic()
        return (
            vectors.withColumn("slots", explain_udf(MODEL_COLUMN, "slots"))
            .select("*", "slots.*")
            .drop("slots")
        )


def _split_batch_by_model(
    broadcast_trees: Broadcast, model_names: pa.Array, slots: pa.Array
) -> Iterator[tuple[str, TreeEnsemble, np.ndarray, np.ndarray]]:
    """Split a batch into single-model chunks, yielding (model name, trees, row indices, slot-major feature matrix)."""
    vectors = _lists_to_matrix(slots)
    for name, indices in _group_indices_by_name(model_names):
        for chunk_indices in np.split(
            indices, range(_SCORING_BATCH_SIZE, len(indices), _SCORING_BATCH_SIZE)
        ):
            yield name, TreeEnsemble(
                *broadcast_trees.value[name]
            ), chunk_indices, vectors[chunk_indices].T.copy()


def _group_indices_by_name(names: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = names.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return zip(
        encoded.dictionary.to_pylist(),
        np.split(np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()),
    )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
