"""Persisted sets of boosted-tree classifiers: loading, scoring and reading learning curves.

A set has one model per value of the ``model`` column: a cohort, a fold, or a single name for all rows.
Each run is stored in its own directory and is committed by writing its manifest::

    <path>/run-000000-<id>/manifest.json
                           encodings, outcomes
                           models/folder=<name>/*.parquet (trees), *.tsv (learning curve)
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.functions.text import folder_name
from termwatch.models.ensembles import TREES_SCHEMA, Ensembles
from termwatch.models.train_sets import (
    FAILED,
    HAS_BOTH_CLASSES,
    TRAIN_SETS_SCHEMA,
    TRAINED,
    TrainSet,
    iter_train_set_groups,
    iter_groups_with_rows,
)
from termwatch.models.vectors import MODEL_COLUMN, TargetEncoder, InputColumns
from termwatch.operators.joins import join_lookup
from termwatch.session import materialize, materialize_parts, create_local_dataframe
from termwatch.sources import filesystem

CURVE_CSV_OPTIONS = {"sep": "\t", "header": "true", "extension": "tsv"}

_MANIFEST_FILE = "manifest.json"
_CURVE_SCHEMA = "iteration int, accuracy double, logloss double"


@dataclass(frozen=True)
class ModelSet:
    """Saved models that share one encoder. At most ``group_size`` of them are loaded at a time."""

    spark: SparkSession
    folder: str
    encoder: TargetEncoder
    group_size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelSet:
        """Load the latest committed run under ``path``."""
        run_name = find_latest_run(spark, path)
        if run_name is None:
            raise FileNotFoundError(f"no models have been saved under {path}")
        run_path = f"{path}/{run_name}"
        manifest = filesystem.read_json(spark, f"{run_path}/{_MANIFEST_FILE}")
        encoder = TargetEncoder(
            spark,
            manifest["encodings"] or f"{run_path}/encodings",
            InputColumns(**manifest["inputs"]),
        )
        return cls(spark, run_path, encoder, manifest["group_size"])

    def commit(self, outcomes_df: DataFrame) -> ModelSet:
        """Write the training outcomes and then the manifest, which makes this run visible to ``load``."""
        outcomes_df.write.parquet(f"{self.folder}/outcomes")
        external_path = (
            None
            if self.encoder.path == f"{self.folder}/encodings"
            else self.encoder.path
        )
        manifest = {
            "inputs": asdict(self.encoder.inputs),
            "encodings": external_path,
            "group_size": self.group_size,
        }
        filesystem.write_json(self.spark, f"{self.folder}/{_MANIFEST_FILE}", manifest)
        return self

    @property
    def outcomes(self) -> DataFrame:
        """The table of training sets, with the training outcome of each."""
        return self.spark.read.schema(TRAIN_SETS_SCHEMA).parquet(
            f"{self.folder}/outcomes"
        )

    def raise_on_error(self) -> ModelSet:
        """Raise if a model with both classes failed to fit, so callers don't silently lose that model's rows."""
        if (
            failed := self.outcomes.filter(F.col("status") == FAILED)
            .filter(HAS_BOTH_CLASSES)
            .first()
        ):
            raise RuntimeError(
                f"fitting the model {failed[MODEL_COLUMN]!r} failed: {failed.reason}"
            )
        return self

    def report(self) -> DataFrame:
        """Return each training set's row count, status, reason (if untrained) and number of boosting rounds."""
        return self.outcomes.select(
            MODEL_COLUMN, "train_rows", "status", "reason", "rounds"
        )

    def train_set(self, name: str) -> TrainSet:
        """Look up a training set by name."""
        ((train_set,),) = iter_train_set_groups(
            self.outcomes.filter(F.col(MODEL_COLUMN) == name), 1
        )
        return train_set

    def folder_of(self, train_set: TrainSet) -> str:
        """Return the partition directory of a training set's model."""
        return f"{self.folder}/models/folder={train_set.folder}"

    @property
    def trained(self) -> DataFrame:
        """The training sets that have a trained model."""
        return self.outcomes.filter(F.col("status") == TRAINED)

    def add_trees(self, trees_df: DataFrame) -> None:
        """Append ``TREES_SCHEMA`` rows to each model's partition. Call this before committing the run."""
        _partition_by_folder(trees_df).write.mode("append").partitionBy(
            "folder"
        ).parquet(f"{self.folder}/models")

    def add_curves(self, curves_df: DataFrame) -> None:
        """Write each model's learning curve as TSV alongside its trees."""
        writer = (
            _partition_by_folder(curves_df)
            .drop(MODEL_COLUMN)
            .write.mode("append")
            .options(**CURVE_CSV_OPTIONS)
        )
        writer.partitionBy("folder").csv(f"{self.folder}/models")

    def trees(self) -> DataFrame:
        """Read the trees of all models as ``TREES_SCHEMA`` rows."""
        return self._model_files(
            TREES_SCHEMA, "parquet", pathGlobFilter="*.parquet"
        ).drop("folder")

    def training_curves(self) -> DataFrame:
        """Read the saved class-balanced accuracy and log loss for each boosting round."""
        curves_df = self._model_files(
            _CURVE_SCHEMA, "csv", pathGlobFilter="*.tsv", **CURVE_CSV_OPTIONS
        )
        joined_df = join_lookup(
            curves_df, self.trained.select("folder", MODEL_COLUMN), ["folder"]
        )
        return joined_df.select(MODEL_COLUMN, "iteration", "accuracy", "logloss")

    def with_model(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that have a trained model."""
        return join_lookup(
            df, self.trained.select(MODEL_COLUMN), [MODEL_COLUMN], "left_semi"
        )

    def apply(
        self, vectors: DataFrame, transform: Callable[[Ensembles, DataFrame], DataFrame]
    ) -> DataFrame:
        """Load each group of models, call ``transform`` on it and its ``vectors``, and materialize the results."""

        def iter_results() -> Iterator[DataFrame]:
            for group, group_df in iter_groups_with_rows(
                self.trained, self.group_size, self.with_model(vectors)
            ):
                model_paths = (
                    filesystem.escape_glob(self.folder_of(train_set))
                    for train_set in group
                )
                trees_df = self.spark.read.schema(TREES_SCHEMA).parquet(
                    *model_paths, pathGlobFilter="*.parquet"
                )
                with closing(Ensembles.read(trees_df)) as ensembles:
                    yield transform(ensembles, group_df)

        return materialize_parts(
            iter_results(), transform(Ensembles(self.spark, {}), vectors).limit(0)
        )

    def score(
        self, df: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``target_id``, ``model``, the ``passthrough_columns`` and the dropout ``probability``.

        Rows without a trained model are dropped. Rows with nulls or unseen values are still scored.
        """
        return self.predict(self.encoder.encode(df, passthrough_columns))

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Replace each row's feature vector with the ``probability`` predicted by its model."""
        return self.apply(vectors, Ensembles.score)

    def curves_on(self, df: DataFrame, label: str) -> DataFrame:
        """Compute the unweighted accuracy and log loss after each round on the labelled evaluation set ``df``."""
        vectors = self.encoder.labelled_vectors(df, label)
        return self.apply(
            vectors,
            lambda ensembles, group_df: ensembles.curves(group_df, balanced=False),
        )

    def cut(self, rounds_df: DataFrame, path: str) -> ModelSet:
        """Save a new run under ``path``, truncating each ``model`` in ``rounds_df`` to its first ``rounds`` trees.

        The new run references this run's encodings.
        """
        truncated = replace(self, folder=new_run_path(self.spark, path))
        outcomes_df = self.outcomes.join(
            rounds_df.select(MODEL_COLUMN, F.col("rounds").cast("int").alias("kept")),
            MODEL_COLUMN,
            "left",
        )
        outcomes_df = materialize(
            outcomes_df.withColumn("rounds", F.coalesce("kept", "rounds")).drop("kept")
        )
        trees_df = join_lookup(
            self.trees(), outcomes_df.select(MODEL_COLUMN, "rounds"), [MODEL_COLUMN]
        )
        truncated.add_trees(
            trees_df.filter(F.col("iteration") < F.col("rounds")).drop("rounds")
        )
        return truncated.commit(outcomes_df)

    def _model_files(self, columns: str, file_format: str, **options: str) -> DataFrame:
        path = f"{self.folder}/models"
        schema = f"{columns}, folder string"
        if not filesystem.exists(self.spark, path):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.load(
            filesystem.escape_glob(path), file_format, schema, **options
        )


def _partition_by_folder(df: DataFrame) -> DataFrame:
    """Repartition by model folder and sort by iteration. ``df`` has one row per model and round."""
    keyed_df = df.withColumn("folder", folder_name(F.col(MODEL_COLUMN)))
    return keyed_df.repartition("folder").sortWithinPartitions("folder", "iteration")


def find_latest_run(spark: SparkSession, path: str) -> str | None:
    """Return the name of the latest committed run under ``path``, or ``None`` if there is none."""
    return max(
        filesystem.list_folders_containing(spark, path, _MANIFEST_FILE), default=None
    )


def new_run_path(spark: SparkSession, path: str) -> str:
    """Return a unique run path under ``path`` that sorts after all committed runs."""
    latest_run = find_latest_run(spark, path)
    run_number = int(latest_run.split("-")[1]) + 1 if latest_run else 0
    return f"{path}/run-{run_number:06d}-{uuid.uuid4().hex[:12]}"


def find_interrupted_runs(spark: SparkSession, run_path: str) -> list[str]:
    """Given a ``new_run_path``, return the paths of other runs since the last commit, which share its run number."""
    path, _, run_name = run_path.rpartition("/")
    attempts = filesystem.list_names_descending(
        spark, path, run_name.rpartition("-")[0] + "-"
    )
    return [f"{path}/{attempt}" for attempt in attempts if attempt != run_name]
