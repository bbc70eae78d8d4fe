"""Assigning rows to models and summarizing each model's training set."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions.text import folder_name
from termwatch.models.vectors import (
    MODEL_COLUMN,
    VectorTable,
    repartition_for_training,
    with_feature_vector,
)

POOLED_MODEL_NAME = "all_cohorts"
TRAINED = "trained"
SKIPPED = "skipped"
FAILED = "failed"

# The columns correspond to the fields of ``TrainSet``.
TRAIN_SETS_SCHEMA = f"""
    {MODEL_COLUMN} string, folder string, train_rows bigint, dropouts bigint, stayers bigint,
    used_slots array<int>, status string, reason string, rounds int
"""
HAS_BOTH_CLASSES = "dropouts > 0 AND stayers > 0"


def assign_cohort_models(df: DataFrame) -> DataFrame:
    """Assign each row to its cohort's model."""
    return df.withColumn(MODEL_COLUMN, F.col("cohort"))


def assign_models_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each row to a model named by the JSON array of its values in ``columns``. Null counts as a value."""
    return df.withColumn(
        MODEL_COLUMN,
        F.to_json(F.array(*(F.col(name).cast("string") for name in columns))),
    )


def assign_pooled_model(df: DataFrame) -> DataFrame:
    """Assign all rows to one model."""
    return df.withColumn(MODEL_COLUMN, F.lit(POOLED_MODEL_NAME))


@dataclass(frozen=True)
class TrainSet:
    """Metadata and training outcome for one training set. ``used_slots`` holds its model's feature indices."""

    name: str
    folder: str
    train_rows: int
    dropouts: int
    stayers: int
    used_slots: Sequence[int] | None = None
    status: str | None = None
    reason: str | None = None
    rounds: int | None = None

    @property
    def labelled_rows(self) -> int:
        return self.dropouts + self.stayers

    @property
    def has_both_classes(self) -> bool:
        return self.dropouts > 0 and self.stayers > 0

    def weighted(self, vectors: VectorTable) -> DataFrame:
        """Return this set's vectors with a class ``weight``: the majority class size divided by the row's class size."""
        weight = F.expr(
            f"{max(self.dropouts, self.stayers)} / if(label = 1, {self.dropouts}, {self.stayers})"
        )
        train_df = repartition_for_training(
            vectors.in_folders([self.folder]), self.labelled_rows, ["target_id"]
        )
        return with_feature_vector(train_df).withColumn("weight", weight)


def summarize_train_sets(train_df: DataFrame, label: str) -> DataFrame:
    """Return the row count and class counts of each model's training set, before fitting."""
    return train_df.groupBy(MODEL_COLUMN).agg(
        folder_name(F.col(MODEL_COLUMN)).alias("folder"),
        F.count("*").alias("train_rows"),
        F.count_if(F.col(label) == 1).alias("dropouts"),
        F.count_if(F.col(label) == 0).alias("stayers"),
    )


def iter_train_set_groups(
    train_sets_df: DataFrame, group_size: int
) -> Iterator[tuple[TrainSet, ...]]:
    """Stream training sets to the driver in groups of ``group_size``, since the cohort count grows with the data."""
    rows = train_sets_df.withColumnRenamed(MODEL_COLUMN, "name").toLocalIterator()
    return batched((TrainSet(**row.asDict()) for row in rows), group_size)


def iter_groups_with_rows(
    train_sets_df: DataFrame, group_size: int, *dfs: DataFrame
) -> Iterator[tuple[Sequence[TrainSet], *tuple[DataFrame, ...]]]:
    """Yield each group of training sets with its rows from ``dfs``, which must only contain the listed models.

    With multiple groups, the DataFrames are first written partitioned by model, so each group scans only its own rows.
    """
    groups = iter_train_set_groups(train_sets_df, group_size)
    first_two = list(islice(groups, 2))
    if len(first_two) < 2:
        yield from ((group, *dfs) for group in first_two)
        return
    vector_tables = list(map(VectorTable.write, dfs))
    for group in chain(first_two, groups):
        yield group, *(
            table.in_folders([train_set.folder for train_set in group])
            for table in vector_tables
        )
