"""Feature binning: candidate split points for each model and vector slot, from exact counts over all its rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.models.train_sets import TrainSet
from termwatch.models.vectors import MODEL_COLUMN, InputColumns, Slot
from termwatch.models.waves import NUM_BINS
from termwatch.operators.ordered import in_order
from termwatch.session import materialize

# Number of standard errors by which a categorical feature cross must exceed the AUC of both its columns to be selected.
_MIN_PAIR_EVIDENCE = 2.0


class BinGrid(NamedTuple):
    """The feature ``slots`` a model uses, each with a row of ``NUM_BINS`` ascending ``borders`` padded with infinity."""

    slots: np.ndarray
    borders: np.ndarray


def compute_bin_borders(vectors: DataFrame) -> DataFrame:
    """Compute fewer than ``NUM_BINS`` ``borders`` and the univariate ``auc`` per ``model`` and ``slot`` of labelled vectors.

    A border is the midpoint of two adjacent values. It is skipped if all rows with those values share one label,
    since the optimal split is never there (Fayyad and Irani, 1992). Spacing gives equal weight to row quantiles and
    distinct-value quantiles, so that one very frequent value does not force the others into a single bin.
    """
    group_keys = [MODEL_COLUMN, "slot"]
    value = F.col("value")
    prev_value = F.col("value_below")
    values = vectors.select(
        MODEL_COLUMN, "label", F.posexplode("slots").alias("slot", "value")
    )
    counts = values.groupBy(*group_keys, "value").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("dropouts"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    counts = materialize(counts)
    ranked = in_order(
        counts,
        group_keys,
        ["value"],
        position="values_below",
        size="all_values",
        sum_before={"rows_below": "rows"},
        total={"all_rows": "rows"},
        previous={"value_below": "value", "only_label_below": "only_label"},
        load=counts.count(),
    )
    quantile = (
        F.col("rows_below") / F.col("all_rows")
        + F.col("values_below") / F.col("all_values")
    ) / 2
    midpoint = F.when(
        (prev_value + value) / 2 < value, (prev_value + value) / 2
    ).otherwise(prev_value)
    is_boundary = F.coalesce(
        F.col("only_label") != F.col("only_label_below"), F.lit(True)
    )
    buckets = ranked.groupBy(*group_keys, F.floor(quantile * (NUM_BINS - 1))).agg(
        F.min(F.when(is_boundary, midpoint)).alias("border"),
        F.sum(F.col("dropouts") * (F.col("rows_below") + F.col("rows") / 2)).alias(
            "rank_sum"
        ),
        *(F.sum(name).cast("double").alias(name) for name in ("dropouts", "rows")),
    )
    dropouts = F.sum("dropouts")
    auc = F.try_divide(
        F.sum("rank_sum") - dropouts * dropouts / 2,
        dropouts * (F.sum("rows") - dropouts),
    )
    return buckets.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("border")).alias("borders"), auc.alias("auc")
    )


def build_bin_grids(
    vectors: DataFrame, train_sets: Sequence[TrainSet], inputs: InputColumns
) -> list[BinGrid]:
    """Build one bin grid per training set from the labelled ``vectors``."""
    slot_stats_by_model = defaultdict(dict)
    for row in compute_bin_borders(vectors).toArrow().to_pylist():
        slot_stats_by_model[row[MODEL_COLUMN]][row["slot"]] = row
    return [
        _build_bin_grid(slot_stats_by_model[train_set.name], train_set, inputs)
        for train_set in train_sets
    ]


def _build_bin_grid(
    slots: dict[int, dict], train_set: TrainSet, inputs: InputColumns
) -> BinGrid:
    """Build a model's grid, dropping constant slots and target encodings that beat neither chance nor their parts.

    A target encoding (effect) must have an AUC above 0.5, and a feature cross must also exceed the AUC of each of
    its columns. Out-of-fold encodings of predictive values correlate positively with the label. Other encodings
    correlate slightly negatively, because they exclude the row's own label, and trees would learn that artefact.
    """
    margin = _MIN_PAIR_EVIDENCE * math.sqrt(
        (train_set.labelled_rows + 1) / (12 * train_set.dropouts * train_set.stayers)
    )
    auc_by_column = {
        name: slots[index]["auc"]
        for index, name in enumerate(inputs.categories, len(inputs.numbers))
    }

    def auc_threshold(slot: Slot) -> float:
        return (
            max(0.5, *map(auc_by_column.get, slot.columns)) + margin
            if len(slot.columns) > 1
            else 0.5
        )

    non_constant = (
        (index, slot)
        for index, slot in enumerate(inputs.slots)
        if slots[index]["borders"]
    )
    selected = [
        index
        for index, slot in non_constant
        if not slot.is_effect or slots[index]["auc"] > auc_threshold(slot)
    ] or [0]
    borders = np.full((len(selected), NUM_BINS), np.inf)
    for row, slot in zip(borders, selected):
        row[: len(slots[slot]["borders"])] = slots[slot]["borders"]
    return BinGrid(np.array(selected, np.int32), borders)
