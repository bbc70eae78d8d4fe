"""Encode feature rows as numeric vectors for training tree models.

The ``model`` column identifies each row's model, so all models are encoded in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from termwatch.functions.labels import is_labelled
from termwatch.functions.sql import quoted
from termwatch.functions.text import distinct_token_pairs, distinct_tokens, folder_name
from termwatch.models import encodings
from termwatch.models.settings import ModelSettings
from termwatch.operators.joins import join_lookup, disable_broadcast
from termwatch.operators.sizing import repartition_for_load
from termwatch.session import materialize, new_scratch_path
from termwatch.sources.feature_sets import SET_NAME_COLUMN

MODEL_COLUMN = "model"
ROW_KEY = ["target_id", MODEL_COLUMN]

_FOLDER_COLUMN = "model_folder"
_EFFECTS_SCHEMA = f"{MODEL_COLUMN} string, part int, value string, effects array<double>, row_count bigint"
_VALUE_KEY = [MODEL_COLUMN, "part", "value"]
_NUM_FOLDS = 5

# Size limit for broadcasting the effects of the most frequent values, and the per-entry overhead excluding strings.
_BROADCAST_BYTES = 24 << 20
_ENTRY_BYTES = 160

# Aggregations that produce a text column's slots: token effects first, then bigram effects.
_EFFECT_AGGREGATES = {
    "sum": "sum({effect})",
    "highest": "max({effect})",
    "lowest": "min({effect})",
}
_TEXT_SLOTS = {
    "words": _EFFECT_AGGREGATES | {"count": "count(value)"},
    "word pairs": _EFFECT_AGGREGATES,
}
# Effects are quantized to integer multiples of this unit, so their sum is independent of summation order.
_EFFECT_UNIT = 1e-6
# A token of about eight characters yields two values: a unigram and a bigram.
_CHARACTERS_PER_VALUE = 4

# Trees do not accept nulls, so missing numbers get a value below all others, which a single split can isolate.
_MISSING_SENTINEL = -1e30

# Training runs many short passes: smaller tasks are dominated by startup overhead, larger ones strain memory.
_ROWS_PER_TASK = 100_000


def repartition_for_training(
    rows: DataFrame, count: int, key: Sequence[str]
) -> DataFrame:
    """Repartition and sort ``rows`` deterministically, based only on the row ``count`` and ``key``.

    Partitioning affects sampling and rounding in ``pyspark.ml``, so this makes training reproducible on any cluster.
    """
    return rows.repartition(
        max(1, math.ceil(count / _ROWS_PER_TASK)), *key
    ).sortWithinPartitions(*key)


class Slot(NamedTuple):
    """A feature vector element: its one or two source ``columns``, and whether it is target-encoded."""

    name: str
    columns: Sequence[str]
    is_effect: bool


@dataclass(frozen=True)
class InputColumns:
    """Input columns grouped by type, in vector order: numeric, categorical, categorical ``pairs``, and text."""

    numbers: Sequence[str]
    categories: Sequence[str]
    texts: Sequence[str]
    pairs: Sequence[Sequence[str]] = ()

    @classmethod
    def of(cls, schema: StructType, settings: ModelSettings) -> InputColumns:
        """Classify a feature table's columns using their data types and the settings."""
        numeric_cols = []
        categorical_cols = []
        text_cols = []
        for field in schema:
            if field.name in (
                *settings.drop_columns,
                settings.label,
                SET_NAME_COLUMN,
                *ROW_KEY,
            ):
                continue
            if field.name in settings.text_columns:
                text_cols.append(field.name)
            elif (
                isinstance(field.dataType, (NumericType, BooleanType))
                and field.name not in settings.category_columns
            ):
                numeric_cols.append(field.name)
            else:
                categorical_cols.append(field.name)
        return cls(
            numeric_cols,
            categorical_cols,
            text_cols,
            list(combinations(categorical_cols[: settings.paired_categories], 2)),
        )

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories, *self.texts]

    @property
    def slots(self) -> list[Slot]:
        """Metadata for each element of the feature vector, in order."""
        return [
            *(Slot(name, [name], False) for name in self.numbers),
            *(Slot(name, [name], True) for name in self.categories),
            *(Slot(" & ".join(pair), pair, True) for pair in self.pairs),
            *(
                Slot(
                    f"{name} {ngram_type}: {aggregate}",
                    [name],
                    aggregate in _EFFECT_AGGREGATES,
                )
                for name in self.texts
                for ngram_type, aggregates in _TEXT_SLOTS.items()
                for aggregate in aggregates
            ),
        ]

    def values(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Explode each row into one row per ``part`` and ``value`` to target-encode. Null counts as a value.

        Each categorical column and each categorical pair is a single-valued part. These are followed by two parts
        per text column: its distinct tokens and its distinct bigrams.
        """
        category_exprs = [f"string({quoted(name)})" for name in self.categories]
        for left, right in (map(quoted, pair) for pair in self.pairs):
            category_exprs.append(
                f"hex(xxhash64(string({left}), isnull({left}), string({right})))"
            )
        text_cols = (F.col(quoted(name)).cast("string") for name in self.texts)
        token_arrays = [
            tokenize(text)
            for text in text_cols
            for tokenize in (distinct_tokens, distinct_token_pairs)
        ]
        parts = F.array(
            *(F.expr(f"array({expr})") for expr in category_exprs), *token_arrays
        )
        # Spark only uses codegen for the parts in a separate column, and needs an outer explode to evaluate them once.
        parts_df = rows.withColumn("_parts", parts).select(
            *passthrough_cols, F.posexplode_outer("_parts").alias("part", "values")
        )
        return parts_df.select(
            *passthrough_cols, "part", F.explode_outer("values").alias("value")
        )

    def value_count(self, rows: DataFrame) -> int:
        """Estimate the number of rows that ``values`` returns, without exploding the input."""
        length_exprs = (
            f"length(coalesce(string({quoted(name)}), ''))" for name in self.texts
        )
        part_count = (
            len(self.categories) + len(self.pairs) + len(_TEXT_SLOTS) * len(self.texts)
        )
        values_per_row = " + ".join(
            [
                str(part_count),
                *(f"{length} DIV {_CHARACTERS_PER_VALUE}" for length in length_exprs),
            ]
        )
        return rows.selectExpr(f"sum({values_per_row})").first()[0] or 0


@dataclass(frozen=True)
class VectorTable:
    """Saved rows with their ``slots``, partitioned so that each model reads only its own rows."""

    rows: DataFrame

    @classmethod
    def write(cls, rows: DataFrame) -> VectorTable:
        """Write encoded rows to the shared scratch directory, partitioned by model."""
        path = new_scratch_path(rows.sparkSession)
        output_df = rows.withColumn(_FOLDER_COLUMN, folder_name(F.col(MODEL_COLUMN)))
        output_df.hint("rebalance", _FOLDER_COLUMN).write.partitionBy(
            _FOLDER_COLUMN
        ).parquet(path)
        return cls(rows.sparkSession.read.schema(output_df.schema).parquet(path))

    def in_folders(self, folders: Sequence[str]) -> DataFrame:
        """Return the rows in the given model partition folders."""
        return self.rows.filter(F.col(_FOLDER_COLUMN).isin(list(folders))).drop(
            _FOLDER_COLUMN
        )


def with_feature_vector(rows: DataFrame) -> DataFrame:
    """Replace the ``slots`` array with the ``features`` vector that ``pyspark.ml`` expects."""
    return rows.withColumn("features", array_to_vector("slots")).drop("slots")


@dataclass(frozen=True)
class TargetEncoder:
    """Per-model target encodings, saved under ``path``: each category, token and pair's effect on the dropout rate.

    Every value is encoded, however rare. Training rows use out-of-fold effects, so a value that is unique
    to a row cannot leak its label. Scoring rows use the effects computed from all training rows.
    """

    spark: SparkSession
    path: str
    inputs: InputColumns

    @classmethod
    def fit(cls, train: DataFrame, settings: ModelSettings, path: str) -> TargetEncoder:
        """Fit the encodings on the labelled ``train`` rows and write them to the new directory ``path``."""
        inputs = InputColumns.of(train.schema, settings)
        if inputs.categories or inputs.texts:
            outcome = F.struct(
                F.col(settings.label).alias("label"), _fold_index().alias("fold")
            )
            labelled_df = train.filter(is_labelled(settings.label)).withColumn(
                "_outcome", outcome
            )
            values = inputs.values(
                repartition_for_load(
                    labelled_df, inputs.value_count(labelled_df), *ROW_KEY
                ),
                MODEL_COLUMN,
                "_outcome",
            )
            rows = labelled_df.select(MODEL_COLUMN, "_outcome.*")
            values = values.select("*", "_outcome.*")
            encodings.compute_label_effects(
                rows, values, [MODEL_COLUMN], _NUM_FOLDS
            ).write.parquet(path)
        return cls(train.sparkSession, path, inputs)

    def encode(
        self,
        rows: DataFrame,
        passthrough_cols: Sequence[str] = (),
        out_of_fold: bool = False,
    ) -> DataFrame:
        """Return ``target_id``, ``model``, ``passthrough_cols``, and the encoded inputs as the ``slots`` array.

        Missing input columns and non-numeric text in numeric columns are treated as null.
        """
        return self._encode(
            rows,
            passthrough_cols,
            {"slots": _fold_index() if out_of_fold else F.lit(_NUM_FOLDS)},
        )

    def _encode(
        self,
        rows: DataFrame,
        passthrough_cols: Sequence[str],
        held_out_folds: Mapping[str, Column],
    ) -> DataFrame:
        """Build one feature array column per ``held_out_folds`` entry, using effects that exclude that fold."""
        inputs = self.inputs
        if missing_cols := [
            name for name in inputs.columns if name not in rows.columns
        ]:
            rows = rows.withColumns(dict.fromkeys(missing_cols, F.lit(None)))
        numeric_sql = _double_array_sql(
            f"try_cast({quoted(name)} AS double)" for name in inputs.numbers
        )
        clamped_sql = f"transform({numeric_sql}, x -> least(greatest(nanvl(x, NULL), {_MISSING_SENTINEL}), {-_MISSING_SENTINEL}))"
        numeric_df = rows.selectExpr(
            *ROW_KEY,
            *map(quoted, passthrough_cols),
            *(f"{clamped_sql} AS {name}" for name in held_out_folds),
        )
        if not (inputs.categories or inputs.texts):
            return numeric_df

        load = inputs.value_count(rows)
        values = self._with_effects(
            inputs.values(repartition_for_load(rows, load, *ROW_KEY), *ROW_KEY), load
        )
        effects = {
            f"_{name}_effect": F.coalesce(
                (F.get("effects", fold) / _EFFECT_UNIT).cast("long"), F.lit(0)
            )
            for name, fold in held_out_folds.items()
        }
        first_text_part = len(inputs.categories) + len(inputs.pairs)
        fields_sql = ", ".join(f"double({effect}) AS {effect}" for effect in effects)
        categorical_sql = f"sort_array(collect_list(struct(part, {fields_sql})) FILTER (WHERE part < {first_text_part}))"
        text_template = _double_array_sql(
            f"{aggregate} FILTER (WHERE part = {part})"
            for part, slots in enumerate(
                [*_TEXT_SLOTS.values()] * len(inputs.texts), first_text_part
            )
            for aggregate in slots.values()
        )
        array_exprs = (
            f"concat(({categorical_sql}).{effect}, {text_template.format(effect=effect)}) AS {effect}"
            for effect in effects
        )
        aggregated_df = (
            values.withColumns(effects).groupBy(*ROW_KEY).agg(*map(F.expr, array_exprs))
        )
        joined_df = numeric_df.join(disable_broadcast(aggregated_df), ROW_KEY)
        feature_arrays = {
            name: F.concat(name, effect)
            for name, effect in zip(held_out_folds, effects)
        }
        return joined_df.withColumns(feature_arrays).drop(*effects)

    def _with_effects(self, values: DataFrame, load: int) -> DataFrame:
        """Join each value to its ``effects`` (null if unseen), broadcasting those of the most frequent values.

        Only values missing from the broadcast are shuffled. They are then repartitioned by row key for ``load``.
        """
        effects_df = self.spark.read.schema(_EFFECTS_SCHEMA).parquet(self.path)
        frequency_bucket = F.floor(F.log2(F.coalesce("row_count", F.lit(1))))
        estimated_bytes = F.sum(
            _ENTRY_BYTES + 2 * F.octet_length(F.concat_ws("", MODEL_COLUMN, "value"))
        )
        remaining_bytes = _BROADCAST_BYTES
        for bucket, bucket_bytes in sorted(
            effects_df.groupBy(frequency_bucket).agg(estimated_bytes).collect(),
            reverse=True,
        ):
            remaining_bytes -= bucket_bytes
            if remaining_bytes < 0:
                frequent_df = F.broadcast(effects_df.filter(frequency_bucket > bucket))
                rare_df = effects_df.filter(frequency_bucket <= bucket)
                broadcast_joined_df = join_lookup(
                    values, frequent_df, _VALUE_KEY, "left"
                )
                unmatched_df = broadcast_joined_df.filter("effects IS NULL").select(
                    *values.columns
                )
                shuffle_joined_df = join_lookup(
                    unmatched_df, disable_broadcast(rare_df), _VALUE_KEY, "left"
                )
                return broadcast_joined_df.filter("effects IS NOT NULL").unionByName(
                    repartition_for_load(shuffle_joined_df, load, *ROW_KEY)
                )
        return join_lookup(values, F.broadcast(effects_df), _VALUE_KEY, "left")

    def labelled_vectors(
        self, rows: DataFrame, label: str, out_of_fold: bool = False
    ) -> DataFrame:
        """Encode the labelled rows and rename their outcome column to ``label``."""
        return self.encode(
            rows.filter(is_labelled(label)), [label], out_of_fold
        ).withColumnRenamed(label, "label")

    def labelled_both_ways(
        self, rows: DataFrame, label: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the out-of-fold and scoring versions of ``labelled_vectors``, exploding the values only once."""
        held_out_folds = {"slots": _fold_index(), "_scored": F.lit(_NUM_FOLDS)}
        encoded_df = self._encode(
            rows.filter(is_labelled(label)), [label], held_out_folds
        )
        vectors_df = materialize(encoded_df.withColumnRenamed(label, "label"))
        return vectors_df.drop("_scored"), vectors_df.drop("slots").withColumnRenamed(
            "_scored", "slots"
        )


def _fold_index() -> Column:
    return F.pmod(F.xxhash64(F.lit("fold"), "target_id"), F.lit(_NUM_FOLDS)).cast("int")


def _double_array_sql(exprs: Iterable[str]) -> str:
    return f"CAST(array({', '.join(exprs)}) AS array<double>)"
