"""Feature importance, at-risk rankings and per-prediction explanations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions.labels import is_labelled
from termwatch.functions.sql import quoted
from termwatch.models.ensembles import Ensembles
from termwatch.models.metrics import log_loss
from termwatch.models.saved import ModelSet
from termwatch.models.settings import ModelSettings
from termwatch.models.vectors import MODEL_COLUMN, ROW_KEY, TargetEncoder
from termwatch.operators.joins import join_lookup
from termwatch.operators.ordered import top_n_per_group
from termwatch.operators.reshape import explode_entries
from termwatch.operators.splitting import with_random_rank
from termwatch.session import materialize

DEFAULT_TOP_N = 20

# Sentinel input name for the baseline trial, in which nothing is permuted.
_BASELINE_INPUT = ""


def permutation_importance(
    models: ModelSet, test: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Compute each model's log loss on the labelled ``test`` rows before and after permuting each input.

    Inputs are permuted one at a time by a cyclic shift over randomly ordered rows.
    """
    inputs = models.encoder.inputs
    label = settings.label
    # Numeric and text inputs have dedicated slots, so one version of a row can permute them all. Categorical inputs
    # share slots with each other, so each is permuted in a separate version.
    versions = dict.fromkeys(inputs.columns, 1) | {
        name: version for version, name in enumerate(inputs.categories, 2)
    }
    encoded = _encode_permutations(
        models.encoder,
        models.with_model(test.filter(is_labelled(label))),
        versions,
        settings,
    )

    def build_slot_indices_sql(name: str) -> str:
        return f"array({', '.join(str(index) for index, slot in enumerate(inputs.slots) if name in slot.columns)})"

    trial_specs = {
        name: [str(version), build_slot_indices_sql(name)]
        for name, version in versions.items()
    }
    trials = explode_entries(
        {**trial_specs, _BASELINE_INPUT: ["0", "array(0)"]},
        "feature",
        "version",
        "borrowed",
    )
    permuted_slots = F.expr(
        "transform(versions[0], (own, i) -> if(array_contains(borrowed, i), versions[version][i], own))"
    )
    # Decimal sums are order-independent, so an input with no effect matches the baseline loss exactly.
    loss = log_loss(F.col("probability"), F.col(label)).cast("decimal(18, 15)")
    mean_loss = (F.sum(loss).cast("double") / F.count("*")).alias("shuffled_logloss")

    def compute_losses(ensembles: Ensembles, df: DataFrame) -> DataFrame:
        vectors = df.select("*", trials).select(
            MODEL_COLUMN, label, "feature", permuted_slots.alias("slots")
        )
        return ensembles.score(vectors).groupBy(MODEL_COLUMN, "feature").agg(mean_loss)

    losses = models.apply(encoded, compute_losses)
    model_window = Window.partitionBy(MODEL_COLUMN)
    baseline_loss = F.max(
        F.when(F.col("feature") == _BASELINE_INPUT, F.col("shuffled_logloss"))
    ).over(model_window)
    rank = F.row_number().over(
        model_window.orderBy(F.desc("shuffled_logloss"), "feature")
    )
    with_baseline = losses.withColumn("base_logloss", baseline_loss).filter(
        F.col("feature") != _BASELINE_INPUT
    )
    return with_baseline.select(
        MODEL_COLUMN,
        "feature",
        "base_logloss",
        "shuffled_logloss",
        rank.alias("importance_rank"),
    )


def _encode_permutations(
    encoder: TargetEncoder,
    df: DataFrame,
    versions: dict[str, int],
    settings: ModelSettings,
) -> DataFrame:
    """Encode each row as a ``versions`` array: the original vector, followed by the vectors with permuted inputs."""
    inputs = encoder.inputs
    label = settings.label
    version = F.col("version")
    packed = df.select(
        *ROW_KEY, label, F.struct(*map(quoted, inputs.columns)).alias("own")
    )
    ranked = materialize(
        with_random_rank(packed, [MODEL_COLUMN], "target_id", settings.seed)
    )
    next_rank = (F.col("draw") + 1) % F.col("group_rows")
    shifted = ranked.select(
        MODEL_COLUMN, next_rank.alias("draw"), F.col("own").alias("lent")
    )

    def select_input(name: str) -> Column:
        permuted = F.when(version == versions[name], F.col("lent")[name])
        return permuted.when(
            (version == 0) | F.lit(name in inputs.categories), F.col("own")[name]
        ).alias(name)

    version_ids = F.explode(F.sequence(F.lit(0), F.lit(1 + len(inputs.categories))))
    exploded = ranked.join(shifted, [MODEL_COLUMN, "draw"]).withColumn(
        "version", version_ids
    )
    exploded = exploded.select(
        F.struct("draw", version).alias("target_id"),
        MODEL_COLUMN,
        label,
        *map(select_input, inputs.columns),
    )
    sorted_vectors = F.sort_array(
        F.collect_list(F.struct("target_id.version", "slots"))
    )["slots"]
    return (
        encoder.encode(exploded, [label])
        .groupBy(MODEL_COLUMN, "target_id.draw", label)
        .agg(sorted_vectors.alias("versions"))
    )


def select_top_at_risk(scores: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` highest-risk observations per cohort and department, with each group's scored row count."""
    group_cols = ["cohort", "department"]
    top_rows = top_n_per_group(
        scores, group_cols, [F.desc("probability"), "target_id"], top_n, "risk_rank"
    )
    sizes = scores.groupBy(*group_cols).agg(F.count("*").alias("candidates"))
    return join_lookup(top_rows, sizes, group_cols).select(
        *group_cols, "risk_rank", "candidates", "target_id", "student_id", "probability"
    )


def explain_scores(models: ModelSet, df: DataFrame) -> DataFrame:
    """Return one row per observation and input, with its ``value`` and ``contribution`` to the log odds of dropout.

    An observation's contributions and ``base_log_odds`` sum to the log odds of its ``probability``.
    ``influence_rank`` orders its inputs by absolute contribution. The contribution of a pair of categorical
    inputs is split equally between the two.
    """
    inputs = models.encoder.inputs
    values = F.array(*(F.expr(f"string({quoted(name)})") for name in inputs.columns))
    vectors = models.encoder.encode(
        df.withColumn("_values", values), ["cohort", "student_id", "_values"]
    )
    slot_weights = np.array(
        [
            np.isin(inputs.columns, slot.columns) / len(slot.columns)
            for slot in inputs.slots
        ]
    )
    explained = models.apply(
        vectors,
        lambda ensembles, group_vectors: ensembles.explain(group_vectors, slot_weights),
    )

    log_odds = F.aggregate(
        "contributions", F.col("base_log_odds"), lambda acc, x: acc + x
    )
    sorted_contributions = F.sort_array(
        F.arrays_zip(
            F.transform("contributions", lambda x: -F.abs(x)).alias("order"),
            F.lit(inputs.columns).alias("feature"),
            F.col("_values").alias("value"),
            F.col("contributions").alias("contribution"),
        )
    )
    scored = explained.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
    contribution = F.col("input.contribution")
    return scored.select(
        "*", F.posexplode(sorted_contributions).alias("index", "input")
    ).select(
        "target_id",
        "cohort",
        "student_id",
        "probability",
        "base_log_odds",
        (F.col("index") + 1).alias("influence_rank"),
        "input.feature",
        "input.value",
        contribution,
        F.when(contribution > 0, "up")
        .when(contribution < 0, "down")
        .otherwise("none")
        .alias("direction"),
    )
