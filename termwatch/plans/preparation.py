"""Jobs that prepare observations for training: splits, weights and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.features.families import ATTESTATION
from termwatch.models import encodings
from termwatch.models.binning import compute_bin_borders
from termwatch.models.settings import ModelSettings
from termwatch.models.train_sets import assign_cohort_models
from termwatch.models.vectors import MODEL_COLUMN, TargetEncoder
from termwatch.operators.splitting import train_test_split
from termwatch.plans.features import build_family_table
from termwatch.session import materialize, new_shared_path
from termwatch.sources.stored import save
from termwatch.sources.tables import read_records
from termwatch.vocabulary import CATEGORY_COLUMNS, LABEL, TEXT_COLUMNS


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each observation to train or test, with exact split sizes per cohort."""
    return train_test_split(
        read_records(spark, data_dir, "targets").select("target_id", "cohort")
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance dropouts and non-dropouts within each cohort."""
    labels = read_records(spark, data_dir, "targets").select(
        "target_id", "cohort", LABEL
    )
    return encodings.add_class_weights(labels, ["cohort"])


def category_label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a lookup table of smoothed dropout rates per cohort and category."""
    statistics = encodings.compute_category_statistics(
        read_records(spark, data_dir, "targets"), ["cohort"], CATEGORY_COLUMNS
    )
    indexed = encodings.index_by_frequency(
        statistics, ["cohort"], "category", "category_index"
    )
    lookup = indexed.select(
        "cohort",
        "column_name",
        "category",
        "category_index",
        "row_count",
        "dropouts",
        "encoded",
    )
    return save(lookup, new_shared_path(spark, "category-lookup"))


def ordered_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode categories using the dropout rate of preceding rows only, to avoid label leakage."""
    return encodings.ordered_target_encode(
        read_records(spark, data_dir, "targets"), ["cohort"], CATEGORY_COLUMNS
    )


def text_token_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each cohort's free-text vocabulary, with dropout counts per token."""
    tokens = encodings.build_token_dictionary(
        read_records(spark, data_dir, "targets"), ["cohort"], TEXT_COLUMNS
    )
    vocabulary = tokens.select(
        "cohort", "column_name", "token", "token_index", "row_count", "dropouts"
    )
    return save(vocabulary, new_shared_path(spark, "vocabulary"))


def text_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every observation's free text as token indices, using a vocabulary built from labelled rows."""
    targets = read_records(spark, data_dir, "targets")
    dictionary = materialize(
        encodings.build_token_dictionary(targets, [], TEXT_COLUMNS)
    )
    return encodings.encode_text(targets, dictionary, [], TEXT_COLUMNS)


def encoded_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's categories, tokens and their pairs, target-encoded per cohort, in millionths."""
    columns = ("target_id", "cohort", LABEL, *CATEGORY_COLUMNS, *TEXT_COLUMNS)
    df = assign_cohort_models(read_records(spark, data_dir, "targets").select(*columns))
    encoder = TargetEncoder.fit(
        df, ModelSettings(), new_shared_path(spark, "encodings")
    )
    values_by_name = F.map_from_arrays(
        F.lit([slot.name for slot in encoder.inputs.slots]), "slots"
    )
    return encoder.encode(df, ["cohort"]).select(
        "target_id", "cohort", F.explode(values_by_name).alias("input", "value")
    )


def feature_split_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper bin edges and univariate AUC of each academic feature for each cohort's model."""
    features = build_family_table(spark, data_dir, ATTESTATION)
    df = assign_cohort_models(
        features.select("target_id", "cohort", LABEL, *ATTESTATION.features)
    )
    encoder = TargetEncoder.fit(
        df, ModelSettings(), new_shared_path(spark, "encodings")
    )
    feature_name = F.lit(list(ATTESTATION.features))[F.col("slot")]
    bins = F.posexplode("borders").alias("bin", "border")
    borders = compute_bin_borders(encoder.labelled_vectors(df, LABEL))
    return borders.select(
        F.col(MODEL_COLUMN).alias("cohort"), feature_name.alias("feature"), "auc", bins
    )
