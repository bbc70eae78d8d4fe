"""Class weights, category encodings and vocabularies, for any number of train sets at once.

``group_cols`` lists the columns that identify a train set. Fitted encodings remain DataFrames and are
applied with joins, so no list of categories or tokens has to fit on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions.labels import count_dropouts, is_labelled
from termwatch.functions.sql import aliased_exprs, string_literal
from termwatch.functions.text import distinct_tokens
from termwatch.operators.joins import join_lookup
from termwatch.operators.ordered import in_order
from termwatch.operators.reshape import melt
from termwatch.session import materialize
from termwatch.vocabulary import LABEL

# Prior dropout rate, used for unseen categories. It has the weight of one row.
PRIOR_RATE = 0.5

# The observed effect of a value with this many rows is shrunk by half.
_SHRINKAGE_ROWS = 5


def smoothed_rate(dropouts: Column, row_count: Column) -> Column:
    """Return the dropout rate smoothed towards the prior, with stronger smoothing for smaller samples."""
    return (dropouts + PRIOR_RATE) / (row_count + 1)


def add_class_weights(
    df: DataFrame, group_cols: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return the labelled rows with ``class_rows`` and a ``weight`` that balances the two classes."""
    labelled = df.filter(is_labelled(label))
    class_counts = labelled.groupBy(*group_cols, label).agg(
        F.count("*").alias("class_rows")
    )
    weight = F.max("class_rows").over(Window.partitionBy(*group_cols)) / F.col(
        "class_rows"
    )
    return join_lookup(
        labelled,
        materialize(class_counts.withColumn("weight", weight)),
        [*group_cols, label],
    )


def index_by_frequency(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, index_col: str
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties by code point with nulls last."""
    order = [F.desc("row_count"), F.asc_nulls_last(value_col)]
    indexed = in_order(
        materialize(counts), [*group_cols, "column_name"], order, position=index_col
    )
    return indexed.withColumn(index_col, F.col(index_col).cast("int"))


def _melt_categories(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    return df.select(*id_cols, melt(columns, "column_name", "category", "string"))


def _pivot_encodings(
    encoded: DataFrame, row_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    agg_exprs = {
        f"{name}_encoded": f"max(encoded) FILTER (WHERE column_name = {string_literal(name)})"
        for name in columns
    }
    return encoded.groupBy(*row_key).agg(*aliased_exprs(agg_exprs))


def compute_category_statistics(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute each category's labelled row count, dropout count and ``encoded`` rate. Null is its own category."""
    melted = _melt_categories(
        df.filter(is_labelled(label)), columns, *group_cols, label
    )
    counts = melted.groupBy(*group_cols, "column_name", "category").agg(
        F.count("*").alias("row_count"), count_dropouts(label).alias("dropouts")
    )
    return counts.withColumn(
        "encoded", smoothed_rate(F.col("dropouts"), F.col("row_count"))
    )


def ordered_target_encode(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    label: str = LABEL,
    seed: int | None = None,
) -> DataFrame:
    """Compute ``<column>_encoded`` for each labelled row from the preceding rows, excluding its own label.

    These are the ordered target statistics of Prokhorenkova et al. (NeurIPS 2018). Rows are ordered
    by ``target_id``, or randomly if ``seed`` is given.
    """
    order = (
        ["target_id"]
        if seed is None
        else [F.xxhash64("target_id", F.lit(seed)), "target_id"]
    )
    melted = _melt_categories(
        df.filter(is_labelled(label)), columns, *group_cols, "target_id", label
    )
    running_totals = in_order(
        melted,
        [*group_cols, "column_name", "category"],
        order,
        position="earlier",
        sum_before={"earlier_dropouts": label},
    )
    encoded = running_totals.withColumn(
        "encoded", smoothed_rate(F.col("earlier_dropouts"), F.col("earlier"))
    )
    return _pivot_encodings(encoded, ["target_id", *group_cols], columns)


def _tokens(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Explode each text into one row per distinct token. A text without tokens yields one row with a null token."""
    texts = df.select(*id_cols, melt(columns, "column_name", "text", "string"))
    return texts.select(
        *id_cols,
        "column_name",
        F.explode_outer(distinct_tokens(F.col("text"))).alias("token"),
    )


def build_token_dictionary(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Return every token in the labelled rows with its ``token_index``, row count and dropout count."""
    tokens = _tokens(df.filter(is_labelled(label)), columns, *group_cols, label).filter(
        F.col("token").isNotNull()
    )
    counts = tokens.groupBy(*group_cols, "column_name", "token").agg(
        F.count("*").alias("row_count"), count_dropouts(label).alias("dropouts")
    )
    return index_by_frequency(counts, group_cols, "token", "token_index")


def encode_text(
    df: DataFrame,
    dictionary: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return each row's sorted token indices as ``<column>_tokens`` and its out-of-vocabulary count as ``unseen_tokens``."""
    join_keys = [*group_cols, "column_name", "token"]
    tokens = join_lookup(
        _tokens(df, columns, *group_cols, "target_id"),
        dictionary.select(*join_keys, "token_index"),
        join_keys,
        "left",
    )
    index_exprs = {
        f"{name}_tokens": f"sort_array(collect_list(token_index) FILTER (WHERE column_name = {string_literal(name)}))"
        for name in columns
    }
    unseen_exprs = {"unseen_tokens": "int(count(token) - count(token_index))"}
    return tokens.groupBy("target_id", *group_cols).agg(
        *aliased_exprs(index_exprs | unseen_exprs)
    )


def compute_label_effects(
    df: DataFrame, values: DataFrame, group_cols: Sequence[str], num_folds: int
) -> DataFrame:
    """Compute each value's dropout rate minus its group's rate, shrunk towards 0 for rare values.

    ``values`` holds the (``part``, ``value``) pairs of the rows in ``df``; both have ``label`` and ``fold`` columns.
    Entry ``k`` of the ``effects`` array excludes fold ``k``, so it can encode that fold without target leakage.
    Entry ``num_folds`` uses all rows. A value present in every row gets 0 in every entry. ``row_count`` is the
    number of rows that have the value.
    """
    fold_filters = [f"FILTER (WHERE fold <> {fold})" for fold in range(num_folds + 1)]
    counts_sql = ", ".join(
        f"struct(count(*) {clause} AS rows, count_if(label = 1) {clause} AS dropouts)"
        for clause in fold_filters
    )
    value_counts = values.groupBy(*group_cols, "part", "value").agg(
        F.expr(f"array({counts_sql})").alias("of_value")
    )
    group_counts = df.groupBy(*group_cols).agg(
        F.expr(f"array({counts_sql})").alias("of_group")
    )

    def compute_effect(value_stats: Column, group_stats: Column) -> Column:
        expected = (
            value_stats["rows"]
            * group_stats["dropouts"]
            / F.greatest(group_stats["rows"], F.lit(1))
        )
        return (value_stats["dropouts"] - expected) / (
            value_stats["rows"] + _SHRINKAGE_ROWS
        )

    effects = F.zip_with("of_value", "of_group", compute_effect).alias("effects")
    row_count = F.col("of_value")[num_folds]["rows"].alias("row_count")
    return join_lookup(value_counts, group_counts, group_cols).select(
        *group_cols, "part", "value", effects, row_count
    )
