"""Frequent itemset mining for category and bigram combinations more associated with dropout than their subsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.labels import count_dropouts, is_labelled
from termwatch.functions.text import distinct_token_pairs
from termwatch.operators.itemsets import frequent_itemsets
from termwatch.operators.joins import join_lookup
from termwatch.vocabulary import CATEGORY_COLUMNS, LABEL, TEXT_COLUMNS


def observation_items() -> Column:
    """Build an array of ``column=value`` items from an observation's non-null categories and free-text bigrams."""

    def prefix_values(column: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{column}="), value))

    categories = (
        prefix_values(name, F.array(F.col(name).cast("string")))
        for name in CATEGORY_COLUMNS
    )
    bigrams = (
        prefix_values(name, distinct_token_pairs(F.col(name))) for name in TEXT_COLUMNS
    )
    return F.array_compact(F.concat(*categories, *bigrams))


def mine_risk_patterns(
    targets: DataFrame, min_rows: int = 20, min_percent: int = 1, max_items: int = 3
) -> DataFrame:
    """Return one row per itemset found in at least ``min_rows`` and ``min_percent`` of the labelled observations.

    Items are returned in ``trait_1``, ``trait_2``, etc., sorted by code point. ``best_part_rate`` is the highest
    ``dropout_rate`` among the subsets with one item fewer, or the overall dropout rate for a single-item set.
    """
    labelled = targets.filter(is_labelled())
    itemset = F.col("itemset")
    row_count, overall_rate = labelled.agg(
        F.count("*"), F.try_divide(count_dropouts(), F.count("*"))
    ).first()
    baskets = labelled.select(
        observation_items().alias("items"), F.col(LABEL).alias("dropouts")
    )
    patterns = frequent_itemsets(
        baskets,
        max(min_rows, -(-row_count * min_percent // 100)),
        max_items,
        ["dropouts"],
    )
    patterns = patterns.withColumn(
        "dropout_rate", F.col("dropouts") / F.col("row_count")
    )

    subsets = patterns.withColumn(
        "part",
        F.explode(F.transform(itemset, lambda item: F.array_remove(itemset, item))),
    )
    subset_rates = join_lookup(
        subsets,
        patterns.selectExpr("itemset AS part", "dropout_rate AS part_rate"),
        ["part"],
        "left",
    )
    max_subset_rate = F.coalesce(F.max("part_rate"), F.lit(overall_rate)).alias(
        "best_part_rate"
    )
    item_columns = (
        F.get(itemset, index).alias(f"trait_{index + 1}") for index in range(max_items)
    )
    return (
        subset_rates.groupBy(*patterns.columns)
        .agg(max_subset_rate)
        .select(*item_columns, "*")
        .drop("itemset")
    )
