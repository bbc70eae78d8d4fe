"""Frequent itemset mining with exact support counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.session import materialize


def frequent_itemsets(
    baskets: DataFrame, min_rows: int, max_size: int, amounts: Sequence[str] = ()
) -> DataFrame:
    """Return every sorted ``itemset`` of 1 to ``max_size`` strings found in ``items`` in at least ``min_rows`` rows.

    Each itemset includes its support as ``row_count`` and the sums of the ``amounts`` columns over those rows.
    Null items and duplicates within a row are ignored.

    Itemsets grow by one item per level. For each frequent itemset it contains, a row keeps only the suffix items that
    were also frequent with that itemset's parent, and rows with the same itemset and suffix are merged. Spark's
    ``FPGrowth`` has no size limit, so it would enumerate exponentially many itemsets when rows share many items.
    """
    sum_cols = ["row_count", *amounts]
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    sorted_items = F.sort_array(F.array_distinct(F.array_compact("items"))).alias(
        "later"
    )
    empty_itemset = F.array().cast("array<string>").alias("parent")
    frontier_df = baskets.select(
        empty_itemset, sorted_items, F.lit(1).alias("row_count"), *amounts
    )
    extended_itemset = F.array_append("parent", F.col("item"))

    levels = []
    for size in range(1, max_size + 1):
        merged_df = (
            frontier_df.filter(F.size("later") > 0)
            .groupBy("parent", "later")
            .agg(*sum_exprs)
        )
        merged_df = materialize(
            merged_df.withColumn("holder", F.monotonically_increasing_id())
        )
        candidates_df = merged_df.select(
            "holder", "parent", *sum_cols, F.explode("later").alias("item")
        )
        candidates_df = candidates_df.withColumn("itemset", extended_itemset)
        levels.append(
            materialize(
                candidates_df.groupBy("itemset")
                .agg(*sum_exprs)
                .filter(F.col("row_count") >= min_rows)
            )
        )
        if size < max_size:
            frequent_df = join_lookup(
                candidates_df, levels[-1].select("itemset"), ["itemset"], "left_semi"
            )
            extensions_df = frequent_df.groupBy("holder", "parent", *sum_cols).agg(
                F.sort_array(F.collect_list("item")).alias("all")
            )
            suffix = F.slice("all", F.col("place") + 2, F.size("all")).alias("later")
            exploded_df = extensions_df.select(
                "*", F.posexplode("all").alias("place", "item")
            )
            frontier_df = exploded_df.select(
                extended_itemset.alias("parent"), suffix, *sum_cols
            )
    return union_by_name(levels)
