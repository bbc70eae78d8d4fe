"""Exact ranks and medians computed from value counts, so that ties collapse into a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.operators.ordered import in_order
from termwatch.session import materialize


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct value of ``value_col`` per group.

    ``group_rows`` and ``group_mean`` hold the group's row count and mean. Null values are excluded.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"))
    )
    counts = materialize(counts).withColumn("_mass", F.col("equal") * F.col(value_col))
    totals = {"group_rows": "equal", "_group_mass": "_mass"}
    ranked = in_order(
        counts, keys, [value_col], sum_before={"below": "equal"}, total=totals
    )
    derived_cols = {
        "above": F.col("group_rows") - F.col("below") - F.col("equal"),
        "group_mean": F.col("_group_mass") / F.col("group_rows"),
    }
    return ranked.withColumns(derived_cols).drop("_mass", "_group_mass")


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values when the count is even."""
    half = F.col("group_rows") / 2
    middle = compute_distribution(df, keys, value_col).filter(
        (F.col("below") <= half) & (F.col("above") <= half)
    )
    return middle.groupBy(*keys).agg(F.avg(value_col).alias("median"))
