"""Join and union helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions.sql import quoted


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Use this to join an aggregate back to its source rows. A regular join would reuse the aggregate's
    partitioning, which prevents adaptive query execution from splitting hot keys. Null-safe keys
    give the join its own shuffles, so Spark broadcasts the lookup if it is small at runtime and
    otherwise splits hot keys across tasks.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Apply to one side when both grow with the data.

    Spark estimates table size from compressed files and counts an array as one element. Wide or exploded
    tables can therefore appear small enough to broadcast even at a hundred times the threshold.
    """
    return df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
