"""Salted join of a large log to a lookup table when a join key, such as a shared pass, is heavily skewed.

Adaptive query execution only splits a skewed key once its compressed size exceeds a threshold, by which point
sorting it takes gigabytes. Rows are therefore counted per key first. Keys too large for one task are salted,
and their lookup rows are replicated once per salt value. The result is identical to a regular join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.operators.joins import join_lookup
from termwatch.operators.ordered import get_max_group_rows
from termwatch.operators.sizing import repartition_for_load
from termwatch.session import materialize_if_nonempty

# Salt buckets are hash-partitioned, so keep them small enough for several to fit in one task.
_SALTS_PER_TASK = 16


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    estimated_rows: int = 0,
) -> DataFrame:
    """Inner or left join on ``key``, salting the hot keys of ``df`` (including null) across multiple tasks.

    ``salt_by`` is a column that distinguishes rows with the same key, such as a row ID. If ``estimated_rows``
    is given, partitions are sized by row count instead of bytes.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    hot_keys_df = (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_group_rows)
    )
    salt_counts_df = materialize_if_nonempty(
        hot_keys_df.select(
            key,
            F.ceil(F.col("_rows") * _SALTS_PER_TASK / max_group_rows).alias("_slice"),
        )
    )
    if salt_counts_df is None:
        return repartition_for_load(df, estimated_rows, key).join(lookup_df, key, how)
    salt_count = F.coalesce("_slice", F.lit(1))
    row_salt = F.pmod(F.xxhash64(salt_by), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted_df = join_lookup(df, F.broadcast(salt_counts_df), [key], "left").withColumn(
        "_slice", row_salt
    )
    replicated_df = join_lookup(
        lookup_df, F.broadcast(salt_counts_df), [key], "left"
    ).withColumn("_slice", all_salts)
    # With a shuffle hash join, each task holds only its lookup partition and streams the other side without sorting.
    return (
        repartition_for_load(salted_df, estimated_rows, key, "_slice")
        .join(replicated_df.hint("shuffle_hash"), [key, "_slice"], how)
        .drop("_slice")
    )
