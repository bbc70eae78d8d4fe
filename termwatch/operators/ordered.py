"""Row positions, running sums and lag/lead values within ordered groups of any size.

A window function processes each group in a single task, which fails when one cohort or pass accounts for
a third of the data. ``in_order`` therefore counts the rows per group first. Groups that fit in a task use a
regular window. Larger groups are range-partitioned into consecutive blocks; the same window is applied to
each block and corrected with a one-row summary of the surrounding blocks. The results are identical.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from termwatch.operators.joins import join_lookup
from termwatch.operators.sizing import repartition_for_load
from termwatch.session import materialize, materialize_if_nonempty

GROUP_ROWS_SETTING = "spark.termwatch.maxGroupRows"
DEFAULT_GROUP_ROWS = 500_000


@dataclass(frozen=True)
class _WindowAggregates:
    """Window aggregates to compute. Each field maps output column names to source columns."""

    sum_before: Mapping[str, str]
    total: Mapping[str, str]
    previous: Mapping[str, str]
    following: Mapping[str, str]

    def over(self, window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: F.coalesce(F.sum(source).over(preceding_frame), F.lit(0))
                for name, source in self.sum_before.items()
            },
            **{
                name: F.sum(source).over(full_frame)
                for name, source in self.total.items()
            },
            **{
                name: F.lag(source).over(window)
                for name, source in self.previous.items()
            },
            **{
                name: F.lead(source).over(window)
                for name, source in self.following.items()
            },
        }


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group or key that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    position: str | None = None,
    size: str | None = None,
    sum_before: Mapping[str, str] | None = None,
    total: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    most_rows: DataFrame | None = None,
    load: int = 0,
) -> DataFrame:
    """Add window function columns, partitioned by ``keys`` and sorted by ``order_by``.

    ``position`` and ``size`` name the output columns for the zero-based row index and the group size.
    ``sum_before``, ``total``, ``previous`` and ``following`` map output names to source columns and
    compute the sum over preceding rows, the group total, the lag and the lead, respectively.

    Computing group sizes evaluates ``rows`` an extra time. For an expensive input, materialize it or pass
    ``most_rows``: a cheaper table with the ``keys`` and a ``rows`` column that sums to at least each group's size.
    If ``load``, the estimated total row count, is given, partitions are sized by row count instead of bytes.
    """
    aggregates = _WindowAggregates(
        sum_before={**(sum_before or {}), **({position: "_one"} if position else {})},
        total={**(total or {}), **({size: "_one"} if size else {})},
        previous=previous or {},
        following=following or {},
    )
    max_group_rows = get_max_group_rows(rows.sparkSession)
    counts_df = (
        rows.select(*keys, F.lit(1).alias("rows")) if most_rows is None else most_rows
    )
    hot_keys_df = materialize_if_nonempty(
        counts_df.groupBy(*keys)
        .agg(F.sum("rows").alias("_rows"))
        .filter(F.col("_rows") > max_group_rows)
    )
    rows = rows.withColumn("_one", F.lit(1))
    window_cols = aggregates.over(Window.partitionBy(*keys).orderBy(*order_by))
    if hot_keys_df is None:
        return (
            repartition_for_load(rows, load, *keys)
            .withColumns(window_cols)
            .drop("_one")
        )

    block_count = math.ceil(hot_keys_df.agg(F.sum("_rows")).first()[0] / max_group_rows)
    blocks_df = _range_partition_into_blocks(
        join_lookup(rows, hot_keys_df, keys, "left_semi"),
        [*keys, *order_by],
        block_count,
    )
    small_groups_df = repartition_for_load(
        join_lookup(rows, hot_keys_df, keys, "left_anti"), load, *keys
    ).withColumns(window_cols)
    return small_groups_df.unionByName(
        _aggregate_across_blocks(blocks_df, keys, aggregates, load)
    ).drop("_one")


def _range_partition_into_blocks(
    rows: DataFrame, order_by: Sequence[Column | str], block_count: int
) -> DataFrame:
    """Range-partition and sort the rows, adding a ``_block`` ID and a monotonically increasing ``_place``.

    Range bounds are sampled, so the result is materialized to give every reader and retry the same blocks.
    """
    sorted_df = rows.repartitionByRange(block_count, *order_by).sortWithinPartitions(
        *order_by
    )
    return materialize(
        sorted_df.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _aggregate_across_blocks(
    blocks_df: DataFrame, keys: Sequence[str], aggregates: _WindowAggregates, load: int
) -> DataFrame:
    block_keys = [*keys, "_block"]
    summaries_df = blocks_df.groupBy(*block_keys).agg(
        F.min("_place").alias("_first"),
        F.max("_place").alias("_last"),
        *(
            F.sum(source).alias(_cross_block_column_name(name))
            for name, source in {**aggregates.sum_before, **aggregates.total}.items()
        ),
        *(
            F.max_by(source, "_place").alias(_cross_block_column_name(name))
            for name, source in aggregates.previous.items()
        ),
        *(
            F.min_by(source, "_place").alias(_cross_block_column_name(name))
            for name, source in aggregates.following.items()
        ),
    )
    column_mappings = (
        aggregates.sum_before,
        aggregates.total,
        aggregates.previous,
        aggregates.following,
    )
    summary_aggregates = _WindowAggregates(
        *(
            {
                _cross_block_column_name(name): _cross_block_column_name(name)
                for name in mapping
            }
            for mapping in column_mappings
        )
    )
    cross_block_cols = summary_aggregates.over(
        Window.partitionBy(*keys).orderBy("_block")
    )
    within_block_cols = aggregates.over(
        Window.partitionBy(*block_keys).orderBy("_place")
    )

    is_first = F.col("_place") == F.col("_first")
    is_last = F.col("_place") == F.col("_last")
    corrected_cols = {
        **{
            name: F.col(name) + F.col(_cross_block_column_name(name))
            for name in aggregates.sum_before
        },
        **{name: F.col(_cross_block_column_name(name)) for name in aggregates.total},
        **{
            name: F.when(is_first, F.col(_cross_block_column_name(name))).otherwise(
                F.col(name)
            )
            for name in aggregates.previous
        },
        **{
            name: F.when(is_last, F.col(_cross_block_column_name(name))).otherwise(
                F.col(name)
            )
            for name in aggregates.following
        },
    }
    joined_df = join_lookup(
        repartition_for_load(blocks_df, load, *block_keys).withColumns(
            within_block_cols
        ),
        materialize(summaries_df.withColumns(cross_block_cols)),
        block_keys,
    )
    return joined_df.withColumns(corrected_cols).drop(
        "_block", "_place", "_first", "_last", *cross_block_cols
    )


def _cross_block_column_name(name: str) -> str:
    return f"_outer_{name}"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle, which avoids shuffling entire groups.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)
