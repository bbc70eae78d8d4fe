"""Exact-size random splits that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.operators.joins import join_lookup
from termwatch.operators.ordered import in_order
from termwatch.session import materialize

SEED = 42
TEST_FRACTION = 0.2
MIN_ROWS_TO_SPLIT = 2


def with_random_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    seed: int = SEED,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add each row's random rank within its group as ``draw``, and the group size as ``group_rows``.

    Rows are ordered by a seeded hash of ``key``, which must be unique within a group. If ``group_cols`` is empty,
    the whole table is one group. Pass ``sizes``, with each group's count in a ``rows`` column, to skip counting.
    """
    hashed = df.withColumns({"_seed": F.lit(seed), "_hash": _seeded_hash(key, seed)})
    ranked = in_order(
        hashed,
        group_cols or ["_seed"],
        ["_hash", key],
        position="draw",
        size="group_rows",
        most_rows=sizes,
    )
    return ranked.drop("_seed", "_hash")


def train_test_split(
    df: DataFrame,
    group_cols: Sequence[str] = ("cohort",),
    key: str = "target_id",
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    min_rows: int = MIN_ROWS_TO_SPLIT,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(test_share * n)`` of a group's n rows, otherwise ``train``.

    The split is not stratified by label. Groups with fewer than ``min_rows`` rows are dropped. Only keys are ranked,
    to find each group's last test row; full rows are compared with that cutoff. See ``with_random_rank`` for ``sizes``.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    # Use decimal arithmetic because 0.07 * 100 is slightly greater than 7 in floating point.
    is_last_test = F.col("draw") + 1 == F.ceil(
        F.col("group_rows") * F.lit(Decimal(str(test_share)))
    )
    group_key = F.struct(F.lit(0), *group_cols)
    sort_key = F.struct(_seeded_hash(key, seed), key)
    ranked = with_random_rank(
        df.select(*group_cols, key), group_cols, key, seed, sizes
    ).filter(F.col("group_rows") >= min_rows)
    cutoffs = materialize(
        ranked.filter(is_last_test).select(
            group_key.alias("_group"), sort_key.alias("_last_test")
        )
    )
    split = F.when(sort_key <= F.col("_last_test"), "test").otherwise("train")
    with_cutoffs = join_lookup(df.withColumn("_group", group_key), cutoffs, ["_group"])
    return with_cutoffs.withColumn("split", split).drop(*cutoffs.columns)


def _seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to the given split and drop the ``split`` column."""
    return df.filter(F.col("split") == split).drop("split")


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column from 0 to ``num_folds - 1``; fold sizes differ by at most one row."""
    ranked = with_random_rank(df, (), key, seed)
    return ranked.withColumn("fold", (F.col("draw") % num_folds).cast("int")).drop(
        "draw", "group_rows"
    )
