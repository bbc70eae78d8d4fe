"""Point-in-time joins between observations and the facts known at observation time.

A feature depends only on the student and the observation's time bounds, so features are
computed once per distinct window and then joined back to every observation with that window.

A single student can have a very large number of both windows and facts. Sums therefore use running
totals, which avoid generating window-fact pairs. When the pairs are needed, ``range_join`` finds
them without a Cartesian product of that student's windows and facts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions.sql import aliased_exprs, select_columns
from termwatch.functions.text import blank_if_null
from termwatch.operators.joins import join_lookup, disable_broadcast, union_by_name
from termwatch.operators.ordered import in_order
from termwatch.operators.range_join import (
    AFTER,
    BEFORE,
    as_of_join,
    find_skewed_students,
    join_candidate_pairs,
    salted_span_join,
)
from termwatch.session import materialize

WINDOW_KEY = ("student_id", "global_start_date", "end_date")
CUT_OFF_KEY = ("student_id", "end_date")

# Columns that splitting and training add to a feature table.
_RESERVED_COLUMNS = ("split", "draw", "group_rows", "model", "set_name")


def distinct_windows(
    targets: DataFrame, window_keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Return the distinct combinations of student and time bounds, dropping those with nulls, which cannot match."""
    return targets.select(*window_keys).dropna().distinct()


def is_inside_window(event_time: Column) -> Column:
    """Check whether ``event_time`` is strictly between the start of studies and the cut-off."""
    # Without the coalesce, Spark infers an IS NOT NULL filter at the scan and parses every date twice.
    return F.coalesce(
        (event_time > F.col("global_start_date")) & (event_time < F.col("end_date")),
        F.lit(False),
    )


def is_at_or_before_cut_off(event_time: Column) -> Column:
    """Check whether ``event_time`` is at or before the cut-off, with no lower bound."""
    return event_time <= F.col("end_date")


def join_by_student(
    windows: DataFrame,
    facts: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join on ``student_id``, splitting each skewed student's window-fact pairs across tasks."""
    return salted_span_join(windows, facts, ["student_id"], how, also_on)


def interval_join(
    windows: DataFrame, facts: DataFrame, event_time: Column
) -> DataFrame:
    """Join each window to the student's facts that fall strictly inside it."""
    candidates_df = join_candidate_pairs(
        windows, facts, event_time, ("global_start_date", AFTER), ("end_date", BEFORE)
    )
    return candidates_df.filter(is_inside_window(event_time))


def cutoff_join(cut_offs: DataFrame, facts: DataFrame, event_time: Column) -> DataFrame:
    """Join each cut-off to all of the student's facts at or before it."""
    return join_candidate_pairs(
        cut_offs, facts, event_time, None, ("end_date", AFTER)
    ).filter(is_at_or_before_cut_off(event_time))


def summarise_histories(
    cut_offs: DataFrame,
    facts: DataFrame,
    event_time: Column,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarise`` to the ``cutoff_join`` of distinct ``cut_offs``, returning at most one row per cut-off.

    Cut-offs with no facts between them share the same history. For skewed students, an as-of join therefore maps
    each cut-off to the time of its latest fact, so that each history is summarised only once.
    """
    skewed_students = find_skewed_students(cut_offs)
    if skewed_students is None:
        return summarise(
            cut_offs.join(disable_broadcast(facts), "student_id").filter(
                is_at_or_before_cut_off(event_time)
            )
        )
    skewed_cut_offs, skewed_facts = (
        join_lookup(df, skewed_students, ["student_id"], "left_semi")
        for df in (cut_offs, facts)
    )
    unskewed_cut_offs = join_lookup(
        cut_offs, skewed_students, ["student_id"], "left_anti"
    ).withColumn("_as_of", F.col("end_date"))
    as_of_df = materialize(
        union_by_name(
            [
                unskewed_cut_offs,
                as_of_join(
                    skewed_cut_offs, skewed_facts, event_time, "end_date", "_as_of"
                ),
            ]
        )
    )
    histories_df = cutoff_join(
        as_of_df.select("student_id", F.col("_as_of").alias("end_date")).distinct(),
        facts,
        event_time,
    )
    summaries_df = summarise(histories_df).withColumnRenamed("end_date", "_as_of")
    return join_lookup(as_of_df, summaries_df, ["student_id", "_as_of"]).drop("_as_of")


def sum_over_windows(
    targets: DataFrame,
    facts: DataFrame,
    event_time: Column,
    sum_cols: Sequence[str],
    start_overrides: Mapping[str, str] | None = None,
    fact_source: DataFrame | None = None,
    load: int = 0,
) -> DataFrame:
    """Sum ``sum_cols`` over the facts strictly inside each distinct window that ends after it starts.

    Window boundaries are sorted together with the student's facts. Each sum is the running total at the end minus
    the running total at the start, so the columns need exact types such as integers or decimals. ``start_overrides``
    maps a column to another column whose running total at the start is subtracted instead.

    ``fact_source`` is a cheap table with at least as many rows per student as ``facts``. Omit it only if each
    student's facts always fit in one task. ``load``, the estimated total fact count, is used to size partitions.
    """
    start_cols = {name: name for name in sum_cols} | dict(start_overrides or {})
    total_cols = {f"_total_{name}": name for name in (*sum_cols, *start_cols.values())}
    # On ties, window ends sort before facts and starts sort after them, which makes both bounds exclusive.
    boundary_events = F.expr(
        "inline(array(struct(end_date AS _time, -1 AS _side), (global_start_date AS _time, 1 AS _side)))"
    )
    event_dfs = [
        distinct_windows(targets)
        .filter("global_start_date < end_date")
        .select("*", boundary_events),
        facts.dropna(subset=["student_id"]).select(
            "student_id", *total_cols.values(), event_time.alias("_time")
        ),
    ]
    count_dfs = [targets.select("student_id", F.lit(2).alias("rows"))]
    count_dfs += (
        []
        if fact_source is None
        else [fact_source.select("student_id", F.lit(1).alias("rows"))]
    )
    order_by = [F.asc_nulls_last("_time"), F.coalesce("_side", F.lit(0))]
    max_counts_df = union_by_name(count_dfs).dropna()
    load = load + 2 * targets.count()
    running_totals_df = in_order(
        union_by_name(event_dfs),
        ["student_id"],
        order_by,
        sum_before=total_cols,
        most_rows=max_counts_df,
        load=load,
    )
    sum_exprs = {
        name: f"sum(if(_side < 0, _total_{name}, -_total_{start_col}))"
        for name, start_col in start_cols.items()
    }
    return (
        running_totals_df.filter("_side IS NOT NULL")
        .groupBy(*WINDOW_KEY)
        .agg(*aliased_exprs(sum_exprs))
    )


def filter_with_history(targets: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the targets whose student appears in ``facts`` on any date."""
    return join_lookup(
        targets,
        facts.select("student_id").dropna().distinct(),
        ["student_id"],
        "left_semi",
    )


def extract_date_parts(df: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Replace each date column with its month and day. The year is omitted so models generalise to later terms."""
    extractors = {"month": F.month, "day": F.dayofmonth}
    date_part_cols = {
        f"{date_col}_{part}": extract(date_col)
        for date_col in date_cols
        for part, extract in extractors.items()
    }
    return df.withColumns(date_part_cols).drop(*date_cols)


def assemble_features(
    targets: DataFrame, features: DataFrame, window_keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Inner join observations to features, returning the preprocessed observation columns followed by the features.

    Columns of ``targets`` that collide with a feature or reserved column name get the suffix ``_target``.
    """
    reserved_names = {
        name.lower() for name in (*features.columns, *_RESERVED_COLUMNS)
    } - set(window_keys)
    renames = {
        name: f"{name}_target"
        for name in targets.columns
        if name.lower() in reserved_names
    }
    df = join_lookup(
        targets.withColumnsRenamed(renames), disable_broadcast(features), window_keys
    )
    df = extract_date_parts(df, ["start_date", "global_start_date"])
    df = df.withColumn("profile", blank_if_null(F.col("profile")))
    feature_cols = [name for name in features.columns if name not in window_keys]
    return select_columns(
        df, [name for name in df.columns if name not in feature_cols] + feature_cols
    )
