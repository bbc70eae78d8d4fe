"""Skew-aware range joins of time spans to facts by student, with cost proportional to the number of matches.

Most students have few spans, which are joined directly to all of that student's facts. A *skewed* student has too
many spans for one task. That student's facts are ranked by time and split into equal-sized buckets, and each span
joins only the buckets between the ranks of its bounds. At most two buckets per span therefore contain non-matching
facts, regardless of how the facts cluster in time. Join keys that are still skewed are salted across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.ordered import in_order
from termwatch.session import materialize, materialize_if_nonempty

SLICE_WINDOWS_SETTING = "spark.termwatch.windowsPerSlice"
DEFAULT_SLICE_WINDOWS = 64

# Tie-breaker: whether a bound sorts before or after facts with the same timestamp.
BEFORE, AFTER = -1, 1
Bound = tuple[str, int]

_STUDENT_KEY = ["student_id"]


def find_skewed_students(spans: DataFrame) -> DataFrame | None:
    """Return the students whose span count exceeds the slice size, or None if there are none."""
    skewed_keys = _find_skewed_keys(spans, _STUDENT_KEY)
    return None if skewed_keys is None else skewed_keys.select(*_STUDENT_KEY)


def salted_span_join(
    spans: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join spans to facts, salting skewed values of ``keys`` to spread them across tasks.

    The spans of a skewed key are hashed into slices, and its facts are replicated to every slice.
    """
    skewed_keys = _find_skewed_keys(spans, keys)
    if skewed_keys is None:
        return spans.join(facts, [*keys, *extra_keys], how)
    num_slices = F.coalesce("_slice", F.lit(1))
    salt = F.pmod(F.xxhash64(*spans.columns), num_slices)
    all_salts = F.explode(F.sequence(F.lit(0), num_slices - 1))
    salted_spans = join_lookup(spans, skewed_keys, keys, "left").withColumn(
        "_slice", salt
    )
    replicated_facts = join_lookup(facts, skewed_keys, keys, "left").withColumn(
        "_slice", all_salts
    )
    return salted_spans.join(
        replicated_facts, [*keys, *extra_keys, "_slice"], how
    ).drop("_slice")


def join_candidate_pairs(
    spans: DataFrame, facts: DataFrame, time: Column, start: Bound | None, stop: Bound
) -> DataFrame:
    """Join each span to a superset of its student's facts within the bounds; the caller applies the exact predicate."""
    skewed_students = find_skewed_students(spans)
    if skewed_students is None:
        return spans.join(facts, _STUDENT_KEY)
    skewed_spans, skewed_facts = (
        join_lookup(df, skewed_students, _STUDENT_KEY, "left_semi")
        for df in (spans, facts)
    )
    bounds = {"_stop": stop} | ({"_start": start} if start else {})
    ranked_spans, ranked_facts = _rank_spans_and_facts(
        skewed_spans, skewed_facts, time, bounds
    )

    bucket_size = _get_slice_size(spans)
    start_rank = F.col("_start") if start else F.lit(0)
    stop_rank = F.col("_stop")
    buckets = F.explode(
        F.sequence(
            F.floor(start_rank / bucket_size), F.floor((stop_rank - 1) / bucket_size)
        )
    )
    bucketed_spans = (
        ranked_spans.filter(start_rank < stop_rank)
        .withColumn("_bucket", buckets)
        .drop(*bounds)
    )
    bucketed_facts = ranked_facts.withColumn(
        "_bucket", F.floor(F.col("_rank") / bucket_size)
    ).drop("_rank")
    pairs = salted_span_join(
        bucketed_spans, bucketed_facts, [*_STUDENT_KEY, "_bucket"]
    ).drop("_bucket")
    return (
        join_lookup(spans, skewed_students, _STUDENT_KEY, "left_anti")
        .join(facts, _STUDENT_KEY)
        .unionByName(pairs)
    )


def as_of_join(
    df: DataFrame, facts: DataFrame, time: Column, as_of_col: str, output_col: str
) -> DataFrame:
    """Add the ``time`` of the student's latest fact at or before ``as_of_col``, dropping unmatched rows."""
    fact_times = materialize(
        facts.select(*_STUDENT_KEY, time.alias(output_col)).dropna().distinct()
    )
    ranked_df, ranked_times = _rank_spans_and_facts(
        df, fact_times, F.col(output_col), {"_rank": (as_of_col, AFTER)}
    )
    with_latest_rank = ranked_df.withColumn("_rank", F.col("_rank") - 1)
    return join_lookup(with_latest_rank, ranked_times, [*_STUDENT_KEY, "_rank"]).drop(
        "_rank"
    )


def _rank_spans_and_facts(
    spans: DataFrame, facts: DataFrame, time: Column, bounds: dict[str, Bound]
) -> tuple[DataFrame, DataFrame]:
    """Return the spans with the student's fact count before each of ``bounds``, and the facts with their ``_rank``."""
    events = [facts.withColumns({"_time": time, "_side": F.lit(0), "_facts": F.lit(1)})]
    for column, side in bounds.values():
        events.append(
            spans.select(
                *_STUDENT_KEY, F.col(column).alias("_time"), F.lit(side).alias("_side")
            ).distinct()
        )
    timeline = materialize(union_by_name(events).dropna(subset=["_time"]))
    ranked = materialize(
        in_order(
            timeline, _STUDENT_KEY, ["_time", "_side"], sum_before={"_rank": "_facts"}
        )
    )
    for name, (column, side) in bounds.items():
        ranks = ranked.filter(F.col("_side") == side).select(
            *_STUDENT_KEY, "_time", "_rank"
        )
        spans = join_lookup(
            spans, ranks.toDF(*_STUDENT_KEY, column, name), [*_STUDENT_KEY, column]
        )
    return spans, ranked.filter(F.col("_side") == 0).drop("_time", "_side", "_facts")


def _get_slice_size(spans: DataFrame) -> int:
    return int(
        spans.sparkSession.conf.get(SLICE_WINDOWS_SETTING, str(DEFAULT_SLICE_WINDOWS))
    )


def _find_skewed_keys(spans: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need multiple slices, with the slice count as ``_slice``, or None if there are none."""
    slice_counts = spans.groupBy(*keys).agg(
        F.ceil(F.count(keys[0]) / _get_slice_size(spans)).alias("_slice")
    )
    return materialize_if_nonempty(slice_counts.filter(F.col("_slice") > 1))
