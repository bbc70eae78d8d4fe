"""Campus-presence features: swipe counts and dwell time per student and building type.

A swipe's *dwell time* is the time until the student's next swipe in the window, in any building and
including overnight gaps. It is computed in three stages, so that no task sorts a student's full log:

1. *ticks*: swipes pre-aggregated by student, second and building type before the shuffle;
2. *days*: one row per student and date, aggregated from at most 6 x 86,401 ticks;
3. *windows*: the days in an observation window, plus the overnight gaps between them, from cumulative sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.functions.buildings import building_type_code, building_type_name
from termwatch.functions.dates import SECONDS_PER_HOUR, start_of_day, seconds_between
from termwatch.functions.sql import aliased_exprs
from termwatch.operators.hot_keys import salted_join
from termwatch.operators.joins import join_lookup, disable_broadcast
from termwatch.operators.ordered import in_order
from termwatch.operators.point_in_time import (
    WINDOW_KEY,
    assemble_features,
    is_inside_window,
    interval_join,
    sum_over_windows,
)
from termwatch.operators.sizing import repartition_for_load
from termwatch.session import materialize, get_parallelism
from termwatch.vocabulary import BUILDING_TYPES

COUNT_FEATURES = tuple(building_type.count_feature for building_type in BUILDING_TYPES)
DWELL_FEATURES = tuple(building_type.dwell_feature for building_type in BUILDING_TYPES)
FEATURES = ("most_visited", "most_visited_freq", *COUNT_FEATURES, *DWELL_FEATURES)

STUDENT_DAY_KEYS = ("student_id", "swipe_date")


def join_by_pass(
    swipes: DataFrame, passes: DataFrame, how: str = "inner", load: int = 0
) -> DataFrame:
    """Inner or left join on ``guid``, salted to avoid skew from heavily used passes."""
    return salted_join(swipes, passes, "guid", "swipe_id", how, load)


def resolve_swipes(swipes: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Return one row per swipe and matching identity map row, dropping swipes of unmapped passes."""
    building_type = building_type_name(building_type_code(F.col("building"))).alias(
        "building_type"
    )
    return join_by_pass(swipes, identity_map.select("guid", "student_id")).select(
        "swipe_id",
        "guid",
        "student_id",
        "swipe_date",
        "swiped_at",
        building_type,
        "direction",
        "access",
    )


def resolve_aggregated_swipes(swipes: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Join swipes already aggregated by pass to each student who holds the pass.

    A swipe counts once per duplicate mapping. ``copies`` holds that multiplicity, so duplicates
    in the identity map do not fan out the join.
    """
    return swipes.join(_deduplicate_identity_map(identity_map), "guid")


def _deduplicate_identity_map(identity_map: DataFrame) -> DataFrame:
    return (
        identity_map.groupBy("guid", "student_id")
        .agg(F.count("*").alias("copies"))
        .dropna()
    )


def active_days(swipes: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Return the ``swipe_count`` for each student and date with at least one swipe. The date may be null."""
    pass_counts = swipes.groupBy("guid", "swipe_date").agg(
        F.count("*").alias("swipe_count")
    )
    swipe_count = F.sum(F.col("swipe_count") * F.col("copies")).alias("swipe_count")
    return (
        resolve_aggregated_swipes(pass_counts, identity_map)
        .groupBy(*STUDENT_DAY_KEYS)
        .agg(swipe_count)
    )


def aggregate_swipes(
    swipes: DataFrame, identity_map: DataFrame, load: int = 0
) -> DataFrame:
    """Aggregate swipes into ticks: one row per student, timestamp and building type.

    Only the last swipe in a given second can have non-zero dwell time, so its id is enough for ordering.
    ``load`` is the approximate swipe count, used to size the join and aggregation tasks.
    """
    typed_swipes = swipes.withColumn("type_code", building_type_code(F.col("building")))
    resolved = join_by_pass(
        typed_swipes, _deduplicate_identity_map(identity_map), "inner", load
    )
    return resolved.groupBy(*STUDENT_DAY_KEYS, "swiped_at", "type_code").agg(
        F.sum("copies").alias("swipe_count"), F.max("swipe_id").alias("last_swipe_id")
    )


def _with_dwell(ticks: DataFrame) -> DataFrame:
    """Add ``dwell`` and ``opens_day``, which flags the first tick of each day.

    ``dwell`` is the seconds until the next tick that day. It is null for the last tick and for null timestamps.
    """
    swiped_at = F.col("swiped_at")
    day_window = Window.partitionBy(*STUDENT_DAY_KEYS).orderBy(
        swiped_at.asc_nulls_last(), "last_swipe_id"
    )
    dwell = seconds_between(swiped_at, F.lead(swiped_at).over(day_window))
    return ticks.withColumns(
        {"dwell": dwell, "opens_day": F.row_number().over(day_window) == 1}
    )


def aggregate_daily_presence(ticks: DataFrame) -> DataFrame:
    """Aggregate swipe counts and dwell seconds by building type for each student and date.

    Also returns the day's first and last swipe times and its last building type.
    """
    agg_exprs = {
        **{
            name: _sum_where(f"type_code = {code}", "swipe_count")
            for code, name in enumerate(COUNT_FEATURES)
        },
        **{
            name: _sum_where(f"type_code = {code}", "dwell")
            for code, name in enumerate(DWELL_FEATURES)
        },
        "first_at": "min(swiped_at)",
        "last_at": "max(swiped_at)",
        "last_type_code": "max(type_code) FILTER (WHERE swiped_at IS NOT NULL AND dwell IS NULL)",
    }
    return _with_dwell(ticks).groupBy(*STUDENT_DAY_KEYS).agg(*aliased_exprs(agg_exprs))


def features_from_daily_presence(
    targets: DataFrame, days: DataFrame, hostel_in_hours: bool = False, load: int = 0
) -> DataFrame:
    """Compute the 14 presence features for observations with at least one active day in their window.

    ``load`` sizes the tasks: pass the row count of ``days``, or the underlying swipe count if that is cheaper to get.
    """
    student_window = Window.partitionBy("student_id").orderBy(
        F.asc_nulls_last("first_at")
    )
    overnight_cols = {
        "night_after": seconds_between(
            F.col("last_at"), F.lead("first_at").over(student_window)
        ),
        "night_before": seconds_between(
            F.lag("last_at").over(student_window), F.col("first_at")
        ),
        "type_before": F.lag("last_type_code").over(student_window),
    }
    # Cumulative sums that include each day's preceding overnight gap end at a day's last swipe. Those that include
    # the following gap end at the next day's first swipe. Their difference spans exactly the swipes in the window.
    seconds_exprs = {}
    start_col_names = {}
    dwell_cols = {}
    for code, building_type in enumerate(BUILDING_TYPES):
        name = building_type.dwell_feature
        start_col_names[name] = f"{name}_until_morning"
        seconds_exprs[name] = (
            f"{name} + coalesce(if(type_before = {code}, night_before, 0), 0)"
        )
        seconds_exprs[start_col_names[name]] = (
            f"{name} + coalesce(if(last_type_code = {code}, night_after, 0), 0)"
        )
        seconds_per_unit = (
            1
            if building_type.name == "Hostel" and not hostel_in_hours
            else SECONDS_PER_HOUR
        )
        dwell_cols[name] = F.expr(f"greatest({name}, 0) / {seconds_per_unit}")
    days = repartition_for_load(days, load, "student_id")
    event_time = start_of_day(F.col("swipe_date"))
    daily_metrics = days.withColumns(overnight_cols).select(
        *STUDENT_DAY_KEYS, *COUNT_FEATURES, *aliased_exprs(seconds_exprs)
    )
    window_sums = sum_over_windows(
        targets,
        daily_metrics,
        event_time,
        COUNT_FEATURES + DWELL_FEATURES,
        start_col_names,
        load=load,
    )
    max_count = F.greatest(*COUNT_FEATURES)
    totals = window_sums.filter(max_count > 0).withColumns(dwell_cols)
    most_visited_code = F.array_position(F.array(*COUNT_FEATURES), max_count) - 1
    most_visited_cols = {
        "most_visited": building_type_name(most_visited_code),
        "most_visited_freq": max_count,
    }
    return assemble_features(
        targets, totals.withColumns(most_visited_cols).select(*WINDOW_KEY, *FEATURES)
    )


def movement_features(
    targets: DataFrame,
    swipes: DataFrame,
    identity_map: DataFrame,
    hostel_in_hours: bool = False,
) -> DataFrame:
    """Compute the 14 presence features for observations with at least one swipe in their window.

    Dwell totals are in hours, except ``total_time_hostel``, which is in seconds to match existing feature
    sets unless ``hostel_in_hours`` is set. Ties for the most visited type are broken alphabetically.
    """
    load = swipes.count()
    ticks = repartition_for_load(
        aggregate_swipes(swipes, identity_map, load), load, *STUDENT_DAY_KEYS
    )
    return features_from_daily_presence(
        targets, aggregate_daily_presence(ticks), hostel_in_hours, load
    )


def dwell_timeline(
    targets: DataFrame, swipes: DataFrame, identity_map: DataFrame
) -> DataFrame:
    """Return each observation's swipes, numbered chronologically, with the seconds until the next swipe."""
    resolved = join_by_pass(swipes, identity_map.select("guid", "student_id"))
    resolved = resolved.select(
        *STUDENT_DAY_KEYS,
        "swipe_id",
        "swiped_at",
        building_type_code(F.col("building")).alias("type_code"),
    )
    window_swipes = interval_join(
        targets.select("target_id", "cohort", *WINDOW_KEY),
        resolved,
        start_of_day(F.col("swipe_date")),
    )
    pass_counts = resolve_aggregated_swipes(
        swipes.groupBy("guid").count(), identity_map
    )
    student_counts = pass_counts.groupBy("student_id").agg(
        F.sum(F.col("count") * F.col("copies")).alias("rows")
    )
    timeline = in_order(
        window_swipes.drop("swipe_date", *WINDOW_KEY),
        ["target_id"],
        [F.asc_nulls_last("swiped_at"), "swipe_id"],
        position="earlier",
        following={"next_at": "swiped_at"},
        most_rows=join_lookup(
            targets.select("target_id", "student_id"), student_counts, ["student_id"]
        ),
    )
    return timeline.select(
        "target_id",
        "cohort",
        (F.col("earlier") + 1).alias("seq"),
        "swipe_id",
        "swiped_at",
        building_type_name(F.col("type_code")).alias("building_type"),
        F.coalesce(
            seconds_between(F.col("swiped_at"), F.col("next_at")), F.lit(0)
        ).alias("dwell_seconds"),
    )


def dwell_counts(
    targets: DataFrame, swipes: DataFrame, identity_map: DataFrame
) -> DataFrame:
    """Count the rows of ``dwell_timeline`` by ``cohort``, ``building_type`` and ``dwell_seconds``, without building it.

    An intraday dwell time is the same in every window, so it is weighted by the number of observations whose window
    contains that day. An overnight gap is weighted by the number whose window also contains the next active day.
    All other swipes have a dwell time of 0.
    """
    load = swipes.count()
    ticks = repartition_for_load(
        aggregate_swipes(swipes, identity_map, load), load, *STUDENT_DAY_KEYS
    )
    ticks = materialize(_with_dwell(ticks).drop("last_swipe_id"))
    student_window = Window.partitionBy("student_id").orderBy(
        F.asc_nulls_last("first_at")
    )
    days = ticks.filter("opens_day").select(
        *STUDENT_DAY_KEYS, F.col("swiped_at").alias("first_at")
    )
    # Daily rows compress well and then fan out in the interval join, so partitions sized by bytes would be too large.
    days = days.repartition(get_parallelism(targets.sparkSession), "student_id")
    days = days.select(
        *STUDENT_DAY_KEYS, F.lead("first_at").over(student_window).alias("morning")
    )

    windows = targets.groupBy("cohort", *WINDOW_KEY).count()
    window_days = interval_join(
        windows, disable_broadcast(days), start_of_day(F.col("swipe_date"))
    )
    next_day_in_window = is_inside_window(start_of_day(F.col("morning").cast("date")))
    day_weights = window_days.groupBy(
        F.struct("cohort", *STUDENT_DAY_KEYS, "morning").alias("day")
    ).agg(
        F.sum("count").alias("with_day"),
        F.sum(F.when(next_day_in_window, F.col("count")).otherwise(0)).alias(
            "with_night"
        ),
    )

    dwell = F.col("dwell")
    overnight_gap = seconds_between(F.col("swiped_at"), F.col("morning"))
    dwell_weight = (
        F.when(dwell.isNotNull(), F.col("with_day"))
        .when(overnight_gap.isNotNull(), F.col("with_night"))
        .otherwise(0)
    )
    contributions = F.array(
        F.struct(
            F.coalesce(dwell, overnight_gap).alias("seconds"),
            dwell_weight.alias("swipes"),
        ),
        F.struct(
            F.lit(0).alias("seconds"),
            (F.col("swipe_count") * F.col("with_day") - dwell_weight).alias("swipes"),
        ),
    )
    day_weights = day_weights.select("day.*", "with_day", "with_night")
    weighted = repartition_for_load(ticks, load, *STUDENT_DAY_KEYS).join(
        day_weights, list(STUDENT_DAY_KEYS)
    )
    weighted = weighted.select("cohort", "type_code", F.inline(contributions)).filter(
        F.col("swipes") > 0
    )
    counts = weighted.groupBy(
        "cohort", "type_code", F.col("seconds").alias("dwell_seconds")
    )
    counts = counts.agg(F.sum("swipes").alias("swipe_count"))
    return counts.withColumn(
        "building_type", building_type_name(F.col("type_code"))
    ).drop("type_code")


def _sum_where(condition: str, value_expr: str) -> str:
    return f"coalesce(sum({value_expr}) FILTER (WHERE {condition}), 0)"
