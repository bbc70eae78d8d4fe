import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from termwatch.operators.components import connected_components
from termwatch.operators.itemsets import frequent_itemsets
from termwatch.operators.joins import join_lookup, union_by_name
from termwatch.operators.ordered import GROUP_ROWS_SETTING, in_order
from termwatch.operators.point_in_time import cutoff_join, interval_join
from termwatch.operators.range_join import SLICE_WINDOWS_SETTING, as_of_join
from termwatch.operators.ranking import compute_medians
from termwatch.operators.splitting import assign_folds, train_test_split
from termwatch.quality.targets import compute_split_overlap
from termwatch.session import create_local_dataframe, materialize_if_nonempty
from tests.support import assert_same_rows, rows_of, session_settings


@pytest.mark.parametrize("group_rows", [1_000, 25])
def test_in_order_matches_sort_with_and_without_group_splitting(spark, group_rows):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 4 + ["warm"] * 3 + list("abcdefg")
    rows = [
        (rng.choice(keys), at, rng.randrange(9), rng.choice(["x", "y", None]))
        for at in range(300)
    ]
    groups, expected = defaultdict(list), []
    for row in reversed(rows):
        groups[row[0]].append(row)
    for group in groups.values():
        amounts = [row[2] for row in group]
        notes = [None, *(row[3] for row in group), None]
        for i, row in enumerate(group):
            window_values = (
                i,
                len(group),
                sum(amounts[:i]),
                sum(amounts),
                notes[i],
                notes[i + 2],
            )
            expected.append(
                dict(
                    zip(
                        "key at amount note place size before total last next".split(),
                        row + window_values,
                    )
                )
            )

    with session_settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        actual_df = in_order(
            create_local_dataframe(
                spark, rows, "key string, at int, amount int, note string"
            ),
            ["key"],
            [F.desc("at")],
            position="place",
            size="size",
            sum_before={"before": "amount"},
            total={"total": "amount"},
            previous={"last": "note"},
            following={"next": "note"},
        )
        assert_same_rows(actual_df, expected)


def test_join_lookup_matches_null_keys(spark):
    df = create_local_dataframe(
        spark, [(1, "a"), (2, None), (3, "z")], "id int, key string"
    )
    lookup_df = create_local_dataframe(
        spark, [("a", 10), (None, 20)], "key string, value int"
    )
    joined_rows = rows_of(join_lookup(df, lookup_df, ["key"], "left"))
    assert {row["id"]: row["value"] for row in joined_rows} == {1: 10, 2: 20, 3: None}


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = create_local_dataframe(spark, [(1, "x")], "a int, b string")
    second_df = create_local_dataframe(spark, [("x",), ("x",)], "b string")
    assert_same_rows(
        union_by_name([first_df, second_df]),
        [{"a": 1, "b": "x"}] + [{"a": None, "b": "x"}] * 2,
    )


def make_cohorts_df(spark, sizes):
    return create_local_dataframe(
        spark,
        [(f"n{size}", target_id) for size in sizes for target_id in range(size)],
        "cohort string, target_id long",
    )


def held_out(df):
    return {
        (row["cohort"], row["target_id"])
        for row in rows_of(df)
        if row["split"] == "test"
    }


def test_split_has_exact_sizes_and_excludes_single_row_cohorts(spark):
    split_df = train_test_split(make_cohorts_df(spark, [1, 2, 5, 6, 11, 15]))
    assert Counter(cohort for cohort, _ in held_out(split_df)) == {
        "n2": 1,
        "n5": 1,
        "n6": 2,
        "n11": 3,
        "n15": 3,
    }
    assert split_df.count() == 39
    assert (
        len(held_out(train_test_split(make_cohorts_df(spark, [100]), test_share=0.07)))
        == 7
    )


def test_split_depends_only_on_seed(spark):
    df = make_cohorts_df(spark, [1_000])
    test_keys = held_out(train_test_split(df))
    assert (
        0.35
        < sum(target_id < 500 for _, target_id in test_keys) / len(test_keys)
        < 0.65
    )
    assert held_out(train_test_split(df, seed=7)) != test_keys
    with session_settings(spark, {GROUP_ROWS_SETTING: 150}):
        assert (
            held_out(
                train_test_split(make_cohorts_df(spark, [1_000, 1]).repartition(5))
            )
            == test_keys
        )


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_split_rejects_invalid_test_share(spark, share):
    with pytest.raises(ValueError):
        train_test_split(make_cohorts_df(spark, [5]), test_share=share)


def test_overlap_counts_non_null_students_in_both_splits_per_cohort(spark):
    splits_by_student = {
        ("a", 1): ["train", "test", "test"],
        ("a", 2): ["test"],
        ("b", 2): ["train"],
        ("a", None): ["train", "test"],
    }
    rows = [
        (*student_key, split)
        for student_key, splits in splits_by_student.items()
        for split in splits
    ]
    overlap_df = compute_split_overlap(
        create_local_dataframe(
            spark, rows, "cohort string, student_id long, split string"
        )
    )
    assert {tuple(row.values()) for row in rows_of(overlap_df)} == {
        ("a", 4, 1, 2),
        ("b", 0, 0, 0),
    }


def test_fold_sizes_are_balanced(spark):
    fold_sizes = Counter(
        row["fold"]
        for row in rows_of(assign_folds(make_cohorts_df(spark, [20]), "target_id", 3))
    )
    assert fold_sizes == {0: 7, 1: 7, 2: 6}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1_000, 2_000), 150)
    edges = list(zip(chain, chain[1:])) + [(500, leaf) for leaf in range(450, 550)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] * 2
    parents = {}

    def find_root(node):
        return find_root(parents[node]) if node in parents else node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    expected = [{"node": node, "component": find_root(node)} for node in parents]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_medians_are_exact(spark):
    groups = {
        "odd": [3, 1, 2],
        "even": [1, 2, 4, 9],
        "ties": [1, 5, 5, 5],
        None: [7],
        "long": list(range(60)),
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("odd", None)]
    with session_settings(spark, {GROUP_ROWS_SETTING: 20}):
        actual = rows_of(
            compute_medians(
                create_local_dataframe(spark, rows, "key string, value double"),
                ["key"],
                "value",
            )
        )
    assert len(actual) == len(groups)
    assert all(
        math.isclose(row["median"], statistics.median(groups[row["key"]]))
        for row in actual
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(7)
    items = ["a"] * 6 + ["b", "я"] * 3 + list("cdefg") + [None]
    baskets = [
        (rng.choices(items, k=rng.randrange(9)), rng.randrange(3)) for _ in range(400)
    ]
    amounts_by_itemset = defaultdict(list)
    for basket, amount in baskets:
        for itemset in (
            subset
            for size in range(1, 5)
            for subset in combinations(sorted(set(basket) - {None}), size)
        ):
            amounts_by_itemset[itemset].append(amount)
    expected = [
        {"itemset": list(key), "row_count": len(amounts), "paid": sum(amounts)}
        for key, amounts in amounts_by_itemset.items()
    ]
    baskets_df = create_local_dataframe(
        spark, [*baskets, (None, 1)], "items array<string>, paid int"
    )
    actual_df = frequent_itemsets(baskets_df, min_rows=9, max_size=4, amounts=["paid"])
    assert_same_rows(actual_df, [row for row in expected if row["row_count"] >= 9])


@pytest.mark.parametrize("windows_per_slice", [1_000, 4])
def test_range_joins_match_nested_loop_join(spark, windows_per_slice):
    rng = random.Random(9)
    students = [1] * 8 + [2, 3, None]
    times = [*range(30), *[12] * 9, None]
    spans = [(n, rng.choice(students), *rng.choices(times, k=2)) for n in range(60)]
    events = [(n, rng.choice(students), rng.choice(times)) for n in range(90)]
    windows_df = create_local_dataframe(
        spark, spans, "span int, student_id long, global_start_date int, end_date int"
    )
    facts_df = create_local_dataframe(
        spark, events, "fact int, student_id long, time int"
    )
    cutoff_matches = [
        (span, fact, start, time, end)
        for span, span_student, start, end in spans
        for fact, fact_student, time in events
        if None not in (span_student, time, end)
        and span_student == fact_student
        and time <= end
    ]

    def collect_pairs(df, column):
        return sorted(map(tuple, df.select("span", column).collect()))

    with session_settings(spark, {SLICE_WINDOWS_SETTING: windows_per_slice}):
        interval_matches = [
            (span, fact)
            for span, fact, start, time, end in cutoff_matches
            if start is not None and start < time < end
        ]
        assert (
            collect_pairs(interval_join(windows_df, facts_df, F.col("time")), "fact")
            == interval_matches
        )
        assert collect_pairs(
            cutoff_join(windows_df, facts_df, F.col("time")), "fact"
        ) == [row[:2] for row in cutoff_matches]
    latest_times = dict(sorted((span, time) for span, _, _, time, _ in cutoff_matches))
    assert collect_pairs(
        as_of_join(windows_df, facts_df, F.col("time"), "end_date", "last"), "last"
    ) == list(latest_times.items())


def test_materialize_if_nonempty_returns_all_rows_or_none_when_empty(spark):
    assert materialize_if_nonempty(spark.range(0)) is None
    assert [
        materialize_if_nonempty(spark.range(size), few=5).count() for size in (5, 6, 50)
    ] == [5, 6, 50]
