"""Tests for periodic run detection. The repetitive texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import jobs
from termwatch.llm.periodic_runs import (
    PeriodicRun,
    RunThresholds,
    all_occurrences,
    find_runs,
    detect_runs,
    nearest_occurrences,
    with_periodic_runs,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_only_column_added,
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import rows_of

# Generate repetitions recursively to produce overlapping and nested runs.
REPETITIVE_TEXTS = st.recursive(
    st.text("abc", max_size=4),
    lambda children: st.tuples(children, st.integers(1, 6), children).map(
        lambda parts: parts[0] * parts[1] + parts[2]
    ),
    max_leaves=5,
)
RUN_RULES = st.builds(RunThresholds, st.integers(1, 8), st.integers(3, 5))


def assert_matches_brute_force(text, result, rule=RunThresholds()):
    words = brute_force.split_on_whitespace(text)
    expected_runs = brute_force.find_periodic_runs(
        words, rule.min_words, rule.min_repeats
    )
    expected_words = brute_force.remove_repeated_words(words, expected_runs)
    assert [PeriodicRun(**run) for run in result["runs"]] == expected_runs
    assert brute_force.split_on_whitespace(result["collapsed"]) == expected_words
    assert (result["n_words"], result["n_dropped"]) == (
        len(words),
        len(words) - len(expected_words),
    )


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_TEXTS, RUN_RULES)
def test_runs_from_all_and_nearest_occurrences_match_brute_force(letters, rule):
    codes = np.array(list(map(ord, letters)), np.int32)
    expected = sorted(
        brute_force.find_periodic_runs(letters, rule.min_words, rule.min_repeats)
    )
    for find_occurrences in (all_occurrences, nearest_occurrences):
        assert (
            sorted(
                detect_runs(
                    find_occurrences(codes, len(codes) // rule.min_repeats), rule
                )
            )
            == expected
        )


@settings(deadline=None, max_examples=200)
@given(st.lists(REPETITIVE_TEXTS.map(" ".join), max_size=5), RUN_RULES)
def test_runs_do_not_cross_text_boundaries_in_batch(texts, rule):
    for text, result in zip(
        texts, find_runs(pa.array(texts, pa.string()), rule).to_pylist(), strict=True
    ):
        assert_matches_brute_force(text, result, rule)


def test_run_is_yielded_as_soon_as_it_ends():
    occurrences = all_occurrences(np.array([1] * 6 + [2] + [3] * 100), 20)
    assert next(detect_runs(occurrences, RunThresholds())) == PeriodicRun(0, 6, 1)
    assert len(list(occurrences)) == 100


def test_collapsing_preserves_whitespace_in_remaining_text():
    texts = [
        " Title\n\nno no no no\tno no  go on\n",
        "a a a a a",
        "x y x y x y x",
        "x y\nx y\nx y\nx y\nend",
    ]
    collapsed = (
        find_runs(pa.array(texts), RunThresholds()).field("collapsed").to_pylist()
    )
    assert collapsed == [" Title\n\nno  go on\n", texts[1], texts[2], "x y\nend"]


def test_large_nested_runs_take_bounded_steps_per_word():
    words = (["a"] * 499 + ["b"]) * 400
    (result,) = find_runs(pa.array([" ".join(words)]), RunThresholds()).to_pylist()
    inner_runs = [PeriodicRun(start, 499, 1) for start in range(0, len(words), 500)]
    assert [PeriodicRun(**run) for run in result["runs"]] == [
        inner_runs[0],
        PeriodicRun(0, len(words), 500),
        *inner_runs[1:],
    ]
    assert result["collapsed"] == "a b"
    codes = np.array(list(map(ord, words)))
    assert sum(
        len(list(occurrences))
        for occurrences in nearest_occurrences(codes, len(codes) // 4)
    ) < 3 * len(words)


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunThresholds(min_repeats=2)


def test_edge_case_rows_preserve_columns_without_shuffle(spark):
    repetitive_rows = [(None, "é é 😀 " * 9), *[(20, "la " * 7)] * 2]
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows() + repetitive_rows)
    )
    for row in assert_only_column_added(docs, with_periodic_runs(docs), "periodic"):
        assert_matches_brute_force(row["text"], row["periodic"])
        assert row["periodic"]["runs"] or row["periodic"]["collapsed"] == (
            row["text"] or ""
        )
    assert "Exchange" not in get_physical_plan(with_periodic_runs(docs))
    assert rows_of(with_periodic_runs(docs.limit(0))) == []


def test_job_matches_brute_force(spark, medium_dir):
    results = index_by_id(jobs.periodic_runs(spark, medium_dir))
    rows = read_table_rows(medium_dir, "documents")
    assert len(results) == len(rows) and any(row["runs"] for row in results.values())
    for row in rows:
        assert_matches_brute_force(row["text"], results[row["doc_id"]])
