"""The misspelt words in these tests are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termwatch.llm import jobs, search_schemes
from termwatch.llm.fm_index import (
    LEFT,
    RIGHT,
    SIZE,
    BidirectionalIndex,
    build_suffix_array,
)
from termwatch.llm.search_schemes import SearchQueries, find_single_edit_matches
from termwatch.llm.spelling_variants import (
    VariantSettings,
    _build_bucketed_searches,
    group_spelling_variants,
    extract_word_occurrences,
)
from termwatch.session import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


def occurrences(spark, words):
    return create_local_dataframe(spark, zip(words), "word string").coalesce(2)


def reference_rank_and_count(text, pattern):
    substrings = [text[start : start + len(pattern)] for start in range(len(text) + 1)]
    return sum(substring < pattern for substring in substrings), substrings.count(
        pattern
    )


@pytest.mark.parametrize(
    "text", [[], [5], [1] * 33, [2, 1] * 20, random.Random(0).choices([1, 2, 9], k=200)]
)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("seed", range(10))
def test_bidirectional_extension_matches_reference_intervals(seed):
    rng = random.Random(seed)
    text, pattern = rng.choices([1, 2, 3, 6], [5, 3, 1, 1], k=300), []
    index = BidirectionalIndex(np.array(text), 7)
    intervals = index.empty_patterns(1)
    for side in rng.choices([LEFT, RIGHT], k=8):
        extensions = {
            symbol: [symbol, *pattern] if side == LEFT else [*pattern, symbol]
            for symbol in range(1, 7)
        }
        _, symbols, branches = index.branch(intervals, side)
        intervals_by_symbol = {
            symbol: interval
            for symbol, interval in zip(symbols.tolist(), branches.T.tolist())
            if symbol
        }
        assert intervals_by_symbol == {
            symbol: [
                reference_rank_and_count(text, extended)[0],
                *reference_rank_and_count(text[::-1], extended[::-1]),
            ]
            for symbol, extended in extensions.items()
            if reference_rank_and_count(text, extended)[1]
        }
        assert index.extend(intervals, np.array([4]), side)[SIZE] == 0
        if intervals_by_symbol:
            symbol = rng.choice(list(intervals_by_symbol))
            pattern, intervals = extensions[symbol], index.extend(
                intervals, np.array([symbol]), side
            )
            assert intervals.ravel().tolist() == intervals_by_symbol[symbol]
            assert text[index.locate(intervals)[0] :][: len(pattern)] == pattern


def test_very_long_words_match_without_per_character_extension(monkeypatch):
    random_word = "".join(random.Random(1).choices("abé", k=100_000))
    size = 100_000
    words = [
        "a" * size,
        "a" * (size - 1),
        random_word,
        "z" + random_word[1:],
        random_word[:-1],
        f"z{random_word[1:-1]}z",
    ]
    queries = [
        (word, length, *edit_range)
        for word, length in product(words, (size - 1, size))
        for edit_range in ((0, length // 2), (length // 2, length + 1))
    ]
    texts, *numeric_columns = zip(*queries)
    monkeypatch.delattr(BidirectionalIndex, "extend")
    matches = find_single_edit_matches(
        pa.array(words), SearchQueries(pa.array(texts), *map(np.array, numeric_columns))
    )
    pairs = sorted(
        (words.index(texts[query_index]), word_index)
        for batch in matches
        for query_index, word_index in zip(*batch)
    )
    assert pairs == [(0, 1), (1, 0), (2, 3), (2, 4), (3, 2), (3, 5), (4, 2), (5, 3)]


@pytest.mark.parametrize(("long_word", "few_words"), [(500, 64), (1, 1_000), (4, 8)])
@pytest.mark.parametrize("seed", range(5))
def test_any_split_of_edit_positions_finds_each_match_once(
    monkeypatch, seed, long_word, few_words
):
    monkeypatch.setattr(search_schemes, "_LONG_WORD", long_word)
    monkeypatch.setattr(search_schemes, "_FEW_WORDS", few_words)
    rng = random.Random(seed)
    words = rng.sample(
        [
            "".join(letters)
            for n in range(1, 7)
            for letters in product("aé😀", repeat=n)
        ],
        400,
    )
    queries = []
    for word, length_delta in product(words, (-1, 0, 1)):
        length = len(word) + length_delta
        boundaries = sorted({0, length + 1, *rng.choices(range(length + 1), k=seed)})
        queries += [
            (word, length, start, stop)
            for start, stop in zip(boundaries, boundaries[1:])
        ]
    texts, *numeric_columns = zip(*queries)
    matches = find_single_edit_matches(
        pa.array(words), SearchQueries(pa.array(texts), *map(np.array, numeric_columns))
    )
    pairs = [
        (texts[query_index], words[word_index])
        for batch in matches
        for query_index, word_index in zip(*batch)
    ]

    def get_single_deletions(word):
        return [word[:position] + word[position + 1 :] for position in range(len(word))]

    def is_single_edit(left, right):
        is_substitution = (
            len(left) == len(right) and sum(a != b for a, b in zip(left, right)) == 1
        )
        return (
            is_substitution
            or left in get_single_deletions(right)
            or right in get_single_deletions(left)
        )

    assert sorted(pairs) == sorted(
        pair for pair in product(words, words) if is_single_edit(*pair)
    )


def test_forms_require_frequency_ratio_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    counts = {
        "spelling": 2_000,
        "speling": 200,
        "spelinq": 20,
        "spelinqq": 2,
        "spellings": 201,
        "spellin": 1,
    }
    counts |= {"varianté": 30, "variantz": 30, "variant": 3, "varian": 900, None: 5}
    rows = rows_of(
        group_spelling_variants(
            occurrences(spark, [word for word, n in counts.items() for _ in range(n)])
        )
    )
    assert {row["word"]: (row["form"], row["root"], row["n_near"]) for row in rows} == {
        "spelling": (None, "spelling", 2),
        "spellings": (None, "spellings", 1),
        "speling": ("spelling", "spelling", 2),
        "spelinq": ("speling", "spelling", 2),
        "spelinqq": ("spelinq", "spelling", 1),
        "varianté": (None, "varianté", 2),
        "variantz": (None, "variantz", 2),
        "variant": ("variantz", "variantz", 2),
    }


def test_skewed_buckets_are_split_without_losing_matches(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abc", k=rng.randrange(4, 7))) for _ in range(400)]
    words = [rng.choice([f"counter{stem}", f"{stem}ization"]) for stem in stems]
    words = [word for word in words for _ in range(2 ** rng.randrange(6))]
    settings = VariantSettings(min_count=1, form_ratio=2, cell_searches=30)
    assert_same_rows(
        group_spelling_variants(occurrences(spark, words), settings),
        brute_force.find_spelling_groups(words, 7, 1, 2),
    )
    searches_df = _build_bucketed_searches(
        occurrences(spark, set(words)).withColumn("n", F.lit(1)), settings.cell_searches
    )
    assert (
        searches_df.groupBy("cell").count().agg(F.max("count")).first()[0]
        <= settings.cell_searches
    )


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "xy" * 300
    rows = [
        *make_edge_case_rows(),
        (None, "ÉCOLIERS Écoliers écoliers,écoliers"),
        *[(30, f"{long_word} {long_word}z")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumns(
        {"word": F.lit("own"), "n": F.lit(0)}
    )
    expected = brute_force.find_spelling_groups(
        word for _, text in rows for word in brute_force.extract_letter_runs(text)
    )
    assert {"Écoliers", "écoliers", long_word} <= {
        row["word"] for row in expected if row["n_near"]
    }
    assert_same_rows(
        group_spelling_variants(
            extract_word_occurrences(docs).withColumn("n", F.lit("own"))
        ),
        expected,
    )
    assert (
        rows_of(group_spelling_variants(extract_word_occurrences(docs.limit(0)))) == []
    )


def test_job_matches_brute_force(spark, medium_dir):
    words = (
        word
        for row in read_table_rows(medium_dir, "documents")
        for word in brute_force.extract_letter_runs(row["text"])
    )
    assert_same_rows(
        jobs.spelling_variants(spark, medium_dir),
        brute_force.find_spelling_groups(words),
    )
