import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from termwatch.llm.corpus import bounded_sample, resolve_labels
from termwatch.llm.pieces import (
    SPLIT_PATTERN,
    PieceCache,
    split_alphanumeric_words,
    pre_tokenize,
    split_on_whitespace,
)
from termwatch.llm.workers import bounded_slices
from termwatch.session import create_local_dataframe
from tests.llm.support import TRICKY_TEXTS

REFERENCE_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")


def pieces_to_lists(pieces):
    flat_pieces = pieces.distinct.take(pieces.codes).to_pylist()
    return [flat_pieces[start:stop] for start, stop in pairwise(pieces.bounds)]


def make_sliced_array(texts):
    return pa.array(["before'", *texts, "s after"])[1:-1]


@settings(max_examples=400, deadline=None)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_pre_tokenize_matches_reference_splitter(texts):
    expected = [
        [piece for piece, _ in REFERENCE_SPLITTER.pre_tokenize_str(text)]
        for text in texts
    ]
    assert pieces_to_lists(pre_tokenize(make_sliced_array(texts))) == expected


def test_pre_tokenize_handles_whitespace_and_contraction_combinations():
    texts = ["".join(chars) for chars in product(" \n\u2003'sl1!", repeat=5)]
    expected = [
        [piece for piece, _ in REFERENCE_SPLITTER.pre_tokenize_str(text)]
        for text in texts
    ]
    assert pieces_to_lists(pre_tokenize(make_sliced_array(texts))) == expected


@settings(deadline=None)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_words_do_not_cross_text_boundaries(texts):
    assert pieces_to_lists(split_on_whitespace(make_sliced_array(texts))) == [
        re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts
    ]


def test_split_alphanumeric_words_returns_byte_offsets():
    words, byte_offsets = split_alphanumeric_words(
        make_sliced_array(["é-b2, c", "", "d"])
    )
    assert (pieces_to_lists(words), byte_offsets.tolist()) == (
        [["é", "b2", "c"], [], ["d"]],
        [0, 3, 7, 0],
    )


def test_cache_retains_only_recently_used_short_pieces():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces)
        return pa.array(map(len, pieces), pa.int64())

    cache = PieceCache(compute_lengths, capacity=3, max_bytes=4)
    for pieces in (
        ["a", "bb", "long one"],
        ["ccc", "a"],
        ["dddd", "long one"],
        ["bb", "a", "dddd"],
    ):
        assert cache.lookup(pa.array(pieces, pa.large_string())).to_pylist() == list(
            map(len, pieces)
        )
    assert cache_misses == ["a", "bb", "long one", "ccc", "dddd", "long one", "bb"]


def test_slices_are_bounded_and_cover_all_rows():
    assert list(bounded_slices(np.array([0, 6, 3, 50, 1, 0]), 10)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 6),
    ]
    assert list(bounded_slices(np.array([], int))) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(
            spark.range(0, 5_000, 1, n_partitions).toDF("doc_id"), 40
        ).collect()
        for n_partitions in (1, 7)
    )
    assert first == second and len(set(first)) == 40


def test_resolve_labels_handles_invalid_and_conflicting_labels(spark):
    rows = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (4, 0)]
    labels_df = create_local_dataframe(spark, rows, "doc_id long, toxic int")
    assert dict(resolve_labels(labels_df, "toxic").collect()) == {1: 1, 4: 0}
