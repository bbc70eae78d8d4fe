import random
import re

import numpy as np
import pytest
from hypothesis import given
from xxhash import xxh64_intdigest

from termwatch.llm import jobs, near_duplicates
from termwatch.llm.near_duplicates import (
    find_close_pairs,
    group_fingerprints,
    find_near_duplicate_groups,
    simhash,
    without_near_duplicates,
)
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    TRICKY_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, session_settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(ids, fingerprints, max_distance=3):
    """Return the minimum ID in each row's connected component, using an all-pairs comparison."""
    values = np.array(fingerprints, np.uint64)
    component_ids = np.array(ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        propagated_ids := np.where(adjacency, component_ids, component_ids.max()).min(
            axis=1
        ),
        component_ids,
    ):
        component_ids = propagated_ids
    return component_ids.tolist()


def signed(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


def make_clustered_fingerprints():
    """Generate random fingerprints, a dense cluster, a long chain, and pairs at or just above the distance threshold."""
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_random_bits(value, 3 + i % 2) for i, value in enumerate(fingerprints)
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(7)) for _ in range(400)
    ]
    for _ in range(30):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    return rng.sample(fingerprints, len(fingerprints))


@given(TRICKY_TEXTS)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("pivots", [1, 32])
def test_pivot_pruning_keeps_all_close_pairs(pivots):
    fingerprints = np.unique(np.array(make_clustered_fingerprints(), np.uint64))
    bucket_ids = np.arange(len(fingerprints)) % 2
    pivot_values = np.random.default_rng(1).integers(0, 2**64, pivots, np.uint64)
    pairs = [
        sorted(pair)
        for left, right in find_close_pairs(bucket_ids, fingerprints, pivot_values, 3)
        for pair in zip(left, right)
    ]
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        bucket_ids[:, None] == bucket_ids
    )
    assert sorted(pairs) == np.argwhere(np.triu(is_close, 1)).tolist()


@pytest.mark.parametrize(("max_distance", "max_cell_size"), [(3, 40), (1, 2_048)])
def test_groups_match_brute_force(spark, max_distance, max_cell_size):
    fingerprints = make_clustered_fingerprints()
    df = create_local_dataframe(
        spark, enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    ).coalesce(2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        results = rows_of(
            group_fingerprints(df, max_distance, max_cell_size=max_cell_size).orderBy(
                "doc_id"
            )
        )
    assert [row["component_id"] for row in results] == reference_component_ids(
        range(len(fingerprints)), fingerprints, max_distance
    )


def test_oversized_buckets_are_split(spark):
    df = create_local_dataframe(
        spark, zip(map(signed, set(make_clustered_fingerprints()))), "fingerprint long"
    ).coalesce(2)
    bucket_dfs = (
        near_duplicates._build_bounded_buckets(df, 3, size) for size in (2_048, 40)
    )
    max_sizes = [
        bucket_df.groupBy("mask", "bits").count().agg({"count": "max"}).first()[0]
        for bucket_df in bucket_dfs
    ]
    assert max_sizes[1] <= 40 < max_sizes[0]


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = generate_text(7, 3_000)
    rows = [
        *make_edge_case_rows(),
        (21, long_text),
        (20, long_text.upper() + " more"),
        (None, long_text),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    duplicate_of = {1: 0, 2: 0, 21: 20}
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": signed(reference_simhash(text)),
            "component_id": (
                20 if text == long_text else duplicate_of.get(doc_id, doc_id)
            ),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)
    deduplicated_rows = {
        (doc_id, text)
        for doc_id, text in rows
        if doc_id not in duplicate_of and text != long_text
    }
    assert_same_rows(
        without_near_duplicates(docs),
        with_clashing_columns(documents(spark, deduplicated_rows)),
    )


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    rows = [
        (1, "same text", "web"),
        (1, "same text", "book"),
        (1, "same text", "news"),
        (2, "same text", "archive"),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    assert [row["source"] for row in rows_of(without_near_duplicates(docs))] == ["book"]
    assert "Exchange hashpartitioning" not in get_physical_plan(
        without_near_duplicates(docs.filter("source < 'c'"))
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        rows_of(find_near_duplicate_groups(docs))
        == rows_of(without_near_duplicates(docs))
        == []
    )


def test_job_matches_brute_force(spark, small_dir):
    ids, fingerprints = zip(
        *(
            (row["doc_id"], reference_simhash(row["text"]))
            for row in read_table_rows(small_dir, "documents")
        )
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in zip(
            ids, fingerprints, reference_component_ids(ids, fingerprints)
        )
    ]
    assert_same_rows(jobs.near_duplicates(spark, small_dir), expected)
