import random
import re

import numpy as np
import pyarrow as pa
import pytest

from termwatch.llm import decontamination, jobs
from termwatch.llm.decontamination import LeakSettings, with_leaks, remove_leaked_docs
from termwatch.llm.pieces import hash_bigrams, hash_words
from termwatch.llm.window_search import HammingIndex, CumulativeBitVotes
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    assert_only_column_added,
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of

BENCHMARK_ITEMS = {
    1: generate_text(101, 14),
    2: generate_text(102, 60),
    3: "Wie groß ist die Straße, über die wir gehen?",
    4: generate_text(104, 300),
}


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string").coalesce(1)


def get_leaked_items(rows):
    return {
        row["doc_id"]: [leak["item_id"] for leak in row["leaks"]]
        for row in rows
        if row["leaks"]
    }


@pytest.mark.parametrize("size", [1, 2, 3, 4, 15, 16, 63, 64, 300, 700, 701])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.random.default_rng(2).integers(0, 2**64, 700, np.uint64)
    hashes[100:450] = hashes[0]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    majorities = (
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    )
    expected = [np.packbits(majority).view(np.uint64).item() for majority in majorities]
    assert CumulativeBitVotes(hashes, 701).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 15])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 40, np.uint64).repeat(2)
    bit_flips = rng.permuted(
        np.arange(64) < rng.integers(0, radius + 3, (8_000, 1)), axis=1
    )
    probes = rng.choice(fingerprints, 8_000) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(HammingIndex(fingerprints, radius).within_radius(probes)) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 12_000])
def test_detects_leaks_at_any_offset_without_false_positives(spark, block_bytes):
    words = BENCHMARK_ITEMS[2].split()
    texts_by_id = {
        100: BENCHMARK_ITEMS[1],
        101: f"é {BENCHMARK_ITEMS[3]} and again {BENCHMARK_ITEMS[3]} then {BENCHMARK_ITEMS[1]}",
        102: BENCHMARK_ITEMS[3].upper().replace(" ", " |\n"),
        103: " ".join(
            [generate_text(1), *words[:30], "edited", *words[31:], generate_text(2)]
        ),
        104: f"{generate_text(3, 11_990)} {BENCHMARK_ITEMS[4]} {generate_text(4, 30_000)} {BENCHMARK_ITEMS[2]}",
        105: " ".join([generate_text(5), *words[:30]]),
        106: " ".join([*words[30:], generate_text(6)]),
        107: " ".join(reversed(words)),
    }
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (1, BENCHMARK_ITEMS[1]),
            (5, BENCHMARK_ITEMS[1]),
            (6, None),
            (7, ""),
            (8, "Two Words"),
        ],
    )
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows() + list(texts_by_id.items()))
    )
    rows = assert_only_column_added(
        docs,
        with_leaks(docs, benchmark_df, LeakSettings(block_bytes=block_bytes)),
        "leaks",
    )
    assert get_leaked_items(rows) == {
        4: [8],
        100: [1, 5],
        101: [1, 3, 5],
        102: [3],
        103: [2],
        104: [2, 4],
    }

    leaks = {row["doc_id"]: row["leaks"] for row in rows}
    stop_byte = len(f"é {BENCHMARK_ITEMS[3]}".encode()) - len("?")
    assert leaks[101][1] == {
        "item_id": 3,
        "start_byte": 3,
        "stop_byte": stop_byte,
        "distance": 0,
        "similarity": 1.0,
    }
    assert leaks[103][0]["similarity"] == pytest.approx(51 / 56)


def test_detects_leaks_across_step_and_lookup_boundaries(monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 20)
    monkeypatch.setattr(decontamination, "_STEPS_PER_LOOKUP", 3)
    index = decontamination._BenchmarkIndex(
        [{"item_id": 1, "words": BENCHMARK_ITEMS[1].split(), "weights": [1] * 10}],
        LeakSettings(),
    )
    results = index.leaks(
        pa.array(
            [
                f"{generate_text(0, offset)} {BENCHMARK_ITEMS[1]}"
                for offset in range(130)
            ]
        )
    )
    assert [
        [leak["similarity"] for leak in leaks] for leaks in results.to_pylist()
    ] == [[1]] * 130


def test_detects_edited_copies_at_high_hamming_distance(spark):
    def compute_fingerprint(words):
        return (
            CumulativeBitVotes(hash_bigrams(hash_words(words)), 59)
            .fingerprints(59)
            .item()
        )

    words = BENCHMARK_ITEMS[2].split()
    copies = [
        [*words[:20], f"one{n}", *words[21:40], f"two{n}", *words[41:]]
        for n in range(500)
    ]
    distant_copies = [
        copy
        for copy in copies
        if 12
        <= (compute_fingerprint(copy) ^ compute_fingerprint(words)).bit_count()
        <= 15
    ]
    docs = documents(spark, enumerate(map(" ".join, distant_copies)))
    leaked_items = get_leaked_items(
        rows_of(with_leaks(docs, make_benchmark_df(spark, BENCHMARK_ITEMS.items())))
    )
    assert distant_copies and leaked_items == dict.fromkeys(
        range(len(distant_copies)), [2]
    )


def test_text_shorter_than_item_is_compared_as_single_window(spark):
    words = BENCHMARK_ITEMS[2].split()
    texts = [
        " ".join(excerpt)
        for excerpt in (
            words[:-1],
            words[:30],
            words[3:],
            [],
            BENCHMARK_ITEMS[4].split()[:280],
        )
    ]
    results = index_by_id(
        with_leaks(
            documents(spark, enumerate(texts)),
            make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        )
    )
    assert get_leaked_items(results.values()) == {0: [2], 2: [2], 4: [4]}
    (leak,) = results[0]["leaks"]
    assert (leak["start_byte"], leak["stop_byte"], leak["similarity"]) == (
        0,
        len(texts[0]),
        pytest.approx(55 / 56),
    )


def test_detects_short_and_cjk_items(spark):
    # The questions are synthetic.
    chinese = "如果一列火车每小时行驶一百二十公里那么它在三个半小时之内一共可以行驶多少公里请写出过程"
    items = [
        (1, "Who wrote Finnegans Wake?"),
        (2, "Qwxzzy"),
        (3, chinese),
        (4, "\U00020bb7野家とは何ですか"),
    ]
    expected = {
        f"{generate_text(1)} WHO wrote 'Finnegans Wake'? {generate_text(2)}": [1],
        "Who wrote Finnegans Sleep? qwxzzyy": [],
        "qwxzzy": [2],
        chinese: [3],
        f"下面是今天的题目{chinese.replace('火', '汽')}谢谢大家": [3],
        chinese[::-1]: [],
        "さて\U00020bb7\U00020bb7野家とは何ですかqwxzzy": [2, 4],
    }
    results = index_by_id(
        with_leaks(
            documents(spark, enumerate(expected)), make_benchmark_df(spark, items)
        )
    )
    assert [
        [leak["item_id"] for leak in results[n]["leaks"]] for n in range(len(expected))
    ] == list(expected.values())


def test_edited_copy_recall_against_exhaustive_window_search(spark):
    rng = random.Random(8)
    item_words = BENCHMARK_ITEMS[2].split()
    texts = []
    for doc_id in range(600):
        edited = list(item_words)
        for _ in range(1 + doc_id % 3):
            position, (n_deleted, n_inserted) = (
                rng.randrange(len(edited)),
                [(0, 1), (1, 0), (1, 1)][doc_id // 200],
            )
            edited[position : position + n_deleted] = [f"new{doc_id}"] * n_inserted
        texts.append(
            [
                *generate_text(doc_id + 2_000, 20).split(),
                *edited,
                *generate_text(doc_id + 1_000, 20).split(),
            ]
        )

    def get_shingles(words):
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    max_similarities = [
        max(
            len(get_shingles(text[start : start + 60]) & get_shingles(item_words))
            for start in range(40)
        )
        / 56
        for text in texts
    ]
    results = index_by_id(
        with_leaks(
            documents(spark, enumerate(map(" ".join, texts))),
            make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        )
    )
    assert all(
        0.8 <= leak["similarity"] <= max_similarities[n] + 1e-9
        for n, row in results.items()
        for leak in row["leaks"]
    )
    for start_id in (0, 200, 400):
        expected_ids = [
            n for n in range(start_id, start_id + 200) if max_similarities[n] >= 0.8
        ]
        assert (
            sum(bool(results[n]["leaks"]) for n in expected_ids)
            >= 0.98 * len(expected_ids)
            > 80
        )


def test_shared_preamble_is_downweighted(spark):
    preamble = generate_text(200, 60)
    items = [
        (item_id, f"{preamble} {generate_text(item_id, 8)}") for item_id in range(30)
    ]
    docs = documents(
        spark, [(1, f"{preamble} {generate_text(999, 8)}"), (2, f"Quiz: {items[7][1]}")]
    )
    assert get_leaked_items(
        rows_of(with_leaks(docs, make_benchmark_df(spark, items)))
    ) == {2: [7]}


def test_removes_leaked_docs_without_shuffle(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (None, BENCHMARK_ITEMS[1]),
                (None, "clean"),
                (1, None),
                (1, BENCHMARK_ITEMS[1]),
            ],
        )
    )
    clean_df = remove_leaked_docs(
        docs, make_benchmark_df(spark, [(None, BENCHMARK_ITEMS[1])])
    )
    assert_same_rows(
        clean_df, with_clashing_columns(documents(spark, [(None, "clean"), (1, None)]))
    )
    assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_tables(spark):
    assert (
        rows_of(
            with_leaks(
                documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS.items())
            )
        )
        == []
    )
    assert remove_leaked_docs(
        documents(spark, BENCHMARK_ITEMS.items()), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_job_matches_substring_search(spark, medium_dir):
    def normalize_text(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    items = {
        row["item_id"]: normalize_text(row["text"])
        for row in read_table_rows(medium_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    results = index_by_id(jobs.benchmark_leaks(spark, medium_dir))
    assert results.keys() == texts.keys() and any(
        row["contaminated"] for row in results.values()
    )
    for doc_id, text in texts.items():
        exact_match_ids = sorted(
            item_id for item_id, item in items.items() if item in text
        )
        assert [
            leak["item_id"]
            for leak in results[doc_id]["leaks"]
            if leak["similarity"] == 1
        ] == exact_match_ids
