import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import jobs
from termwatch.llm.token_counts import (
    TokenCountTable,
    build_token_count_table,
    with_token_counts,
)
from termwatch.llm.vocabularies import HuggingFaceTokenizer, resolve_vocabulary_path
from tests.llm.support import (
    assert_only_column_added,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    get_physical_plan,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\x00", min_size=1, max_size=15), st.integers(1, 15), max_size=200
    ),
    st.lists(st.text("ab\x00", min_size=1, max_size=20)),
)
def test_table_lookup_matches_dict(token_counts, extra_keys):
    table = TokenCountTable(
        pa.array(list(token_counts), pa.string()), np.array(list(token_counts.values()))
    )
    lookup_keys = [
        *token_counts,
        *extra_keys,
        *(piece + "\x00" for piece in token_counts),
    ]
    assert table.lookup(pa.array(lookup_keys, pa.string())).tolist() == [
        token_counts.get(piece, 0) for piece in lookup_keys
    ]


@pytest.mark.parametrize("entries", [1, 1_000])
def test_counts_are_exact_for_table_hits_and_misses(spark, entries):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    counts_df = with_token_counts(docs, build_token_count_table(docs, entries=entries))
    rows = assert_only_column_added(docs, counts_df, "tokens")
    assert [row["tokens"]["n_tokens"] for row in rows] == [
        len(reference_token_ids(row["text"])) for row in rows
    ]
    hits, lookups = (
        sum(row["tokens"][name] for row in rows)
        for name in ("n_table_hits", "n_pre_tokens")
    )
    assert 0 < hits / lookups < 0.05 if entries == 1 else hits / lookups > 0.99
    assert "Exchange" not in get_physical_plan(counts_df)


def test_table_contains_most_frequent_pre_tokens_across_partitions(spark):
    docs = documents(
        spark,
        [
            (1, " zqx zqx left left left a"),
            (2, " zqx zqx right right right right right b"),
        ],
    )
    table = build_token_count_table(docs, entries=2)
    assert table.lookup(pa.array([" zqx", " right", " left"])).tolist() == [
        len(reference_token_ids(" zqx")),
        1,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert rows_of(with_token_counts(docs, build_token_count_table(docs))) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        HuggingFaceTokenizer(resolve_vocabulary_path("word_bpe_49k.json").read_bytes())


def test_job_matches_library(spark, small_dir):
    counts = [
        (row, len(reference_token_ids(row["text"])))
        for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 1024,
        }
        for row, count in counts
    ]
    assert_same_rows(jobs.token_counts(spark, small_dir).drop("n_pre_tokens"), expected)
