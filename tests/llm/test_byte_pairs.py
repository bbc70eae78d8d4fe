import base64
import hashlib
import random
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import jobs
from termwatch.llm.byte_pairs import (
    BytePairCodec,
    RankQueue,
    with_decoded_bytes,
    with_round_trip,
    with_token_ids,
)
from termwatch.llm.vocabularies import (
    BYTE_BPE_RANKS,
    MULTILINGUAL_RANKS,
    resolve_vocabulary_path,
)
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    TRICKY_TEXTS,
    assert_only_column_added,
    documents,
    library_encoding,
    make_edge_case_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


@cache
def codec(rank_file=BYTE_BPE_RANKS):
    return BytePairCodec(resolve_vocabulary_path(rank_file).read_bytes())


@given(
    st.lists(
        st.tuples(st.integers(0, 70_000) | st.integers(254, 258), st.integers(0, 5)),
        min_size=1,
    )
)
def test_rank_queue_orders_by_rank_then_position_with_interleaved_pushes(entries):
    queue = RankQueue(70_001)
    pending = entries[::2]
    deferred = entries[1::2]
    for entry in pending:
        queue.push(*entry)
    for popped in queue.drain():
        assert popped == min(pending)
        pending.remove(popped)
        if deferred:
            pending.append(deferred.pop())
            queue.push(*pending[-1])
    assert not pending


@pytest.mark.parametrize("rank_file", [BYTE_BPE_RANKS, MULTILINGUAL_RANKS])
@settings(deadline=None)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(rank_file, texts):
    ids = codec(rank_file).encode(pa.array(texts))
    assert ids.to_pylist() == [
        library_encoding(rank_file).encode_ordinary(text) for text in texts
    ]
    assert codec(rank_file).decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_merge_handles_new_pairs_with_lower_rank(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    shuffled_codec = BytePairCodec(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "shuffled", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    for length in range(1, 80):
        pre_token = "".join(rng.choices("ab", k=length))
        assert shuffled_codec.merge(pre_token.encode()) == reference.encode_ordinary(
            pre_token
        )


def test_long_pre_token_merges_in_linear_steps(monkeypatch):
    pre_token = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    pushes = []
    original_push = RankQueue.push
    monkeypatch.setattr(
        RankQueue, "push", lambda *args: pushes.append(original_push(*args))
    )
    assert codec().merge(pre_token.encode()) == library_encoding().encode_ordinary(
        pre_token
    )
    assert len(pushes) < 3 * len(pre_token)


def test_edge_case_rows_round_trip(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    for row in assert_only_column_added(docs, with_round_trip(docs), "tokens"):
        text = row["text"] or ""
        assert row["tokens"] == {
            "ids": library_encoding().encode_ordinary(text),
            "decoded": text.encode(),
        }
    for row in rows_of(with_decoded_bytes(with_token_ids(docs))):
        assert row["decoded"] == (row["text"] or "").encode()
    assert rows_of(with_round_trip(docs.limit(0))) == []


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = create_local_dataframe(
        spark,
        zip([[64], [], None, [64, None], [-1], [50_256], [127]]),
        "ids array<int>",
    ).coalesce(1)
    assert [row["decoded"] for row in rows_of(with_decoded_bytes(ids_df))] == [
        b"a",
        b"",
        *[None] * 4,
        b"\xc3",
    ]


def test_round_trip_job_matches_tiktoken(spark, small_dir):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = library_encoding().encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append(
            dict(
                zip(("ids_sha256", "decoded_sha256"), digests),
                doc_id=row["doc_id"],
                n_tokens=len(ids),
            )
        )
    assert_same_rows(jobs.byte_pair_round_trip(spark, small_dir), expected)
