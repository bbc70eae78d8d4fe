import hashlib
import random
import struct
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from termwatch.llm import jobs, merge_rounds
from termwatch.llm.piece_model import (
    SPACE_SYMBOL,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
)
from termwatch.llm.sentence_pieces import (
    SentencePieceCodec,
    with_decoded_text,
    with_piece_ids,
    with_piece_round_trip,
)
from termwatch.llm.vocabularies import (
    BYTE_FALLBACK_MODEL,
    TOKEN_IDS_TYPE,
    resolve_vocabulary_path,
)
from termwatch.session import create_local_dataframe
from tests.llm.support import (
    TRICKY_TEXTS,
    assert_only_column_added,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of


@cache
def codec():
    return SentencePieceCodec(resolve_vocabulary_path(BYTE_FALLBACK_MODEL).read_bytes())


@cache
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(BYTE_FALLBACK_MODEL))
    )


def field(field_number, payload):
    """Encode a length-delimited Protocol Buffers field."""
    *low_digits, high_digit = [
        len(payload) >> shift & 0x7F
        for shift in range(0, len(payload).bit_length() or 1, 7)
    ]
    return (
        bytes(
            [field_number << 3 | 2, *(digit | 0x80 for digit in low_digits), high_digit]
        )
        + payload
    )


def build_model_file(
    scores,
    starts_with_blank=True,
    model_type=2,
    byte_fallback=True,
    remove_extra_whitespaces=False,
    rule_name=None,
    user_pieces=(),
):
    """Serialize a synthetic SentencePiece model from pieces and their scores."""

    def serialize_piece(piece, score, piece_type):
        return field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        ("</s>", CONTROL),
        *((piece, USER_DEFINED) for piece in user_pieces),
    ]
    special_pieces += [(f"<0x{n:02X}>", BYTE) for n in range(256) if byte_fallback]
    pieces = [
        serialize_piece(piece, 0, piece_type) for piece, piece_type in special_pieces
    ] + [serialize_piece(*item, NORMAL) for item in scores.items()]
    trainer_spec = bytes([0x18, model_type, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([0x18, starts_with_blank, 0x20, remove_extra_whitespaces])
    compiled_rules = (
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        if rule_name
        else b""
    )
    return (
        b"".join(pieces)
        + field(2, trainer_spec)
        + field(3, compiled_rules + normalizer_spec)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(TRICKY_TEXTS | st.text(f"  {SPACE_SYMBOL}a\n", max_size=60), max_size=6),
    st.booleans(),
    st.booleans(),
)
def test_encode_and_decode_match_library(texts, add_begin, add_end):
    ids = codec().encode(pa.array(texts, pa.string()), add_begin, add_end)
    assert ids.to_pylist() == [
        library().encode(text, add_bos=add_begin, add_eos=add_end) for text in texts
    ]
    assert codec().decode(ids).to_pylist() == [
        library().decode(token_ids) or "" for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 35, 131, 153, 229, 259, 28705])
            | st.integers(0, 31_999)
        )
    )
)
def test_decoding_arbitrary_ids_matches_library(id_lists):
    assert codec().decode(pa.array(id_lists, TOKEN_IDS_TYPE)).to_pylist() == [
        library().decode(ids) or "" for ids in id_lists
    ]


def test_encoding_consecutive_spaces_matches_library():
    texts = [
        f"{prefix}{' ' * n}{suffix}"
        for n in range(70)
        for prefix, suffix in product(("", "a"), ("", "the", "\n"))
    ]
    assert codec().encode(pa.array(texts)).to_pylist() == [
        library().encode(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_tied_scores_and_cascading_merges_match_library(seed):
    rng = random.Random(seed)
    candidate_pieces = {
        SPACE_SYMBOL * n_spaces + "".join(letters)
        for n_spaces in range(2 + seed % 2)
        for length in range(5)
        for letters in product("ab", repeat=length)
    }
    space_pieces = [SPACE_SYMBOL * length for length in rng.sample(range(2, 7), 3)]
    pieces = ["a", "b", SPACE_SYMBOL, *rng.sample(sorted(candidate_pieces - {""}), 35)]
    scores = {piece: -rng.randrange(3 + seed) for piece in pieces} | dict.fromkeys(
        space_pieces, -(seed % 7)
    )
    model_proto = build_model_file(scores, starts_with_blank=seed % 3 > 0)
    tokenizer = SentencePieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in range(90)
        for alphabet in ("ab", "aaab é", "    ab")
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("rules", [None, "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    "user_pieces",
    [(), ("<A>", "<A>b", "bab", "\n", "é"), (3 * SPACE_SYMBOL, f"{SPACE_SYMBOL}ﬁ")],
)
@pytest.mark.parametrize(
    ("starts_with_blank", "has_bytes", "trims"), list(product((False, True), repeat=3))
)
def test_normalisation_unknown_ids_and_user_defined_pieces(
    starts_with_blank, has_bytes, trims, user_pieces, rules
):
    rng = random.Random(5)
    pieces = [
        piece.replace(" ", SPACE_SYMBOL)
        for piece in (*"abfi ", "ab", "ba", "aba", "fi", " a", " ab", " fi")
    ]
    scores = {piece: -rng.randrange(5) for piece in pieces} | {2 * SPACE_SYMBOL: -9}
    model_proto = build_model_file(
        scores, starts_with_blank, 2, has_bytes, trims, rules, user_pieces
    )
    tokenizer = SentencePieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    fragments = [
        *"aabbAＢﬁé世\t\n\x01\u00a0",
        "e\u0301",
        "<A>",
        "<unk>",
        " ",
        " ",
        "    ",
        SPACE_SYMBOL,
    ]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(600)]
    id_lists = tokenizer.encode(pa.array(texts), add_end=True).to_pylist()
    assert id_lists == [reference.encode(text, add_eos=True) for text in texts]
    candidate_ids = [
        *range(8),
        *range(len(reference) - len(scores), len(reference)),
        *[reference[SPACE_SYMBOL]] * 8,
    ]
    id_lists += [rng.choices(candidate_ids, k=n % 6) for n in range(600)]
    assert tokenizer.decode(pa.array(id_lists, TOKEN_IDS_TYPE)).to_pylist() == [
        reference.decode(ids) or "" for ids in id_lists
    ]


@pytest.mark.parametrize(
    "unit", [" ", "a", "ab", "=", "世", generate_text(1, 50).replace(" ", "")]
)
def test_merge_rounds_are_bounded_for_very_long_word(monkeypatch, unit):
    rounds = []
    original_without_overlaps = merge_rounds._without_overlaps
    text = "x" + unit * (200_000 // len(unit))
    monkeypatch.setattr(
        merge_rounds,
        "_without_overlaps",
        lambda pairs: rounds.append(1) or original_without_overlaps(pairs),
    )
    assert codec().encode(pa.array([text])).to_pylist() == [library().encode(text)]
    assert len(rounds) < 40 + len(unit)


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="of type BPE"):
        SentencePieceCodec(build_model_file({SPACE_SYMBOL: 0}, model_type=1))


def test_rejects_model_with_cross_word_pieces_or_denormalizer():
    with pytest.raises(ValueError, match="within words"):
        SentencePieceCodec(
            build_model_file({SPACE_SYMBOL: 0}, user_pieces=[f"a{SPACE_SYMBOL}b"])
        )
    with pytest.raises(ValueError, match="decoded text"):
        SentencePieceCodec(
            build_model_file({SPACE_SYMBOL: 0}) + field(5, field(2, b"rules"))
        )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    docs = with_clashing_columns(
        documents(
            spark, [*make_edge_case_rows(), (20, f"<s>a{SPACE_SYMBOL}b</s> <0x41>")]
        )
    )
    round_trip_df = with_piece_round_trip(docs, add_end=True)
    for row in assert_only_column_added(docs, round_trip_df, "tokens"):
        ids = library().encode(row["text"] or "", add_eos=True)
        assert row["tokens"] == {"ids": ids, "decoded": library().decode(ids)}
    for row in rows_of(with_decoded_text(with_piece_ids(docs, add_begin=True))):
        assert row["decoded"] == (row["text"] or "").replace(SPACE_SYMBOL, " ")
    assert "Exchange" not in get_physical_plan(round_trip_df)
    assert rows_of(with_piece_round_trip(docs.limit(0))) == []


def test_invalid_ids_decode_to_null(spark):
    ids_df = create_local_dataframe(
        spark,
        zip([[264], [], None, [264, None], [-1], [32_000], [229]]),
        "ids array<int>",
    )
    decoded = [row["decoded"] for row in rows_of(with_decoded_text(ids_df.coalesce(1)))]
    assert decoded == ["a", "", *[None] * 4, "�"]


def test_job_matches_library(spark, medium_dir):
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        ids = library().encode(row["text"], add_eos=True)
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
    assert_same_rows(jobs.sentence_piece_round_trip(spark, medium_dir), expected)
