"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
import tiktoken
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termwatch.llm.pieces import SPLIT_PATTERN
from termwatch.llm.vocabularies import (
    BYTE_BPE_RANKS,
    BYTE_BPE_TOKENIZER,
    parse_ranks,
    resolve_vocabulary_path,
)
from termwatch.session import create_local_dataframe
from tests.support import rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two Words",
    "It's  what they'll've said:\r\n\n  'twas 1,000.5%!'s \u00a0\u2003x  ",
    "before<|endoftext|> after <|endoftext|>",
    "Привет, мир! 你好，世界。 😀😀 naïve ÉCOLE \x00\x1f\U000323b0's",
    "ab" * 6_000 + " " * 3_000 + "9" * 3_000,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "score",
        "label",
        "kept",
        "count",
        "fingerprint",
        "component",
        "component_id",
        "words",
        "shard",
        "slot",
    ),
    *(
        "start",
        "features",
        "content",
        "page",
        "language",
        "measures",
        "band",
        "n_tokens",
        "block",
        "odd.name",
    ),
)

# Strategies biased towards characters that the split pattern treats specially.
_TRICKY_CHARACTERS = st.sampled_from(" \n\t\u00a0\u2003''stremvld1٣é世!😀\x00")
TRICKY_TEXTS = st.lists(
    _TRICKY_CHARACTERS | st.characters(codec="utf-8"), max_size=40
).map("".join)

_WORDS = """
    time year people way day man thing woman life child world school state family student group country problem hand
    part place case week company system program question government number night point home water room mother area
    money story fact month lot study book eye job word business issue side kind head house service friend father power
    hour game line end member law car city community name president team minute idea body information back parent face
    good new first last long great little own other old big high different small large next early young important few
    say get make go know take see come think look want give find tell ask seem feel try leave call the of and to in
""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate a random sequence of common English words."""
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, coalesced to two partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(0, 40_000)),
        (3, EDGE_CASE_TEXTS[3]),
        (4, "same id"),
        (None, "no id"),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING_COLUMNS})


def assert_only_column_added(
    input_df: DataFrame, output_df: DataFrame, column: str
) -> list[dict]:
    """Assert that ``output_df`` equals ``input_df`` with only ``column`` appended, and return its rows."""
    rows = rows_of(output_df)
    assert output_df.columns == [*input_df.columns, column]
    assert sorted(repr(list(row.values())[:-1]) for row in rows) == sorted(
        repr(list(row.values())) for row in rows_of(input_df)
    )
    return rows


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def index_by_id(rows: DataFrame | Sequence[dict]) -> dict[int, dict]:
    rows = rows_of(rows) if isinstance(rows, DataFrame) else rows
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id comes twice"
    return rows_by_id


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_BPE_TOKENIZER)))


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def library_encoding(rank_file: str = BYTE_BPE_RANKS) -> tiktoken.Encoding:
    ranks = parse_ranks(resolve_vocabulary_path(rank_file).read_bytes())
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
