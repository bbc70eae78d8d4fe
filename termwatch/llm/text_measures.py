"""Text metrics for the quality rules: word, symbol and repetition counts, and statistics from public tokenizers."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from termwatch.llm.pieces import (
    SPLIT_PATTERN,
    PieceCache,
    Pieces,
    hash_bigrams,
    split_on_whitespace,
    hash_words,
)
from termwatch.llm.vocabularies import (
    BYTE_FALLBACK_MODEL,
    MULTILINGUAL_RANKS,
    TOKEN_IDS_TYPE,
    parse_ranks,
    resolve_vocabulary_path,
)
from termwatch.llm.workers import PerWorker, apply_text_udf

NO_SCRIPT = "None"
# Regex for the letters of each script. A word is assigned to the last script that matches any of its characters.
SCRIPTS = {
    NO_SCRIPT: "",
    "Other": r"\p{L}",
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Hebrew": r"\p{Hebrew}",
    "Arabic": r"\p{Arabic}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
    "Hangul": r"\p{Hangul}",
}

_SHINGLE_WORDS = 5
# Odd multipliers, each defining a different MinHash permutation of the shingle hashes.
_POSITION_MULTIPLIERS = np.array(
    [1, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)[:, None]
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MEASURES_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string,
    n_piece_tokens long, n_byte_level_tokens long, n_fallback_tokens long, token_entropy double,
    copy_key long, words_hash long
"""


def with_measures(
    docs: DataFrame,
    piece_model: str = BYTE_FALLBACK_MODEL,
    rank_file: str = MULTILINGUAL_RANKS,
    output: str = "measures",
) -> DataFrame:
    """Add a struct of text metrics, all zero for null or empty text. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``
        Number of words and total number of code points in them.
    ``n_symbols``
        Number of characters from the set ``#*$%&|<>``.
    ``n_dup_lines``
        Number of non-blank lines that duplicate an earlier line.
    ``n_repeat_words``
        Number of words covered by a repeated word trigram, including its first occurrence.
    ``script``
        Most common script among words that contain a letter, with ties broken by the order of ``SCRIPTS``.
    ``n_piece_tokens``, ``n_byte_level_tokens``
        Token counts under the SentencePiece model ``piece_model`` and the byte-level vocabulary ``rank_file``. Each
        word is tokenized on its own, as if preceded by a space.
    ``n_fallback_tokens``, ``token_entropy``
        Number of SentencePiece tokens that are raw bytes or unknown, and the entropy in bits of the SentencePiece
        token distribution.
    ``copy_key``
        Hash of four MinHash values over five-word shingles. Exact duplicates share it and near-duplicates are likely
        to, but texts that only share a phrase are not. Equals ``words_hash`` for texts of fewer than five words.
    ``words_hash``
        Hash of the full word sequence.
    """
    measurer = PerWorker(
        docs.sparkSession,
        _TextMeasurer,
        resolve_vocabulary_path(piece_model),
        resolve_vocabulary_path(rank_file),
    )
    return docs.withColumn(
        output,
        apply_text_udf(
            docs.sparkSession,
            lambda texts: measurer.get().measure(texts),
            _MEASURES_SCHEMA,
        ),
    )


class _TextMeasurer:
    """Computes text metrics using both tokenizers and a per-word feature cache."""

    def __init__(self, piece_model: bytes, rank_file: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=piece_model)
        self._is_fallback = np.array(
            [
                model.is_byte(token) or model.is_unknown(token)
                for token in range(len(model))
            ]
        )
        self._byte_level = tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=parse_ranks(rank_file),
            special_tokens={},
        )
        self._cache = PieceCache(self._describe)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute the metrics for a batch of texts."""
        words = split_on_whitespace(texts)
        ids, byte_token_counts, symbol_counts, script_ids, word_hashes = (
            self._cache.lookup(words.distinct).flatten()
        )
        tokens = words.chained(ids)
        tokens_by_text = np.split(
            tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:-1]
        )
        script_counts = words.histograms(script_ids.to_numpy(), len(SCRIPTS))
        script_counts[:, 0] = 0
        metrics = {
            "n_words": words.counts,
            "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
            "n_symbols": words.totals(symbol_counts.to_numpy()),
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            "n_repeat_words": [
                _count_repeated_words(words.codes[start:stop])
                for start, stop in pairwise(words.bounds)
            ],
            "script": pa.array(list(SCRIPTS)).take(script_counts.argmax(axis=1)),
            "n_piece_tokens": [len(token_ids) for token_ids in tokens_by_text],
            "n_byte_level_tokens": words.totals(byte_token_counts.to_numpy()),
            "n_fallback_tokens": [
                np.count_nonzero(self._is_fallback.take(token_ids))
                for token_ids in tokens_by_text
            ],
            "token_entropy": [_entropy(token_ids) for token_ids in tokens_by_text],
            **_compute_dedup_hashes(words, word_hashes.to_numpy()),
        }
        return pa.record_batch(metrics).to_struct_array()

    def _describe(self, words: list[str]) -> pa.StructArray:
        word_array = pa.array(words, pa.large_string())
        script_ids = np.zeros(len(words), np.int8)
        for script_id, pattern in enumerate(SCRIPTS.values()):
            script_ids[
                pc.match_substring_regex(word_array, pattern).to_numpy(
                    zero_copy_only=False
                )
            ] = script_id
        features = {
            "ids": pa.array(self._model.encode(words, num_threads=1), TOKEN_IDS_TYPE),
            "byte_level_tokens": pa.array(
                [len(self._byte_level.encode_ordinary(f" {w}")) for w in words],
                pa.int32(),
            ),
            "symbols": pc.count_substring_regex(word_array, _SYMBOL_PATTERN).cast(
                pa.int32()
            ),
            "script": script_ids,
            "hash": hash_words(words),
        }
        return pa.record_batch(features).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(codes: np.ndarray) -> int:
    bigram_keys = codes[:-2].astype(np.int64) << 32 | codes[1:-1]
    third_codes = codes[2:]
    order = np.lexsort((third_codes, bigram_keys))
    duplicate_indices = np.flatnonzero(
        (np.diff(bigram_keys[order]) == 0) & (np.diff(third_codes[order]) == 0)
    )
    trigram_starts = order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[trigram_starts[:, None] + np.arange(3)] = True
    return np.count_nonzero(is_repeated)


def _entropy(tokens: np.ndarray) -> float:
    probs = np.unique(tokens, return_counts=True)[1] / max(len(tokens), 1)
    return float(np.sum(probs * np.log2(1 / probs)))


def _compute_dedup_hashes(words: Pieces, hashes: np.ndarray) -> dict[str, np.ndarray]:
    shingles = hash_sequence = hashes[words.codes]
    for _ in range(_SHINGLE_WORDS - 1):
        shingles = hash_bigrams(shingles)
    minhash_keys, exact_hashes = np.zeros((2, len(words.counts)), np.uint64)
    for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        if stop > start:
            minhash_keys[row] = exact_hashes[row] = xxh3_64_intdigest(
                hash_sequence[start:stop].tobytes()
            )
        if stop - start >= _SHINGLE_WORDS:
            signature = (
                _POSITION_MULTIPLIERS * shingles[start : stop - _SHINGLE_WORDS + 1]
            ).min(axis=1)
            minhash_keys[row] = xxh3_64_intdigest(signature.tobytes())
    return {
        "copy_key": minhash_keys.view(np.int64),
        "words_hash": exact_hashes.view(np.int64),
    }
