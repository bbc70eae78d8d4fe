"""Path resolution and parsing for public tokenizer files, and encoding with the ``tokenizers`` library."""

from __future__ import annotations

import base64
import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from termwatch.llm.pieces import PieceCache, Pieces, pre_tokenize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_FALLBACK_MODEL = "piece_bpe_32k.model"

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PIECES_PER_CALL = 2048


def resolve_vocabulary_path(file: str) -> Path:
    """Return ``file`` as is if it has a directory component, otherwise resolve it against ``$TOKENIZER_DIR``."""
    if os.path.dirname(file):
        return Path(file)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of {file}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], file)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line contains a base64-encoded token and its rank."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class HuggingFaceTokenizer:
    """A wrapper around a byte-level ``tokenizers`` tokenizer that encodes each distinct pre-token once.

    Merges never cross pre-token boundaries, so the ids match those from encoding the whole text. A text that
    contains a special token's string is passed to the library unsplit.
    """

    def __init__(self, config_json: bytes) -> None:
        config = json.loads(config_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not has_supported_options
        ):
            raise ValueError(
                "only byte-level tokenizers without a normalizer or a prefix space are supported"
            )
        # A task has one core, so the library's threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._special_strings = [token["content"] for token in config["added_tokens"]]
        self._library = Tokenizer.from_buffer(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._cache = PieceCache(self._ask_library)

    def split(self, texts: pa.Array) -> Pieces:
        """Split texts into pieces that can be encoded independently."""
        has_special = np.zeros(len(texts), bool)
        for special_token in self._special_strings:
            has_special |= pc.match_substring_regex(
                texts, rf"\Q{special_token}\E"
            ).to_numpy(zero_copy_only=False)
        return pre_tokenize(texts, uncut=has_special)

    def piece_ids(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct piece, using this worker's cache where possible."""
        return self._cache.lookup(distinct_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode whole texts as token ids without adding special tokens."""
        pieces = self.split(texts)
        return pieces.chained(self.piece_ids(pieces.distinct))

    def _ask_library(self, pieces: list[str]) -> pa.ListArray:
        encodings = (
            encoding.ids
            for batch in batched(pieces, _PIECES_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(encodings, TOKEN_IDS_TYPE)
