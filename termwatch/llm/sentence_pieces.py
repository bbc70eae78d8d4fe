"""SentencePiece BPE encoding and decoding that matches the output of the ``sentencepiece`` library.

No shuffle is required. Each size-bounded batch of texts is split into words, the characters of its distinct words
are flattened into one symbol array, and ``BatchMerger`` applies the merges to all of them at once.

Out-of-vocabulary (OOV) characters use byte fallback if the model has byte pieces; otherwise each run of them yields
a single unknown id. User-defined pieces are matched whole and never merged. If the model has normalisation rules,
applying them is delegated to the ``sentencepiece`` library, which compiled them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from termwatch.llm.merge_rounds import MERGED_AWAY, BatchMerger
from termwatch.llm.piece_model import (
    SPACE_SYMBOL,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    SentencePieceModel,
)
from termwatch.llm.pieces import (
    split_before_spaces,
    to_code_points,
    sizes_to_offsets,
    to_python_strings,
)
from termwatch.llm.vocabularies import BYTE_FALLBACK_MODEL, resolve_vocabulary_path
from termwatch.llm.workers import (
    PerWorker,
    bounded_slices,
    apply_text_udf,
    prepare_workers,
)

_NUM_CODE_POINTS = 0x110000
# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = np.array([0x80, 0x800, 0x10000])


class SentencePieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self._model = model = SentencePieceModel.parse(content)
        self._size = len(model.pieces)
        self._controls = model.ids_of(CONTROL)
        piece_to_id = model.ids_of(NORMAL)
        self._rounds = BatchMerger(piece_to_id, model.scores)
        # OOV characters map to symbols outside the id range, so they are never merged.
        self._symbols = np.arange(
            self._size, self._size + _NUM_CODE_POINTS, dtype=np.int32
        )
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._symbols[list(code_point_to_id)] = list(code_point_to_id.values())
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.ids_of(BYTE).items())], np.int32
        )
        self._fixed_ids = model.ids_of(USER_DEFINED)
        self._fixed = re.compile(
            "|".join(map(re.escape, sorted(self._fixed_ids, key=len, reverse=True)))
        )
        self._blank_step = self._longest_blank_if_greedy(piece_to_id)
        needs_normalizer = model.has_rules or model.trims_blanks
        self._normalize = (
            SentencePieceProcessor(model_proto=content).normalize
            if needs_normalizer
            else None
        )

        self._is_shown = np.array(model.kinds) != CONTROL
        self._is_shown[piece_to_id[" "]] = not model.trims_blanks
        self._bytes = np.zeros(self._size, np.uint8)
        self._bytes[self._byte_ids] = range(len(self._byte_ids))
        inner, leading = (
            [self._surface(i, is_leading) for i in range(self._size)]
            for is_leading in (False, True)
        )
        self._surfaces = pa.array([*inner, *leading, "�".encode()], pa.binary())

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = texts.cast(pa.string())
        if self._normalize:
            texts = pa.array(
                map(self._normalize, to_python_strings(texts)), pa.string()
            )
        elif self._model.starts_with_blank:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        words = split_before_spaces(pc.replace_substring(texts, SPACE_SYMBOL, " "))
        id_lists = words.chained(self._encode_words(words.distinct))
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._controls[self._model.begin_piece])
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self._controls[self._model.end_piece])
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, or to null if the list is null or contains a null or out-of-range id."""
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        raw_ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = raw_ids.clip(0, self._size - 1)
        is_valid = (
            np.diff(sizes_to_offsets(ids != raw_ids)[offsets]) == 0
        ) & id_lists.is_valid().to_numpy(zero_copy_only=False)

        surface_ids = ids.astype(np.int64)
        visible = np.append(np.flatnonzero(self._is_shown[ids]), len(ids))
        # Ids up to and including a text's first visible token use the start-of-text surface forms.
        n_leading = (
            np.minimum(visible[visible.searchsorted(offsets[:-1])] + 1, offsets[1:])
            - offsets[:-1]
        )
        surface_ids[
            (offsets - sizes_to_offsets(n_leading))[:-1].repeat(n_leading)
            + np.arange(n_leading.sum())
        ] += self._size
        surface_ids[self._stray_bytes(ids, offsets)] = len(self._surfaces) - 1
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(surface_ids)), b""
        )
        return pc.if_else(is_valid, texts.cast(pa.string()), None)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, offsets = to_code_points(words)
        starts = offsets[:-1]
        if self._blank_step:
            pos_in_word = np.arange(len(code_points)) - starts.repeat(np.diff(offsets))
            starts = np.flatnonzero(
                (pos_in_word == 0)
                | ((code_points == ord(" ")) & (pos_in_word % self._blank_step == 0))
            )
        symbols = self._symbols[code_points]
        is_continuation = np.zeros(len(code_points), bool)
        for start, stop, piece_id in self._fixed_pieces(words, offsets):
            symbols[start:stop], is_continuation[start + 1 : stop] = piece_id, True
        pieces = self._rounds.merge(symbols, starts)
        pieces[is_continuation] = MERGED_AWAY

        is_oov = pieces >= self._size
        token_counts = (pieces != MERGED_AWAY).astype(np.int64)
        if len(self._byte_ids):
            token_counts[is_oov] += _UTF8_WIDTH_THRESHOLDS.searchsorted(
                code_points[is_oov], "right"
            )
            oov_bytes = code_points[is_oov].tobytes().decode("utf-32-le").encode()
            fallback_ids = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        else:
            token_counts[
                np.setdiff1d(np.flatnonzero(is_oov & np.roll(is_oov, 1)), offsets)
            ] = 0
            fallback_ids = self._model.kinds.index(UNKNOWN)
        ids = pieces.repeat(token_counts).astype(np.int32)
        ids[ids >= self._size] = fallback_ids
        return pa.ListArray.from_arrays(sizes_to_offsets(token_counts)[offsets], ids)

    def _fixed_pieces(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the start, stop and id of each user-defined piece, using leftmost-longest matching."""
        if not self._fixed_ids:
            return
        for word, offset in zip(to_python_strings(words), offsets.tolist()):
            for match in self._fixed.finditer(word):
                yield offset + match.start(), offset + match.end(), self._fixed_ids[
                    match.group()
                ]

    def _longest_blank_if_greedy(self, piece_to_id: dict[str, int]) -> int | None:
        """Return the chunk size at which a run of spaces can safely be split, or None if there is none.

        Space-only pieces with equal scores grow from the left, one merge per round, up to the longest such piece.
        """
        space_ids = {
            len(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) > 1 and not piece.strip(" ")
        }
        has_indented_words = any(
            piece.startswith("  ") and piece.strip(" ") for piece in piece_to_id
        )
        scores = {self._model.scores[piece_id] for piece_id in space_ids.values()}
        if has_indented_words or len(scores) != 1 or " " in "".join(self._fixed_ids):
            return None
        max_len = max(space_ids)
        return (
            max_len
            if self._rounds.merge(np.full(max_len, piece_to_id[" "]), np.array([0]))[0]
            == space_ids[max_len]
            else None
        )

    def _surface(self, piece_id: int, is_leading: bool) -> bytes:
        model = self._model
        piece_type = self._model.kinds[piece_id]
        if piece_type == BYTE:
            return self._bytes[piece_id].tobytes()
        strip_space = is_leading and (model.starts_with_blank or model.trims_blanks)
        piece = model.pieces[piece_id].removeprefix(" " if strip_space else "")
        return (
            {UNKNOWN: model.unknown_text, CONTROL: ""}.get(piece_type, piece).encode()
        )

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte tokens that are not part of a valid UTF-8 sequence."""
        delimited = np.insert(self._bytes[ids], offsets, 0)
        sanitized = np.frombuffer(
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace"),
            np.uint8,
        )
        return np.delete(sanitized != delimited, offsets + np.arange(len(offsets)))


def with_piece_ids(
    docs: DataFrame,
    model_file: str = BYTE_FALLBACK_MODEL,
    add_begin: bool = False,
    add_end: bool = False,
    output: str = "ids",
) -> DataFrame:
    """Add an array column of token ids. Null or empty text yields only the BOS and EOS ids, if requested.

    Control piece strings such as ``</s>`` are encoded as ordinary text.
    """
    codec = _get_codec(docs, model_file)
    ids = apply_text_udf(
        docs.sparkSession,
        lambda texts: codec.get().encode(texts, add_begin, add_end),
        "array<int>",
    )
    return docs.withColumn(output, ids)


def with_decoded_text(
    df: DataFrame,
    ids_col: str = "ids",
    model_file: str = BYTE_FALLBACK_MODEL,
    output: str = "decoded",
) -> DataFrame:
    """Add the text decoded from ``ids_col``, or null if the array is null or contains a null or out-of-range id.

    Control ids produce no text, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    codec = _get_codec(df, model_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for batch_slice in bounded_slices(
                id_lists.value_lengths().fill_null(0).to_numpy()
            ):
                yield codec.get().decode(id_lists[batch_slice])

    return df.withColumn(output, F.arrow_udf(decode, "string")(ids_col))


def with_piece_round_trip(
    docs: DataFrame,
    model_file: str = BYTE_FALLBACK_MODEL,
    add_begin: bool = False,
    add_end: bool = False,
    output: str = "tokens",
) -> DataFrame:
    """Add a struct of each text's token ``ids`` and their ``decoded`` text, computed in a single Python UDF.

    With byte fallback and no normalisation the round trip is lossless, except that null becomes an empty string and
    the model's space symbol, U+2581, becomes a space.
    """
    codec = _get_codec(docs, model_file)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.get().encode(texts, add_begin, add_end)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["ids", "decoded"]
        )

    return docs.withColumn(
        output,
        apply_text_udf(
            docs.sparkSession, encode_and_decode, "ids array<int>, decoded string"
        ),
    )


def _get_codec(df: DataFrame, model_file: str) -> PerWorker[SentencePieceCodec]:
    return PerWorker(
        df.sparkSession, SentencePieceCodec, resolve_vocabulary_path(model_file)
    )
