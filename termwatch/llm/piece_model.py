"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Enum values for the piece types and the BPE model type, from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_BPE_MODEL_TYPE = 2
# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_BLANK_AS_SUFFIX = 24
_UNKNOWN_TEXT = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_RULES, _ADDS_BLANK, _TRIMS, _ESCAPES = 2, 3, 4, 5

# The meta symbol that represents a space in a model's pieces.
SPACE_SYMBOL = "▁"


@dataclass(frozen=True)
class SentencePieceModel:
    """A parsed model, with pieces ordered by id and ``SPACE_SYMBOL`` replaced by plain spaces.

    ``trims_blanks`` means the model collapses consecutive spaces and strips leading and trailing ones. ``has_rules``
    means it first applies character normalization rules, such as NFKC.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    starts_with_blank: bool
    trims_blanks: bool
    has_rules: bool
    begin_piece: str
    end_piece: str
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a BPE model that can encode words independently. Raise ``ValueError`` with the reason for any other."""
        model_fields = list(_fields(content))
        entries = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model = cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_SYMBOL, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            starts_with_blank=bool(normalizer.get(_ADDS_BLANK, True)),
            trims_blanks=bool(normalizer.get(_TRIMS, True)),
            has_rules=bool(normalizer.get(_RULES)),
            begin_piece=trainer.get(_BEGIN_PIECE, b"<s>").decode(),
            end_piece=trainer.get(_END_PIECE, b"</s>").decode(),
            unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
        )
        normal_ids = model.ids_of(NORMAL)
        user_defined_ids = model.ids_of(USER_DEFINED)
        requirements = {
            "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "have a piece for every byte or for none": len(model.ids_of(BYTE))
            in (0, 256),
            "write blanks as their sign": normalizer.get(_ESCAPES, True),
            "leave decoded text as it is": not denormalizer.get(_RULES),
            "put blanks before words": not trainer.get(_BLANK_AS_SUFFIX),
            "keep its pieces within words": not any(
                " " in piece.lstrip(" ") for piece in normal_ids | user_defined_ids
            ),
            "have no unused pieces": UNUSED not in model.kinds,
            "have the blank and each character of its pieces as a piece": set(
                " ".join(["", *normal_ids])
            )
            <= normal_ids.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"a SentencePiece model must {' and '.join(unmet)}")
        return model

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
