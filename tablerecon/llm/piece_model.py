"""Parse a SentencePiece model file from the protobuf wire format, without generated classes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tablerecon.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer

# Protobuf field numbers, one line each for ModelProto, SentencePiece, TrainerSpec, NormalizerSpec.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _KIND = 1, 3
_ALGORITHM, _SPACE_COMES_LAST = 3, 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_MARKS_SPACES = 5

# Enum values for the piece type and the model type.
_USER_DEFINED, _BYTE = 4, 6
_BPE_MODEL_TYPE = 2

_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5

# A normalizer spec with no character map, no dummy prefix and no whitespace trimming.
_IDENTITY_NORMALIZER_SPEC = bytes(
    [_NORMALIZER << 3 | _SIZED, 4, _ADDS_SPACE << 3, 0, _TRIMS_SPACES << 3, 0]
)


@dataclass(frozen=True, eq=False)
class SentencePieceModel:
    """A SentencePiece model split into its normalization and segmentation stages.

    :param segmentation: a serialized model with the same vocabulary and an identity normalizer.
    :param widths: the number of normalized bytes each piece covers.
    :param words_stand_alone: whether each word is segmented independently of its context.
    """

    normalizer: Normalizer
    segmentation: bytes
    widths: np.ndarray
    words_stand_alone: bool

    @classmethod
    def parse(cls, serialized: bytes) -> SentencePieceModel:
        fields = list(_fields(serialized))
        pieces = [
            _parse_message(value) for number, value, _ in fields if number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            _parse_message(
                b"".join(value for number, value, _ in fields if number == spec_field)
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_texts = [piece[_SPELLING] for piece in pieces]
        normalizer = Normalizer(
            (
                CharacterMap(normalizer_spec[_CHARACTER_MAP])
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            protected=[
                piece[_SPELLING]
                for piece in pieces
                if piece.get(_KIND) == _USER_DEFINED
            ],
            adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
            space_comes_last=bool(trainer_spec.get(_SPACE_COMES_LAST)),
            trims_spaces=bool(normalizer_spec.get(_TRIMS_SPACES, True)),
            marks_spaces=bool(normalizer_spec.get(_MARKS_SPACES, True)),
        )
        vocabulary = b"".join(
            raw for number, _, raw in fields if number in (_PIECE, _TRAINER)
        )
        widths = [
            1 if piece.get(_KIND) == _BYTE else len(piece[_SPELLING])
            for piece in pieces
        ]
        space_marker = SPACE_MARK.decode()
        spans_words = any(
            space_marker in text.decode().lstrip(space_marker) for text in piece_texts
        )
        can_split_words = (
            trainer_spec.get(_ALGORITHM) == _BPE_MODEL_TYPE
            and SPACE_MARK in piece_texts
            and not spans_words
        )
        return cls(
            normalizer,
            vocabulary + _IDENTITY_NORMALIZER_SPEC,
            np.array(widths, np.int32),
            can_split_words,
        )


def _parse_message(data: bytes) -> dict[int, int | bytes]:
    return {number: value for number, value, _ in _fields(data)}


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Yield the field number, value and raw encoded bytes of each field in a message."""
    position = 0
    while (start := position) < len(data):
        tag, position = _read_varint(data, position)
        if tag & 7 == _VARINT:
            value, position = _read_varint(data, position)
        else:
            if tag & 7 == _SIZED:
                size, position = _read_varint(data, position)
            else:
                size = {_FIXED_64: 8, _FIXED_32: 4}[tag & 7]
            value = data[position : position + size]
            position = position + size
        yield tag >> 3, value, data[start:position]


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1
