"""Parse a SentencePiece model file into its pieces, scores and tokenization settings."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_SYMBOL = "▁"

# Enum values and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_ADD_DUMMY_PREFIX = 3


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. `pieces`, `scores` and `kinds` are indexed by piece id."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    model_type: int
    adds_leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            content,
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            model_type=trainer_spec.get(_MODEL_TYPE, UNIGRAM),
            adds_leading_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
        )
        if model.model_type not in (UNIGRAM, BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        if {USER_DEFINED, UNUSED} & set(model.kinds):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return model

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(UNKNOWN)

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers = {
        0: read_varint,
        1: lambda: stream.read(8),
        2: lambda: stream.read(read_varint()),
        5: lambda: stream.read(4),
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, readers[wire_type]()
