"""Parser for the vocabulary in a SentencePiece ``.model`` protobuf file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

# Enum values of the piece types.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Protobuf field numbers of the top-level sections and of the piece message.
PIECE = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
TEXT, SCORE, KIND = 1, 2, 3
# Options that a supported model must have, as (section, field number, default value, required value).
REQUIRED_OPTIONS = {
    "byte-pair encoding": (TRAINER, 3, 1, 2),
    "spaces that start words": (TRAINER, 24, 0, 0),
    "byte fallback": (TRAINER, 35, 0, 1),
    "no normalisation": (NORMALIZER, 2, b"", b""),
    "a leading space": (NORMALIZER, 3, 1, 1),
    "repeated spaces kept": (NORMALIZER, 4, 1, 0),
    "escaped spaces": (NORMALIZER, 5, 1, 1),
    "no denormalisation": (DENORMALIZER, 2, b"", b""),
}


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its position in the file."""

    text: str
    score: float
    kind: int


def read_pieces(content: bytes) -> list[Piece]:
    """Parse a model's pieces. Raises ``ValueError`` for models that this implementation would encode incorrectly."""
    pieces, sections = [], {}
    for field_number, message in _fields(content):
        fields = dict(_fields(message))
        if field_number == PIECE:
            (score,) = struct.unpack("<f", fields.get(SCORE, bytes(4)))
            pieces.append(Piece(fields[TEXT].decode(), score, fields.get(KIND, NORMAL)))
        else:
            sections[field_number] = fields
    for name, (section, field, default, required) in REQUIRED_OPTIONS.items():
        if sections.get(section, {}).get(field, default) != required:
            raise ValueError(f"only models with {name} are supported")
    if any(piece.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces):
        raise ValueError("models with user-defined or unused pieces are not supported")
    return pieces


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)
