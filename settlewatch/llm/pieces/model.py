"""Read and parse SentencePiece model files (protobuf)."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to escape spaces.
SPACE_MARK = "▁"

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with values matching the protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry with spaces unescaped. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed model: vocabulary, model type (BPE or unigram) and normaliser settings."""

    pieces: list[Piece]
    merges_pairs: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    trims_spaces: bool


def read_file(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a vocabulary file from a local path or URI. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = str(path or f"{os.environ[FOLDER_VARIABLE]}/{DEFAULT_MODEL}")
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialised model. Raises ``ValueError`` for unsupported features that would encode incorrectly."""
    # Field numbers come from sentencepiece_model.proto.
    fields = list(_iter_protobuf_fields(content))
    pieces = [
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer, normaliser, denormaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3, 5)
    )
    unsupported = {
        "a word or character vocabulary": trainer.get(3, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "spaces as suffixes": trainer.get(24),
        "unescaped spaces": not normaliser.get(5, True),
        "denormalisation rules": denormaliser.get(2),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"the model has {' and '.join(found)}, which cannot be compiled"
        )
    return PieceModel(
        pieces,
        merges_pairs=trainer.get(3) == _BPE,
        unknown_surface=trainer.get(44, " ⁇ ".encode()),
        character_map=normaliser.get(2, b""),
        adds_prefix=bool(normaliser.get(3, True)),
        trims_spaces=bool(normaliser.get(4, True)),
    )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(
        fields[1].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(3, PieceType.NORMAL)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
