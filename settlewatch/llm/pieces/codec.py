"""SentencePiece encoding and decoding for DataFrames.

If two adjacent bytes never occur together in a piece, every path through the lattice has a token
boundary between them. Each task splits its texts at those boundaries and encodes each distinct segment once.
"""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.llm import arrays
from settlewatch.llm.pieces.model import (
    PieceType,
    Piece,
    PieceModel,
    parse_model,
    read_file,
)
from settlewatch.llm.pieces.normaliser import Normaliser
from settlewatch.llm.pieces.transducer import Transducer
from settlewatch.llm.tasks import sanitise_text, with_computed_columns

# Per-worker segment cache limits: number of entries, and bytes per cached segment.
_CACHED_SEGMENTS = 1 << 17
_CACHED_SEGMENT_BYTES = 32

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def with_piece_ids(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``ids``, their count ``n_pieces``, and ``round_trip``: whether they decode to the original text.

    A null or empty text produces no ids. No BOS or EOS token is added. The round trip fails when
    normalisation changes the text, which includes treating U+2581 as a space.
    """
    content = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = _compile_codec(content.value)
        ids = codec.encode(texts)
        return [ids, ids.value_lengths(), pc.equal(codec.decode(ids), texts)]

    return with_computed_columns(
        docs,
        "ids array<int>, n_pieces long, round_trip boolean",
        encode_batch,
        sanitise_text(),
    )


def with_decoded_text(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``.

    Control pieces and null lists decode to an empty string. A null or out-of-range id decodes to the
    unknown piece's surface form, and each invalid UTF-8 byte to U+FFFD.
    """
    content = _broadcast_model(df, model_path)
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return with_computed_columns(
        df,
        "decoded string",
        lambda id_lists: [_compile_codec(content.value).decode(id_lists)],
        ids,
    )


class Codec:
    """A compiled SentencePiece model that encodes and decodes Arrow arrays."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normaliser = Normaliser(model)
        self._transducer = Transducer(model)
        self._kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        self._unknown = int(np.argmax(self._kinds == PieceType.UNKNOWN))
        self._surfaces = pa.array([_surface(piece, model) for piece in model.pieces])
        self._remembered = lru_cache(_CACHED_SEGMENTS)(self._search)

        data, offsets = arrays.to_bytes(
            self._surfaces.filter(self._kinds == PieceType.NORMAL)
        )
        self._separable = np.arange(1 << 16) & 0xC0 != 0x80
        self._separable[_byte_pairs(data)[arrays.positions_in_row(offsets)[1:] > 0]] = (
            False
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        data, offsets = arrays.to_bytes(self._normaliser.apply(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments, segment_indices = arrays.distinct(arrays.from_bytes(data, boundaries))
        encoded_segments = [
            (
                self._remembered(segment)
                if len(segment) <= _CACHED_SEGMENT_BYTES
                else self._search(segment)
            )
            for segment in arrays.to_objects(segments)
        ]
        packed_ids, byte_offsets = arrays.to_bytes(
            pa.array(encoded_segments, pa.binary()).take(segment_indices)
        )
        ids = packed_ids.view(np.int32)
        offsets = byte_offsets[np.searchsorted(boundaries, offsets)] // 4

        # Without byte fallback, consecutive unknown characters collapse into a single unknown id.
        is_unknown = ids == self._unknown
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, offsets
        )
        return arrays.to_lists(
            np.delete(ids, repeat_indices),
            offsets - np.searchsorted(repeat_indices, offsets),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        data, byte_offsets = arrays.to_bytes(self._surfaces.take(ids))
        raw_texts = arrays.to_objects(arrays.from_bytes(data, byte_offsets[offsets]))
        starts = map(self._leading_spaces, np.split(ids, offsets[1:-1]))
        return pa.array(
            [
                _decode_utf8(content[start:])
                for content, start in zip(raw_texts, starts)
            ],
            pa.string(),
        )

    def _search(self, segment: bytes) -> bytes:
        return array("i", self._transducer.shortest_path(segment.decode())).tobytes()

    def _leading_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the normaliser rather than the original text."""
        n_spaces, model = 0, self._model
        for piece in (
            map(model.pieces.__getitem__, ids)
            if model.adds_prefix or model.trims_spaces
            else ()
        ):
            if piece.kind != PieceType.CONTROL:
                n_spaces += piece.text.startswith(" ")
                if piece.text != " " or not model.trims_spaces:
                    break
        return n_spaces


def _broadcast_model(df: DataFrame, path: str | None):
    """Validate and broadcast the model file's bytes. The broadcast size is independent of the input data."""
    content = read_file(df.sparkSession, path)
    parse_model(content)
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(1)
def _compile_codec(content: bytes) -> Codec:
    return Codec(parse_model(content))


def _surface(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return {PieceType.UNKNOWN: model.unknown_surface, PieceType.CONTROL: b""}.get(
        piece.kind, piece.text.encode()
    )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))
