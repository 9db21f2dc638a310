"""SentencePiece encoding and decoding, with each piece aligned to its byte span in the original text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from scoutlake.llm.character_map import SPACE_MARK, CharacterMap, Normaliser
from scoutlake.llm.expressions import sanitize_text
from scoutlake.llm.ragged import Ragged, split_before, lengths_to_offsets
from scoutlake.llm.tasks import map_column
from scoutlake.llm.tokenizing import WordCache

# Protobuf field numbers in the model file, and the enum values for BPE models and user-defined pieces.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_COMPILED_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 2, 3, 4
_BPE, _USER_DEFINED = 2, 4
# Appending this to a serialised model clears its compiled map and disables the dummy prefix and whitespace removal.
_WITHOUT_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", output_col: str = "pieces"
) -> DataFrame:
    """Add the struct column ``output_col`` with each text's token ``ids`` and their ``starts`` and ``ends`` offsets.

    Token IDs match SentencePiece output, without BOS or EOS. Spans are contiguous UTF-8 byte ranges in the text
    before normalisation, so labels on that text can be aligned to tokens. If a character or normalisation rule
    produces several pieces, the last gets the span and the others get empty spans, as does the dummy prefix.

    Null or empty text yields three empty arrays, and long text is not truncated. Duplicate rows get identical results
    and an empty DataFrame stays empty. An existing ``output_col`` is overwritten and other columns are unchanged.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(PieceModel(Path(model_path).read_bytes()))
    ddl = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"
    return docs.withColumn(
        output_col,
        map_column(
            spark, lambda texts: model.value.encode(texts), sanitize_text(text_col), ddl
        ),
    )


def decode_pieces(
    rows: DataFrame,
    model_path: str,
    ids_col: str = "pieces.ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token IDs in ``ids_col`` into ``output_col``. A null array decodes to an empty string.

    Null and out-of-vocabulary IDs decode as the unknown piece. An existing ``output_col`` is overwritten.
    """
    spark = rows.sparkSession
    model = spark.sparkContext.broadcast(PieceModel(Path(model_path).read_bytes()))
    return rows.withColumn(
        output_col,
        map_column(spark, lambda ids: model.value.decode(ids), col(ids_col), "string"),
    )


class PieceModel:
    """Model wrapper that handles normalisation and offset alignment, and delegates segmentation to SentencePiece."""

    def __init__(self, content: bytes):
        self._content = content
        fields = list(_parse_protobuf_fields(content))
        self._trainer, self._settings = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value for field_num, value in fields if field_num == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = (
            dict(_parse_protobuf_fields(value))
            for field_num, value in fields
            if field_num == _PIECES
        )
        self._symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        if self._trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Models that put the space after a word are not supported."
            )

    def encode(self, column: pa.Array) -> pa.StructArray:
        source = Ragged.of_bytes(column)
        texts, source_positions, text_ends = self._normaliser.normalise(source)
        split_mask = np.ones(len(texts.values), bool)
        split_mask[1:] = self._separable.take(
            texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        )
        ids, offsets = self._cache.ids(texts, split_before(texts, split_mask))

        byte_lengths = self._widths.take(ids, mode="clip")
        unk_indices = np.flatnonzero(ids < 0)
        byte_lengths[unk_indices], ids[unk_indices] = (
            -ids[unk_indices],
            self._library.unk_id(),
        )
        starts = source_positions.take(lengths_to_offsets(byte_lengths)[:-1])
        ends = np.roll(starts, -1)
        counts = np.diff(offsets)
        ends[offsets[1:][counts > 0] - 1] = text_ends[counts > 0]
        text_starts = np.repeat(source.offsets[:-1].astype(np.int32), counts)
        arrays = [
            Ragged(values, offsets).to_lists()
            for values in (ids, starts - text_starts, ends - text_starts)
        ]
        return pa.StructArray.from_arrays(arrays, ["ids", "starts", "ends"])

    def decode(self, column: pa.Array) -> pa.Array:
        ids = column.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._library)), ids, self._library.unk_id()
        ).astype(np.int32)
        rows = Ragged(
            ids, lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        ).rows()
        return pa.array(
            [self._library.decode(row) if len(row) else "" for row in rows], pa.string()
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _normaliser(self) -> Normaliser:
        compiled_map = self._settings.get(_COMPILED_MAP, b"")
        return Normaliser(
            (
                CharacterMap(compiled_map, self._symbols)
                if compiled_map or self._symbols
                else None
            ),
            squeeze_spaces=bool(self._settings.get(_REMOVE_EXTRA_SPACES, True)),
            leading_space=bool(self._settings.get(_DUMMY_PREFIX, True)),
        )

    @cached_property
    def _cache(self) -> WordCache:
        segmenter = SentencePieceProcessor(
            model_proto=self._content + _WITHOUT_NORMALISATION
        )
        fits_uint16 = self._trainer.get(_BYTE_FALLBACK) and len(segmenter) <= 1 << 16
        return WordCache(
            partial(_segment, segmenter),
            slot_bits=22,
            id_type=np.uint16 if fits_uint16 else np.int32,
        )

    @cached_property
    def _surfaces(self) -> list[bytes]:
        """The normalised surface form of each piece, as bytes."""
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        return [
            (
                bytes([int(p[1:-1], 16)])
                if self._library.is_byte(i)
                else _piece_to_bytes(p)
            )
            for i, p in enumerate(pieces)
        ]

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.array([len(surface) for surface in self._surfaces], np.int64)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of the byte pairs where text can be split without changing its segmentation.

        BPE cannot merge across a byte pair that appears in no piece. However, consecutive unknown characters merge
        into one piece unless byte fallback is enabled. Text is never split for other model types.
        """
        separable = np.zeros((256, 256), bool)
        if self._trainer.get(_MODEL_TYPE) == _BPE:
            if self._trainer.get(_BYTE_FALLBACK):
                separable[:, np.arange(256) & 0xC0 != 0x80] = True
            else:
                separable[
                    :, [surface[0] for surface in self._surfaces if len(surface) == 1]
                ] = True
            for pair in {
                pair for surface in self._surfaces for pair in zip(surface, surface[1:])
            }:
                separable[pair] = False
        return separable.ravel()


def _piece_to_bytes(piece: str) -> bytes:
    return piece.replace(SPACE_MARK, " ").encode()


def _segment(segmenter: SentencePieceProcessor, words: list[bytes]) -> Ragged:
    """Return each word's token IDs. Unknown pieces vary in length, so each is encoded as its negated byte length."""
    texts = [word.decode() for word in words]
    unk_id = segmenter.unk_id()
    rows = segmenter.encode(texts, num_threads=1)
    encoded = Ragged.of_ids(rows)
    for i in np.unique(encoded.owners[encoded.values == unk_id]).tolist():
        pieces = segmenter.encode(texts[i], out_type=str)
        ids = [
            -len(_piece_to_bytes(piece)) if piece_id == unk_id else piece_id
            for piece_id, piece in zip(rows[i], pieces)
        ]
        encoded.values[encoded.offsets[i] : encoded.offsets[i + 1]] = ids
    return encoded


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_num, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_num, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_num, message[pos - size : pos]
