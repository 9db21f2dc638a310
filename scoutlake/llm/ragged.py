"""Ragged arrays: variable-length rows stored as flat NumPy arrays for vectorized processing of words and tokens."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> Ragged:
        """Return a view of a string or binary column as ``dtype`` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> Ragged:
        """Return a view of a numeric list column. Null lists become empty rows; null elements are not allowed."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_ids(cls, rows: Sequence[Sequence[int]]) -> Ragged:
        """Build a ragged array from lists of token ids."""
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(
            np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return lengths_to_row_ids(self.lengths)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        ]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.offsets) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


class WordSpans(NamedTuple):
    """Byte ranges within a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_ids(lengths: np.ndarray) -> np.ndarray:
    """Repeat each row index ``i`` ``lengths[i]`` times."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def isin_bytes(data: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return np.frombuffer(bytearray(data).translate(lookup_table.tobytes()), bool)


def find_runs(texts: Ragged, mask: np.ndarray) -> WordSpans:
    """Find the maximal runs of bytes where ``mask`` is true. Runs never cross text boundaries."""
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~mask[:-1]
    is_last[:-1] &= ~mask[1:]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_first[text_starts], is_last[text_starts - 1] = (
        mask[text_starts],
        mask[text_starts - 1],
    )
    starts = np.flatnonzero(is_first)
    return WordSpans(
        starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, texts.offsets)
    )


def split_before(texts: Ragged, split_mask: np.ndarray) -> WordSpans:
    """Split each text before every byte where ``split_mask`` is true. The resulting spans cover all bytes."""
    is_first = split_mask.copy()
    is_first[texts.offsets[:-1][texts.lengths > 0]] = True
    bounds = np.append(np.flatnonzero(is_first), len(is_first))
    return WordSpans(bounds[:-1], bounds[1:], np.searchsorted(bounds, texts.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte range."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_chunks)
    offsets = concat_ranges(1, n_extra_chunks) * 8
    chunk_hashes = mix64(
        uint64_view[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    hashes[long_ranges] += row_sums(
        mix64(chunk_hashes + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_extra_chunks),
    )
    return mix64(hashes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of unsigned integers, modulo 2 ** 64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
