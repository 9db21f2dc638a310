"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scoutlake.llm.ragged import Ragged, find_runs, lengths_to_offsets, concat_ranges

SPACE_MARK = "▁"
_SPACE = 0x20
# A single-block trie in which no unit is terminal and no label matches any byte.
_EMPTY_CHARACTER_MAP = np.array([256 * 4, 1 << 10, *[1 << 31] * 255], "<u4").tobytes()


class AlignedTexts(NamedTuple):
    """Normalised ``texts`` with the source offsets of each byte (``origins``) and of each text's end (``ends``)."""

    texts: Ragged
    origins: np.ndarray
    ends: np.ndarray

    def keeping(self, keep_mask: np.ndarray) -> AlignedTexts:
        texts = Ragged(
            self.texts.values[keep_mask],
            lengths_to_offsets(keep_mask)[self.texts.offsets],
        )
        return AlignedTexts(texts, self.origins[keep_mask], self.ends)


class CharacterMap:
    """A model's precompiled rules: a double-array trie over UTF-8 bytes, followed by NUL-terminated replacements.

    User-defined ``symbols`` are left unchanged and take precedence over any rule that starts at the same offset.
    """

    def __init__(self, charsmap: bytes, symbols: Sequence[bytes] = ()):
        charsmap = charsmap or _EMPTY_CHARACTER_MAP
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack each trie unit's bit fields as defined by the model format.
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._values = units & 0x7FFFFFFF
        replacements = bytearray(charsmap[4 + trie_size :])
        self._symbols = {}
        for symbol in sorted(symbols, key=len, reverse=True):
            self._symbols[symbol] = len(replacements)
            replacements += symbol + b"\0"
        self._replacements = np.frombuffer(replacements, np.uint8)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def rewrite(self, source: AlignedTexts) -> AlignedTexts:
        """Apply the replacement rules using leftmost-longest matching."""
        data = source.texts.values
        starts, lengths, replacements = self._longest_rules(source.texts)
        read_offsets = np.arange(len(data))
        widths = np.ones(len(data), np.int64)
        widths[concat_ranges(starts, lengths)] = 0
        widths[starts] = (
            self._replacement_ends[
                np.searchsorted(self._replacement_ends, replacements)
            ]
            - replacements
        )
        read_offsets[starts] = len(data) + replacements
        output_bytes = np.append(data, self._replacements)[
            concat_ranges(read_offsets, widths)
        ]
        texts = Ragged(output_bytes, lengths_to_offsets(widths)[source.texts.offsets])
        return AlignedTexts(texts, np.repeat(source.origins, widths), source.ends)

    def _longest_rules(
        self, texts: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from all characters at once, then drop matches that start inside an earlier match."""
        data, depth = texts.values, 0
        lengths, replacements = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = np.repeat(texts.offsets[1:], texts.lengths)
        nodes = np.full(len(starts), self._children[0])
        while len(starts):
            byte, depth = data[starts + depth], depth + 1
            units = nodes ^ byte
            is_active = self._labels[units] == byte
            is_match = is_active & self._ends_rule[units]
            lengths[starts[is_match]] = depth
            replacements[starts[is_match]] = self._values[
                self._children[units[is_match]]
            ]
            is_active &= starts + depth < text_ends[starts]
            starts = starts[is_active]
            nodes = self._children[units[is_active]]
        for start, symbol in self._longest_symbols(texts) if self._symbols else ():
            lengths[start], replacements[start] = len(symbol), self._symbols[symbol]

        starts = np.flatnonzero(lengths)
        for start in starts[:-1][(starts + lengths[starts])[:-1] > starts[1:]].tolist():
            lengths[start + 1 : start + lengths[start]] = 0
        starts = starts[lengths[starts] > 0]
        return starts, lengths[starts], replacements[starts]

    def _longest_symbols(self, texts: Ragged) -> Iterator[tuple[int, bytes]]:
        data = texts.values.tobytes()
        lookahead = re.compile(b"(?=(%b))" % b"|".join(map(re.escape, self._symbols)))
        for start, end in pairwise(texts.offsets.tolist()):
            yield from (
                (match.start(), match[1])
                for match in lookahead.finditer(data, start, end)
            )


@dataclass(frozen=True)
class Normaliser:
    """A model's optional normalisation rules and its whitespace settings."""

    rules: CharacterMap | None
    squeeze_spaces: bool
    leading_space: bool

    def normalise(self, texts: Ragged) -> AlignedTexts:
        """Normalise texts as the model does before segmentation, but with plain spaces instead of ``SPACE_MARK``.

        Every output byte maps to the start offset of the source character or rule match that produced it.
        """
        origins = np.arange(len(texts.values), dtype=np.int32)
        cont_idx = np.flatnonzero(texts.values & 0xC0 == 0x80)
        origins[cont_idx] = np.maximum.accumulate(
            (cont_idx - 1) * (np.diff(cont_idx, prepend=-1) > 1)
        )
        aligned = AlignedTexts(texts, origins, texts.offsets[1:])
        if self.rules:
            aligned = self.rules.rewrite(aligned)
        if self.squeeze_spaces:
            aligned = _strip_trailing_spaces(
                _replace_space_marks(_collapse_spaces(aligned))
            )
            nonempty = aligned.texts.lengths > 0
            first_origins = aligned.origins[aligned.texts.offsets[:-1][nonempty]]
        else:
            aligned = _replace_space_marks(aligned)
            nonempty = texts.lengths > 0
            first_origins = texts.offsets[:-1][nonempty]
        if not self.leading_space:
            return aligned
        starts = aligned.texts.offsets[:-1][nonempty]
        padded = Ragged(
            np.insert(aligned.texts.values, starts, _SPACE),
            aligned.texts.offsets + lengths_to_offsets(nonempty),
        )
        return AlignedTexts(
            padded, np.insert(aligned.origins, starts, first_origins), aligned.ends
        )


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    is_space = aligned.texts.values == _SPACE
    follows_space = np.append(True, is_space)
    follows_space[aligned.texts.offsets] = True
    return aligned.keeping(~(is_space & follows_space[:-1]))


def _strip_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    runs = find_runs(aligned.texts, aligned.texts.values == _SPACE)
    row_indices = np.searchsorted(aligned.texts.offsets, runs.starts, "right") - 1
    is_trailing = runs.ends == aligned.texts.offsets[row_indices + 1]
    keep_mask = np.ones(len(aligned.origins), bool)
    ends = aligned.ends.copy()
    keep_mask[
        concat_ranges(runs.starts[is_trailing], (runs.ends - runs.starts)[is_trailing])
    ] = False
    ends[row_indices[is_trailing]] = aligned.origins[runs.starts[is_trailing]]
    return aligned._replace(ends=ends).keeping(keep_mask)


def _replace_space_marks(aligned: AlignedTexts) -> AlignedTexts:
    data, (first, second, third) = aligned.texts.values, SPACE_MARK.encode()
    mark_starts = np.flatnonzero(data[:-2] == first)
    mark_starts = mark_starts[
        (data[mark_starts + 1] == second) & (data[mark_starts + 2] == third)
    ]
    if not len(mark_starts):
        return aligned
    data, keep_mask = data.copy(), np.ones(len(data), bool)
    data[mark_starts], keep_mask[mark_starts + 1], keep_mask[mark_starts + 2] = (
        _SPACE,
        False,
        False,
    )
    return aligned._replace(texts=Ragged(data, aligned.texts.offsets)).keeping(
        keep_mask
    )
