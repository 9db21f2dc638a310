"""Corpus tokenization with a word-level cache, so cost scales with the number of distinct words.

Subword models never merge across certain boundaries. Texts are split at those boundaries, and only words missing
from the worker's cache are sent to the tokenizer. The token IDs match those from encoding the full text.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import compress
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.decoders import ByteLevel

from scoutlake.llm.ragged import (
    WHITESPACE,
    Ragged,
    WordSpans,
    isin_bytes,
    split_before,
    fingerprints,
    lengths_to_offsets,
    concat_ranges,
)

_WORDS_PER_CALL = 256
# Rare words need four or five token IDs, and an evicted word's IDs are not reclaimed until the cache is reset.
_IDS_PER_SLOT = 8
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x80\x81\x9a"
# Non-printable bytes, which byte-level vocabularies remap to code points starting at U+0100.
_RESPELLED_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
# Covers each type of split boundary next to each class of adjacent character.
_PROBE_TEXT = "One two,  three.\nFour!\n\n5 6\t(it's) x...\r\n a.b,c é \xa0 z. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Fixed-size, direct-mapped cache of token IDs, keyed by each word's 64-bit fingerprint."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Ragged],
        slot_bits: int,
        id_type: type = np.int32,
    ):
        self._encode = encode
        self._shift = 64 - slot_bits
        self._slots = np.zeros(
            1 << slot_bits,
            [("key", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._ids = np.zeros(_IDS_PER_SLOT << slot_bits, id_type)
        self._used = 0

    def ids(self, texts: Ragged, words: WordSpans) -> Ragged:
        """Return the concatenated token IDs of each text's words, encoding any cache misses."""
        if self._used > 0.9 * len(self._ids):
            self._slots["key"], self._used = 0, 0
        keys = fingerprints(texts.values, words.starts, words.ends)
        entries = self._slots.take((keys >> self._shift).view(np.int64))
        misses = np.flatnonzero(entries["key"] != keys)
        if len(misses):
            new_keys, first_idx, inverse_idx = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            data = texts.values.tobytes()
            starts = words.starts[misses[first_idx]]
            ends = words.ends[misses[first_idx]]
            encoded = self._encode(
                [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
            )
            entries.put(misses, self._store(new_keys, encoded).take(inverse_idx))
        lengths = entries["length"].astype(np.int64)
        ids = self._ids.take(concat_ranges(entries["start"], lengths)).astype(
            np.int32, copy=False
        )
        return Ragged(ids, lengths_to_offsets(lengths)[words.offsets])

    def _store(self, keys: np.ndarray, encoded: Ragged) -> np.ndarray:
        start, self._used = self._used, self._used + len(encoded.values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = encoded.values
        entries = np.empty(len(keys), self._slots.dtype)
        entries["key"], entries["start"], entries["length"] = (
            keys,
            start + encoded.offsets[:-1],
            encoded.lengths,
        )
        self._slots.put((keys >> self._shift).view(np.int64), entries)
        return entries


class TextEncoder:
    """Caching encoder loaded from a ``tokenizers`` JSON file, with optional extra ``special_tokens``.

    Broadcast it before first use, while it holds only the file contents. Each worker then builds its own tokenizer
    and cache and reuses them across the job's tasks. Texts are not split if tokens may span the word boundaries.
    """

    def __init__(self, path: str, special_tokens: Sequence[str] = ()):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._markers = list(special_tokens)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(self._markers)
        return tokenizer

    def encode(self, column: pa.Array) -> Ragged:
        """Return the token IDs of each text, without BOS or EOS."""
        texts = Ragged.of_bytes(column)
        words = (
            _split_words(texts)
            if self._respects_cuts
            else split_before(texts, np.zeros(len(texts.values), bool))
        )
        return self._cache.ids(texts, words)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, keeping special tokens. Byte-level tokens only need a lookup and concatenation."""
        if self._token_bytes is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return b"".join(self._token_bytes[ids].tolist()).decode(errors="replace")

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        if not isinstance(self.tokenizer.decoder, ByteLevel):
            return None
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        byte_map = dict(enumerate(_RESPELLED_BYTES, 0x100))
        vocabulary = self.tokenizer.get_vocab()
        table = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, token_id in vocabulary.items():
            table[token_id] = (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_map).encode("latin-1")
            )
        return table

    @cached_property
    def _cache(self) -> WordCache:
        vocabulary = self.tokenizer.get_vocab()
        encode = partial(_encode_apart, self.tokenizer)
        vocab_size = max(vocabulary.values(), default=0) + 1
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if (
            suffix
            and self._respects_cuts
            and _preserves_letter_runs(json.loads(self.tokenizer.to_str()))
        ):
            ends_word = np.zeros(vocab_size, bool)
            ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            encode = partial(_encode_words, self.tokenizer, ends_word)
        return WordCache(
            encode,
            slot_bits=22,
            id_type=np.uint16 if vocab_size <= 1 << 16 else np.int32,
        )

    @cached_property
    def _respects_cuts(self) -> bool:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or len(_parts(token.content)) > 1 for token in added_tokens
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        return pre_tokenize(_PROBE_TEXT) == [
            part for word in _parts(_PROBE_TEXT) for part in pre_tokenize(word)
        ]


def _split_words(texts: Ragged) -> WordSpans:
    """Split texts at the start of each whitespace run, and between a letter and a following period or comma."""
    data = texts.values
    split_mask = isin_bytes(data, WHITESPACE)
    split_mask[1:] &= data[:-1] > 0x20
    split_mask[2:] &= ~(isin_bytes(data[:-2], _WIDE_SPACE_BYTES) & (data[1:-1] >= 0x80))
    split_mask[1:] |= isin_bytes(data[1:], b".,") & isin_bytes(
        data[:-1], string.ascii_letters.encode()
    )
    return split_before(texts, split_mask)


def _preserves_letter_runs(config: dict[str, Any]) -> bool:
    """Return whether every run of letters is guaranteed an end-of-word token, so words can be counted from tokens."""

    def is_safe_step(step: dict[str, Any] | None) -> bool:
        match step:
            case {"normalizers": steps} | {"pretokenizers": steps}:
                return all(map(is_safe_step, steps))
            case {"type": "Replace", "pattern": pattern, "content": " "}:
                return pattern == {"Regex": r"\s+"}
            case {"type": "Split", "pattern": {"Regex": token_regex}, "invert": True}:
                return r"[\p{L}]+" in token_regex.split("|")
        return step is None or step["type"] in ("NFC", "Lowercase", "ByteLevel")

    model = config["model"]
    return (
        all(is_safe_step(config.get(name)) for name in ("normalizer", "pre_tokenizer"))
        and not model.get("continuing_subword_prefix")
        and all(
            byte + model["end_of_word_suffix"] in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            set(token["content"]) & set(string.punctuation)
            for token in config["added_tokens"]
        )
    )


def _parts(text: str) -> list[str]:
    words = _split_words(Ragged.of_bytes(pa.array([text])))
    return [
        text.encode()[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ]


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: list[bytes]
) -> Ragged:
    """Return each word's token IDs, given ``ends_word``, a mask of the vocabulary's end-of-word tokens."""
    is_joinable = np.array(
        [word[0] in WHITESPACE and word[1:].decode().isalpha() for word in words]
    )
    joinable_words = list(compress(words, is_joinable))
    other_words = list(compress(words, ~is_joinable))
    parts = [
        _encode_joined(
            tokenizer, ends_word, joinable_words[start : start + _WORDS_PER_CALL]
        )
        for start in range(0, len(joinable_words), _WORDS_PER_CALL)
    ]
    if other_words:
        parts.append(_encode_apart(tokenizer, other_words))
    ids = np.concatenate([part.values for part in parts])
    lengths = np.concatenate([part.lengths for part in parts])
    order = (
        np.where(
            is_joinable,
            np.cumsum(is_joinable),
            len(joinable_words) + np.cumsum(~is_joinable),
        )
        - 1
    )
    return Ragged(
        ids[concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])],
        lengths_to_offsets(lengths[order]),
    )


def _encode_joined(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: list[bytes]
) -> Ragged:
    """Encode alphabetic words as one concatenated string, since per-input overhead exceeds the cost of the merges."""
    ids = np.array(
        tokenizer.encode_batch_fast(
            [b"".join(words).decode()], add_special_tokens=False
        )[0].ids,
        np.int32,
    )
    offsets = np.append(0, np.flatnonzero(ends_word[ids]) + 1)
    if len(offsets) == len(words) + 1 and offsets[-1] == len(ids):
        return Ragged(ids, offsets)
    return _encode_apart(tokenizer, words)


def _encode_apart(tokenizer: Tokenizer, words: list[bytes]) -> Ragged:
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return Ragged(np.array(ids, np.int32), lengths_to_offsets(np.concatenate(lengths)))
