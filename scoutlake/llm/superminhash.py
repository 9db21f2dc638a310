"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoutlake.llm.ragged import (
    GOLDEN_GAMMA,
    WHITESPACE,
    Ragged,
    isin_bytes,
    find_runs,
    fingerprints,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def shingle_sets(column: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_size`` words as 64-bit hashes in ascending order.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words yields one shingle of all of them.
    """
    texts = Ragged.of_bytes(pc.ascii_lower(column))
    words = find_runs(texts, ~isin_bytes(texts.values, WHITESPACE))
    word_counts = np.diff(words.offsets)

    # Zero-pad each text to complete a short text's only shingle and stop shingles from crossing text boundaries.
    padded_offsets = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = fingerprints(
        texts.values, words.starts, words.ends
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        hashes = mix64(hashes) + padded[i : i + padded_offsets[-1]]

    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = Ragged(
        hashes[concat_ranges(padded_offsets[:-1], counts)], lengths_to_offsets(counts)
    )
    for row in shingles.rows():
        row.sort()
    distinct_mask = np.ones(len(shingles.values), bool)
    distinct_mask[1:] = shingles.values[1:] != shingles.values[:-1]
    distinct_mask[shingles.offsets[:-1][counts > 0]] = True
    return Ragged(
        shingles.values[distinct_mask],
        lengths_to_offsets(distinct_mask)[shingles.offsets],
    )


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Return a signature of ``size`` slots per set. The per-slot collision probability equals the Jaccard index.

    Each element generates a random permutation of the slots. Its candidate value for the slot at rank ``j`` is ``j``
    plus a random fraction, and each slot keeps the minimum. Because an element uses each rank once, the minima are
    spread evenly across elements, giving lower variance than independent MinHash (half for small sets). All
    permutations advance one rank at a time, and a set stops early once its slots are filled, since later ranks
    cannot lower a minimum. Large sets stop after the first rank, and any set after about ``n + size * log(size)`` steps.
    """
    signatures = np.full((len(sets.offsets) - 1, size), _EMPTY_SLOT)
    elements, set_indices = sets.values, sets.owners
    permutations = perm_offsets = None
    for rank in range(size):
        random_bits = mix64(
            elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % 2**64)
        )
        swap_indices = rank + (
            ((random_bits & 0xFFFFFF) * np.uint64(size - rank)) >> 24
        ).view(np.int64)
        slot_indices = (
            permutations[perm_offsets + swap_indices] if rank else swap_indices
        )
        candidates = np.uint64(rank << _FRACTION_BITS) | random_bits >> (
            64 - _FRACTION_BITS
        )
        np.minimum.at(
            signatures.reshape(-1), set_indices * size + slot_indices, candidates
        )

        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        swap_indices = swap_indices[is_active]
        if not len(elements):
            break
        if rank:
            perm_offsets = perm_offsets[is_active]
        else:
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * size
        permutations[perm_offsets + swap_indices] = permutations[perm_offsets + rank]
    return signatures


def choose_rows_per_band(size: int, similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
    candidates = [
        rows
        for rows in range(1, size + 1)
        if (1 - similarity**rows) ** (size // rows) <= max_miss_rate
    ]
    if not candidates:
        raise ValueError(
            f"A signature of {size} slots is too short to find pairs of similarity {similarity}."
        )
    return max(candidates)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` slots to a 64-bit key, salted by position so bands do not share keys."""
    num_sets = len(signatures)
    num_bands = signatures.shape[1] // band_size
    hashes = mix64(
        signatures[:, : num_bands * band_size]
        + np.arange(num_bands * band_size, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return hashes.reshape(num_sets, num_bands, band_size).sum(axis=2).view(np.int64)
