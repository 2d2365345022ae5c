"""Batched shingling and SuperMinHash signatures (Ertl, arXiv:1706.05698)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from staffgauge.llm.batches import (
    WHITE_SPACE_CLASSES,
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    split_words,
)

_FRACTION_BITS = 32
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets.

    A shingle is ``shingle_size`` consecutive words. A shorter text produces a single shingle of
    all its words, and a text with no words produces none.
    """
    words = split_words(texts, WHITE_SPACE_CLASSES, lower=True)
    hashes, codes = words.hashed()
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(texts))
    num_positions = len(codes) + (shingle_size - 1) * len(texts)
    padded = np.zeros(num_positions + shingle_size, np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes[codes]
    window_hashes = np.zeros(num_positions, np.uint64)
    for shift in range(shingle_size):
        window_hashes = mix64(window_hashes + padded[shift : shift + num_positions])

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = window_hashes[concat_ranges(starts, counts)]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit hash of each shingle set."""
    sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def signatures(elements: np.ndarray, offsets: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature for each set, as a row of ``num_slots`` minima.

    The probability that two signatures match in a slot equals the sets' Jaccard similarity.

    Each element permutes the slots and gives the j-th one a candidate value of j plus a random
    fraction. No element produces two small values, so the slots are negatively correlated and the
    estimate has lower variance than with independent hashes. Step j is vectorized across all
    elements. A set stops early once all its slots are filled, since later values are all larger.
    """
    sentinel = np.iinfo(np.uint64).max
    minima = np.full((len(offsets) - 1, num_slots), sentinel, np.uint64)
    has_empty_slots, set_ids = np.diff(offsets) > 0, segment_ids(offsets)

    def sample_step(step: int) -> tuple[np.ndarray, np.ndarray]:
        bits = mix64(elements + np.uint64((step + 1) * _GOLDEN_RATIO % 2**64))
        swaps = step + ((bits >> _FRACTION_BITS) * (num_slots - step) >> _FRACTION_BITS)
        return swaps.astype(np.int64), (step << _FRACTION_BITS) | (
            bits & 2**_FRACTION_BITS - 1
        )

    def update_minima(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(minima.ravel(), set_ids * num_slots + slots, values)
        has_empty_slots[has_empty_slots] = (minima[has_empty_slots] == sentinel).any(
            axis=1
        )
        return np.flatnonzero(has_empty_slots[set_ids])

    # Large sets fill every slot in the first step, so only small sets need stored permutations.
    swaps, values = sample_step(0)
    active = update_minima(swaps, values)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(active)
    )
    elements, set_ids, row_starts = (
        elements[active],
        set_ids[active],
        np.arange(len(active)) * num_slots,
    )
    permutations[row_starts + swaps[active]] = 0
    for step in range(1, num_slots):
        if not len(elements):
            break
        swaps, values = sample_step(step)
        slots = permutations[row_starts + swaps]
        permutations[row_starts + swaps] = permutations[row_starts + step]
        active = update_minima(slots, values)
        elements, set_ids, row_starts = (
            elements[active],
            set_ids[active],
            row_starts[active],
        )
    return minima


def band_width(similarity: float, num_slots: int, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``max_miss_rate`` at the given similarity."""
    for width in range(num_slots, 0, -1):
        if (1 - similarity**width) ** (num_slots // width) <= max_miss_rate:
            return width
    raise ValueError(
        f"A signature of {num_slots} slots is too short for a similarity of {similarity}"
    )


def band_buckets(minima: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH bucket per signature and band, hashed from the band index and slot values."""
    num_bands = minima.shape[1] // width
    buckets = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for slot in range(width):
        buckets = mix64(buckets + minima[:, slot : num_bands * width : width])
    return buckets.view(np.int64)
