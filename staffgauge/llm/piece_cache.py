"""A fixed-size, array-backed cache of token ids for short pieces of text."""

import numpy as np
import pyarrow as pa

from staffgauge.llm.batches import (
    sizes_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    mix64,
    concat_ranges,
)

# 24 MB in total with two-byte token ids.
SLOTS = 1 << 19

_KEY_BYTES = 24
_MAX_IDS = 10
_MAX_CREDIT = 15


class PieceCache:
    """A two-choice hash table mapping pieces to token ids. Pieces must not contain whitespace.

    An entry gains credit on each hit and loses credit when a new piece contends for its slot. It is
    evicted at zero credit, so frequently used pieces stay cached despite many rare ones.
    """

    def __init__(self, max_id: int):
        self._keys = np.zeros((SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((SLOTS, _MAX_IDS), np.min_scalar_type(max_id))
        self._counts, self._credit = np.zeros((2, SLOTS), np.int8)

    def recall(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up distinct ``pieces`` and return the positions and token ids of the cache hits."""
        positions, keys, candidate_slots = self._locate(pieces)
        is_hit = (self._keys[candidate_slots] == keys).all(axis=2) & (
            self._credit[candidate_slots] > 0
        )
        # Both hashes of a piece can map to the same slot, which must count as a single hit.
        is_hit[1] &= ~is_hit[0]
        slots = candidate_slots[is_hit]
        positions = positions[np.nonzero(is_hit)[1]]
        self._credit[slots] = np.minimum(self._credit[slots] + 1, _MAX_CREDIT)
        counts = self._counts[slots]
        ids = self._ids[slots][np.arange(_MAX_IDS) < counts[:, None]]
        return positions, to_list_array(ids.astype(np.int32), sizes_to_offsets(counts))

    def offer(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Try to insert distinct, uncached pieces, each into its slot with the lower credit."""
        (positions, keys, candidate_slots), (values, offsets) = self._locate(
            pieces
        ), flatten_list_array(ids)
        counts = np.diff(offsets)[positions]
        cacheable = np.flatnonzero(counts <= _MAX_IDS)
        victim_slots = np.choose(
            self._credit[candidate_slots].argmin(axis=0), candidate_slots
        )
        slots, first_idx = np.unique(victim_slots[cacheable], return_index=True)
        self._credit[slots] -= 1
        is_free = self._credit[slots] <= 0
        slots = slots[is_free]
        admitted = cacheable[first_idx[is_free]]
        self._keys[slots], self._counts[slots], self._credit[slots] = (
            keys[admitted],
            counts[admitted],
            1,
        )
        admitted_ids = values[
            concat_ranges(offsets[positions[admitted]], counts[admitted])
        ]
        self._ids.put(concat_ranges(slots * _MAX_IDS, counts[admitted]), admitted_ids)

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, space-padded keys and candidate slots of pieces that fit a key."""
        positions = np.flatnonzero(
            np.diff(flatten_binary_array(pieces)[1]) <= _KEY_BYTES
        )
        data, offsets = flatten_binary_array(pieces.take(positions))
        padded = np.full((len(positions), _KEY_BYTES), ord(" "), np.uint8)
        padded[np.arange(_KEY_BYTES) < np.diff(offsets)[:, None]] = np.frombuffer(
            data, np.uint8
        )
        keys = padded.view(np.uint64)
        hashes = np.zeros(len(positions), np.uint64)
        for part in keys.T:
            hashes = mix64(hashes + part)
        candidate_slots = np.stack([hashes, hashes >> 32]) % len(self._keys)
        return positions, keys, candidate_slots.astype(np.int64)
