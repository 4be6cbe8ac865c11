"""A fixed-size cache of token ids for recently seen words, with vectorised batch lookups."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A key is a zero-padded word with its length in the last byte.
_KEY_BYTES, _MAX_IDS = 24, 11
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
# Odd hash multipliers with well-mixed bits, one per eight bytes of a key.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def compute_word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a cache key for each word between consecutive ``offsets``. Words too long to cache get an all-zero key."""
    lengths = np.diff(offsets)
    lengths[lengths >= _KEY_BYTES] = 0
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys.view(np.uint64)[...] &= _KEY_MASKS[lengths]
    keys[:, -1] = lengths
    return keys.view(np.uint64)


class WordCache:
    """A direct-mapped cache from words to token ids.

    Each word hashes to one slot and evicts the previous entry. Keys are compared in full, so there are no false hits.
    A slot takes 47 bytes for a vocabulary of up to 65,536 ids, and 69 for a larger one.
    """

    def __init__(self, max_token_id: int, slot_bits: int) -> None:
        self.shift = np.uint64(64 - slot_bits)
        self.keys = np.zeros((1 << slot_bits, _KEY_BYTES // 8), np.uint64)
        self.ids = np.zeros(
            (1 << slot_bits, _MAX_IDS), np.min_scalar_type(max_token_id)
        )
        self.counts = np.zeros(1 << slot_bits, np.uint8)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all cache hits and each word's token count (zero on a miss)."""
        slots = self._slots(keys)
        counts = np.where(
            (self.keys.take(slots, axis=0) == keys).all(axis=1), self.counts[slots], 0
        )
        return self.ids.take(slots, axis=0)[
            np.arange(_MAX_IDS) < counts[:, None]
        ], counts.astype(np.int64)

    def remember(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Cache the words that fit in a slot, given their concatenated token ``ids`` and per-word token ``counts``."""
        cacheable_idx = np.flatnonzero(keys.any(axis=1) & (counts <= _MAX_IDS))
        slots, first_idx = np.unique(
            self._slots(keys[cacheable_idx]), return_index=True
        )
        word_idx = cacheable_idx[first_idx]
        token_idx = (counts.cumsum() - counts)[word_idx, None] + np.arange(_MAX_IDS)
        self.keys[slots], self.counts[slots] = keys[word_idx], counts[word_idx]
        self.ids[slots] = ids.take(token_idx, mode="clip")

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) @ _MULTIPLIERS >> self.shift).astype(
            np.int64
        )
