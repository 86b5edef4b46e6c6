"""A minimal perfect hash function (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit, and colliding keys move on
to the next, smaller level. A key's index is the number of set bits before its own. This takes about 3.3 bits per key,
and a lookup probes 1.65 levels on average.
"""

from __future__ import annotations

import numpy as np

from skyledger.llm.arrays import mix64, lengths_to_offsets


class PerfectHash:
    """Maps ``n`` distinct unsigned 64-bit keys to indices 0 to ``n - 1``, without storing the keys.

    Attributes:
        level_sizes: The number of 64-bit words in each level.
        words: The concatenated bit arrays of all levels.
    """

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self.level_sizes, self.words = level_sizes, words
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for the given keys, which must be distinct."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels = []
        while len(keys) or not levels:
            n_words = len(keys) // 32 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return PerfectHash(
            np.array([len(level) for level in levels], "<u8"), np.concatenate(levels)
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_sizes.tolist()):
            positions = _bit_positions(keys[pending], level, n_words)
            word_indices = level_offset + (positions >> 6)
            bit_masks = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = self.words[word_indices] & bit_masks > 0
            ranks = self._bits_before[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_masks - 1)
            )
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
            if not len(pending):
                break
        return indices


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(64 * n_words)).view(
        np.int64
    )
