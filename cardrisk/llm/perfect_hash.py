"""A minimal perfect hash function over 128-bit keys."""

from typing import NamedTuple

import numpy as np

from cardrisk.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_WORD_BITS = 64


class PerfectHash(NamedTuple):
    """Maps n keys to unique slots 0 to n-1, using about five bits per key and storing no keys.

    Each level is a bit array with a bit set for every key that hashes without a collision;
    colliding keys fall through to the next level (BBHash; Limasset et al., SEA 2017). A key's slot
    is the rank of its bit: the number of set bits before it. ``levels`` holds the word offset of
    each level, and ``ranks`` holds the cumulative popcount before each word.
    """

    words: np.ndarray
    levels: np.ndarray
    ranks: np.ndarray

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys, given as an ``(n, 2)`` uint64 array."""
        levels = [np.zeros(0, np.uint64)]
        while len(keys):
            if len(levels) > _WORD_BITS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = -(-len(keys) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _bit_position(keys, len(levels), num_bits).astype(np.intp)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.concatenate(levels)
        ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
        return cls(words, np.cumsum([len(level) for level in levels]), ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level in range(1, len(self.levels)):
            start, end = self.levels[level - 1 : level + 1].tolist()
            positions = _bit_position(keys[pending], level, (end - start) * _WORD_BITS)
            word_index = start + positions // _WORD_BITS
            mask = np.uint64(1) << positions % _WORD_BITS
            found = self.words[word_index] & mask != 0
            rank = self.ranks[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - 1)
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
        return slots


def _bit_position(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return mix64(keys[:, 0] ^ mix64(keys[:, 1] + level)) % num_bits
