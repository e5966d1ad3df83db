"""A minimal perfect hash over the keys of one shard."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys for each seed."""
    h = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class KeyIndex:
    """Maps n distinct integer keys to the numbers 0 to n - 1 in constant time.

    Keys are hashed into a bit array with room to spare; those that land alone own their bit, the
    others go on to the next, smaller array. A key's number is the count of set bits before its own.
    A key that is not in the index may land on a foreign bit; the stored fingerprints tell.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._ranks = [np.concatenate([[0], np.cumsum(bits, dtype=np.int64)]) for bits in levels]
        self._base = np.concatenate([[0], np.cumsum([r[-1] for r in self._ranks], dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """``keys``: distinct 64-bit integers."""
        levels, left = [], keys
        while len(left):
            size = 2 * len(left) + 1
            place = (_mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            bits = np.bincount(place, minlength=size) == 1
            levels.append(bits)
            left = left[~bits[place]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 where no level has it."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            place = (_mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[place]
            out[open_[hit]] = self._base[level] + self._ranks[level][place[hit]]
            open_ = open_[~hit]
        return out


def key_fingerprints(keys: np.ndarray) -> np.ndarray:
    """32-bit fingerprints that tell foreign keys from indexed ones."""
    return (_mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)
