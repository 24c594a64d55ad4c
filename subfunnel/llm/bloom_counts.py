"""A Bloom filter that stores counts on a logarithmic scale (Talbot and Osborne, "Randomised Language Modelling")."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEVELS_PER_DOUBLING = 2
BITS_PER_ENTRY = 14
PROBES = 6


def mix(x: np.ndarray, salt: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit keys (the finaliser of splitmix64)."""
    x = x.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class BloomCounts:
    """A key with count c is entered once for each level up to ``1 + 2 log2 c``; a lookup climbs until a level misses.

    ``bits`` is packed, its bit count a power of two.
    """

    bits: np.ndarray

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray) -> BloomCounts:
        levels = 1 + np.round(LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(int)
        bits = np.zeros(1 << max(10, int(levels.sum() * BITS_PER_ENTRY).bit_length()), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            slot, step = _slots(keys[levels >= level], level)
            for _ in range(PROBES):
                bits[slot & np.uint64(len(bits) - 1)] = True
                slot = slot + step
        return BloomCounts(np.packbits(bits))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts; 0 for an absent key, unless all its probes happen to be taken."""
        reached, climbing, level, mask = np.zeros(len(keys)), np.arange(len(keys)), 0, np.uint64(len(self.bits) * 8 - 1)
        while len(climbing):
            level += 1
            slot, step = _slots(keys[climbing], level)
            for _ in range(PROBES):
                at = slot & mask
                hit = (self.bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
                climbing, slot, step = climbing[hit], (slot + step)[hit], step[hit]
            reached[climbing] = level
        return np.where(reached > 0, 2.0 ** ((reached - 1) / LEVELS_PER_DOUBLING), 0.0)


def _slots(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First slot of a key at a level and the odd step to its next slots."""
    return mix(keys, 2 * level), mix(keys, 2 * level + 1) | np.uint64(1)
