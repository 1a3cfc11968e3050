"""A minimal perfect hash of 64-bit keys, with NumPy.

Keys are dealt to the bits of a level twice as large as their number. A key
that has a bit to itself stays there, the others go on to the next level. A
key's number is the rank of its bit, so n keys get the numbers 0 to n - 1 at
about five bits a key.
"""

from __future__ import annotations

import numpy as np


class PerfectHash:
    """Numbers distinct keys without gaps. Other keys get any number, or -1; compare the key stored under it."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, left = 0, keys.astype(np.uint64)
        while len(left):
            slots = _slots(left, len(self.levels), words := max(1, -(-len(left) // 32)))
            alone = np.bincount(slots.astype(np.int64), minlength=words * 64) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, self.size + np.cumsum(ones) - ones))
            self.size += int(ones.sum())
            left = left[~alone[slots]]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found, open_, left = np.full(len(keys), -1, np.int64), np.arange(len(keys)), keys.astype(np.uint64)
        for level, (bits, ranks) in enumerate(self.levels):
            slots = _slots(left, level, len(bits))
            word, bit = slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63))
            held = bits[word]
            here = held & bit != 0
            found[open_[here]] = ranks[word[here]] + np.bitwise_count(held[here] & (bit[here] - np.uint64(1)))
            open_, left = open_[~here], left[~here]
        return found


def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    """A bit for each key, by a mixing function of the level."""
    mixed = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(31)) % np.uint64(words * 64)
