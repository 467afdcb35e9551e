"""A log-frequency Bloom filter (Talbot and Osborne, "Randomised Language Modelling", 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss. Keys are not stored,
the many rare keys use few bits, and false positives can only overestimate a count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tagtide.llm.batches import ranges, splitmix64

_MAX_COUNT = 2**60
_PROBES_PER_STEP = 2048


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Builds and queries filters whose level thresholds grow by a factor of about `base`."""

    base: float = 1.25
    bits_per_entry: int = 10
    hashes: int = 5

    @cached_property
    def floors(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        exponents = np.arange(math.log(_MAX_COUNT, self.base))
        return np.unique(np.ceil(self.base**exponents).astype(np.int64))

    @cached_property
    def values(self) -> np.ndarray:
        """The estimated count for each level (the midpoint of its range), starting at level 0."""
        return np.concatenate([[0], (self.floors[:-1] + self.floors[1:] - 1) / 2])

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantisation level of each count."""
        return self.floors.searchsorted(counts, "right")

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a serialised filter sized for the given distinct 64-bit keys and their counts."""
        levels = self.quantise(counts)
        bits = np.zeros((int(levels.sum()) * self.bits_per_entry // 64 + 16) * 64, bool)
        for positions in self._places(
            keys.repeat(levels), ranges(1, levels), len(bits)
        ):
            bits[positions] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def levels(self, data: bytes, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level, probing more levels per step as fewer keys remain active."""
        bitmap = np.frombuffer(data, np.uint8)
        levels = np.zeros(len(keys), np.int64)
        active, last_level = np.arange(len(keys)), 0
        while len(active) and last_level < len(self.values):
            next_levels = (
                last_level + 1 + np.arange(min(_PROBES_PER_STEP // len(active) + 1, 32))
            )
            present = np.ones((len(next_levels), len(active)), np.uint8)
            for positions in self._places(
                keys[active], next_levels[:, None], 8 * len(bitmap)
            ):
                present &= bitmap.take(positions >> 3) >> (
                    positions.astype(np.uint8) & 7
                )
            for previous, current in pairwise(present):
                current &= previous
            levels[active] += present.sum(axis=0, dtype=np.int64)
            active = active[present[-1].view(bool)]
            last_level = next_levels[-1]
        return levels.clip(max=len(self.values) - 1)

    def _places(
        self, keys: np.ndarray, levels: np.ndarray, num_bits: int
    ) -> Iterator[np.ndarray]:
        mixed = splitmix64(keys + (levels.astype(np.uint64) << 32))
        probe_hash = mixed.astype(np.uint32)
        stride = (mixed >> 32).astype(np.uint32)
        for _ in range(self.hashes):
            yield probe_hash * np.int64(num_bits) >> 32
            probe_hash += stride
