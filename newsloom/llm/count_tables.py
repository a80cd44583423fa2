"""Compact lookup tables from unsigned 64-bit hashes to counts. A missing hash has a count of zero.

A table is range-partitioned by hash into *blocks*. Each block can serve lookups for its range
independently, and concatenating the 64-bit ``words`` of all blocks gives the full table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Approximate ratio between consecutive codebook values.
_QUANTIZATION_BASE = 1.4
_CODEBOOK = np.unique([0, *(round(_QUANTIZATION_BASE**power) for power in range(128))])
_BITS_PER_ENTRY = 20
_NUM_HASH_BITS = 7
# The 64-bit golden ratio constant, whose multiples are evenly distributed.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def hash_to_block(hashes: np.ndarray, n_blocks: int | np.ndarray) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(n_blocks)) >> 32).astype(np.int64)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts as a log-frequency filter does: exact up to 5, then within 25%."""
    return _CODEBOOK[_levels(counts)]


@dataclass(frozen=True)
class _CountTable:
    words: np.ndarray
    block_starts: np.ndarray

    @classmethod
    def unpack(cls, blocks: Sequence[bytes]) -> Self:
        offsets = np.cumsum([0, *map(len, blocks)]) // 8
        return cls(np.frombuffer(b"".join(blocks), np.uint64), offsets)


class LogFrequencyFilter(_CountTable):
    """A Bloom filter that stores a hash once per level, up to the level of its quantized count.

    A lookup probes successive levels until the first miss, so it never underestimates the quantized
    count. The false positive rate is about 1 in 500 probes (Talbot and Osborne, "Smoothed Bloom
    filter language models", EMNLP 2007). All bits of an entry lie in one machine word, so a probe
    takes a single memory access.
    """

    @staticmethod
    def pack(hashes: np.ndarray, counts: np.ndarray) -> bytes:
        """Serialize hashes and their counts into one block, sized for its number of entries."""
        levels = _levels(counts)
        words = np.zeros(math.ceil(levels.sum() * _BITS_PER_ENTRY / 64), np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            hashes = hashes[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(words, *_bloom_positions(hashes, level, len(words)))
        return words.tobytes()

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        block_idx = hash_to_block(hashes, len(self.block_starts) - 1)
        offsets = self.block_starts[block_idx]
        sizes = np.diff(self.block_starts)[block_idx]
        counts = np.zeros(len(hashes), np.int64)
        active = np.flatnonzero(sizes)
        for level in range(1, len(_CODEBOOK)):
            word_idx, masks = _bloom_positions(hashes[active], level, sizes[active])
            active = active[self.words[offsets[active] + word_idx] & masks == masks]
            if not len(active):
                break
            counts[active] = _CODEBOOK[level]
        return counts


class ExactCounts(_CountTable):
    """An exact count table, stored as ``(hash, count)`` pairs sorted by ascending hash."""

    @staticmethod
    def pack(hashes: np.ndarray, counts: np.ndarray) -> bytes:
        return np.column_stack([hashes, counts.astype(np.uint64)]).tobytes()

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words[::2], self.words[1::2]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        keys, counts = self.entries()
        if not len(keys):
            return np.zeros(len(hashes), np.int64)
        idx = np.minimum(keys.searchsorted(hashes), len(keys) - 1)
        return np.where(keys[idx] == hashes, counts[idx], 0).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codebook value for each count."""
    return (_CODEBOOK[:-1] / 2 + _CODEBOOK[1:] / 2).searchsorted(counts)


def _bloom_positions(
    hashes: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the block and the bit mask for each hash at the given level."""
    level_hashes = mix_hashes(hashes + level * _GOLDEN_GAMMA % 2**64)
    hash_bits = level_hashes * _GOLDEN_GAMMA
    masks = np.zeros_like(level_hashes)
    for _ in range(_NUM_HASH_BITS):
        masks |= np.uint64(1) << (hash_bits >> 58)
        hash_bits <<= 6
    return hash_to_block(level_hashes, n_words), masks
