"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built and stored in shards.

A key with count c is inserted as (key, 1), (key, 2), ... up to level 1 + floor(log2 c). Probing the
levels in order until the first miss recovers the count within a factor of two and never
underestimates the level. Most n-grams are rare, so each takes little more than one byte.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hearthstat.llm.batches import mix64

_MAX_LEVEL = 64
_KEY_BATCH_SIZE = 16_000


def quantize(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1]


def dequantize(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.append(0.0, (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2)[levels]


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit keys into shards. Sorted keys yield sorted shard IDs."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """A sharded Bloom filter, stored as concatenated bit arrays and each shard's bit offset."""

    bits: np.ndarray
    starts: np.ndarray
    n_hashes: int

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, n_hashes: int) -> BloomFilter:
        """Build a single-shard filter sized for a false positive rate of 1 in 2**n_hashes."""
        levels = quantize(counts)
        n_bits = 8 * math.ceil(levels.sum() * n_hashes / math.log(2) / 8 + 8)
        bits = np.zeros(n_bits, bool)
        for level in range(1, levels.max(initial=0) + 1):
            hashes = _hash_keys(keys[levels >= level], level)
            for hash_index in range(n_hashes):
                bits[_probe_position(hashes, hash_index, np.uint64(n_bits))] = True
        return cls.of([np.packbits(bits, bitorder="little").tobytes()], n_hashes)

    @classmethod
    def of(cls, shards: Sequence[bytes], n_hashes: int) -> BloomFilter:
        """Create a filter from serialized shards, each of which must be non-empty."""
        starts = 8 * np.cumsum([0, *map(len, shards)], dtype=np.uint64)
        return cls(np.frombuffer(b"".join(shards), np.uint8), starts, n_hashes)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels found in the filter for each key."""
        # A small batch of sorted keys touches only a few shards, which improves CPU cache locality.
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        batches = np.array_split(unique_keys, len(unique_keys) // _KEY_BATCH_SIZE + 1)
        return np.concatenate([self._probe(batch) for batch in batches])[inverse]

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.arange(len(keys))
        shard_ids = assign_shards(keys, len(self.starts) - 1)
        starts = self.starts[shard_ids]
        sizes = np.diff(self.starts)[shard_ids]
        for level in range(1, _MAX_LEVEL + 1):
            hashes = _hash_keys(keys[active_idx], level)
            is_present = np.ones(len(active_idx), np.uint8)
            start = starts[active_idx]
            n_bits = sizes[active_idx]
            for hash_index in range(self.n_hashes):
                bit_index = (start + _probe_position(hashes, hash_index, n_bits)).view(
                    np.int64
                )
                is_present &= self.bits[bit_index >> 3] >> (bit_index & 7).astype(
                    np.uint8
                )
            active_idx = active_idx[is_present.view(bool)]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels


def _hash_keys(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(keys + level)


def _probe_position(
    hashes: np.ndarray, hash_index: int, n_bits: np.ndarray
) -> np.ndarray:
    """Compute bit positions by double hashing: the low 32 bits plus a multiple of the high 32."""
    return (hashes + hash_index * (hashes >> 32) & 0xFFFFFFFF) * n_bits >> 32
