"""Ragged arrays backed by a flat buffer, and hash functions shared by the text operators."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + HASH_BASE
    hashes = (hashes ^ (hashes >> 30)) * HASH_MIX_CONSTANTS[0]
    hashes = (hashes ^ (hashes >> 27)) * HASH_MIX_CONSTANTS[1]
    return hashes ^ (hashes >> 31)


def cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the bucket index of each hash in a table of `2 ** bits` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent polynomial hash of each `values[start:end]`."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, HASH_BASE))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * powers[:size], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(int(HASH_BASE), -size, 1 << 64))
    return mix(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * inverse_power
    )


@dataclass(frozen=True)
class Ragged:
    """Array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def gather(
        cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> "Ragged":
        """Copy the given ranges of `values` into a new ragged array, one row per range."""
        bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        indices = np.repeat(starts - bounds[:-1], sizes)
        indices += np.arange(len(indices))
        return cls(values.take(indices), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row bounds and the given values."""
        return Ragged(values, self.bounds)

    def signed(self) -> "Ragged":
        """Reinterpret the hashes as signed 64-bit integers, which Spark can store."""
        return self.holding(self.values.view(np.int64))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(self))
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def ngrams(self, length: int) -> "Ragged":
        """Hash every n-gram of `length` values, without crossing row boundaries."""
        num_windows = max(len(self.values) - length + 1, 0)
        hashes = np.full(num_windows, mix(np.array([length]))[0])
        within_row = np.ones(len(self.values), bool)
        for offset in range(length):
            hashes ^= self.values[offset : offset + num_windows]
            hashes *= HASH_MIX_CONSTANTS[0]
            if offset:
                within_row[self.bounds[self.bounds >= offset] - offset] = False
        return Ragged.of_sizes(
            hashes[within_row[:num_windows]], np.maximum(self.sizes - length + 1, 0)
        )

    def occurrences(self) -> np.ndarray:
        """Return the zero-based occurrence index of each hash within its row."""
        keys = self.values + mix(self.owners)
        order = np.argsort(keys, kind="stable")
        positions = np.arange(len(keys))
        is_first = np.ones(len(keys), bool)
        is_first[1:] = np.diff(keys[order]) != 0
        counts = np.empty_like(positions)
        counts[order] = positions - np.maximum.accumulate(positions * is_first)
        return counts

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
