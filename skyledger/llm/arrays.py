"""NumPy utilities for vectorized processing of row batches within a Spark task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def bit_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7, and so on."""
    return np.frexp(counts)[1]


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_sizes(
        cls, values: np.ndarray, sizes: np.ndarray | Sequence[int]
    ) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> Ragged:
        return cls.from_sizes(
            np.concatenate([np.empty(0, dtype), *rows]), [len(row) for row in rows]
        )

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> Ragged:
        list_array = to_contiguous_array(column)
        return cls.from_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row_index: int) -> np.ndarray:
        return self.values[self.bounds[row_index] : self.bounds[row_index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged.from_sizes(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray) -> Ragged:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return Ragged.from_sizes(self.values[ranges(self.bounds[rows], sizes)], sizes)

    def row_starts(self) -> np.ndarray:
        """Return the start offset of each non-empty row."""
        return self.bounds[:-1][self.sizes > 0]

    def distinct(self) -> Ragged:
        """Return a copy with the values in each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row_index in range(len(self)):
            sorted_rows[row_index].sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.row_starts()] = True
        return sorted_rows.keep(is_first)


class HashIndex:
    """A lookup index over sorted, distinct 64-bit hashes. A prefix bitmap rejects most misses before binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 6, 25)
        self._shift = 64 - prefix_bits
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in ``query_hashes`` and in the index."""
        query_positions = np.flatnonzero(
            self._present[(query_hashes >> self._shift).view(np.int64)]
        )
        index_positions = np.minimum(
            np.searchsorted(self.hashes, query_hashes[query_positions]),
            len(self.hashes) - 1,
        )
        is_match = self.hashes[index_positions] == query_hashes[query_positions]
        return query_positions[is_match], index_positions[is_match]
