"""NumPy and Arrow helpers for the work that happens inside one task."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitewarden.functions.hashing import GOLDEN_GAMMA

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> RaggedArray:
        """``values`` cut into consecutive rows of these sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, blobs: pa.Array, dtype: str) -> RaggedArray:
        """Byte strings, none of them null, read as rows of numbers."""
        blobs = blobs.cast(pa.large_binary())
        _, ends, data = blobs.buffers()
        ends = np.frombuffer(ends, np.int64, len(blobs) + 1, 8 * blobs.offset)
        values = np.frombuffer(data[ends[0] : ends[-1]], dtype)
        return cls(values, (ends - ends[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.sizes)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """These rows, in this order."""
        sizes = self.sizes[rows]
        return RaggedArray.of_sizes(
            self.values.take(concat_ranges(self.offsets[rows], sizes), axis=0), sizes
        )

    def extended(self, more: RaggedArray) -> RaggedArray:
        """These rows and then those of ``more``."""
        offsets = np.concatenate([self.offsets, more.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, more.values]), offsets)

    def to_binary(self, dtype: str) -> pa.Array:
        """Each row as the bytes of its numbers."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive numbers from ``starts[i]``, for each ``i`` in turn."""
    numbers = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    numbers += np.arange(len(numbers))
    return numbers


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive ``hashes``, which depends on their order."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + n_windows]
    return combined


def iter_bounded_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 0
) -> Iterator[slice]:
    """Cut strings into runs of about ``max_bytes``, where no row counts for less than ``row_bytes``."""
    sizes = np.maximum(pc.binary_length(values).fill_null(0).to_numpy(), row_bytes)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` is small enough to be expanded in memory.

    What a batch has freed goes back to the system, since a reused worker would otherwise keep every operator's peak.
    """
    gc.collect()
    for batch in batches:
        for rows in iter_bounded_slices(batch[column], max_bytes, row_bytes):
            yield batch[rows]
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
