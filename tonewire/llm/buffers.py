"""Vectorised operations on a batch of texts within a task, working directly on Arrow buffers.

Ragged data is stored as flat values plus offsets (the ``bounds`` fields). There is one more offset
than there are rows, and row ``i`` holds the elements from ``offsets[i]`` up to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonewire.llm.memory import release_freed_memory
from tonewire.operators.shipping import register_pickle_by_value

# Texts are processed in slices of about this size, so temporary arrays fit in the CPU cache.
SLICE_BYTES = 512 << 10

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges in a batch of texts. ``bounds`` holds each text's offset into them."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """A batch of texts as one array of UTF-8 bytes."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        column = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return column.cast(pa.binary())

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - ord("A") < 26
        return Texts(self.data | is_upper.view(np.uint8) * 32, self.bounds)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        last_indices = np.flatnonzero(mask > continues_run[1:])
        return Spans(starts, last_indices + 1, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        u64_view = byte_strided_view(self.data)
        sizes = ends - starts
        hashes = mix64(u64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.astype(np.uint64) * GOLDEN_RATIO_64

        long_indices = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_indices] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_counts)
        n_bytes = np.minimum(np.repeat(sizes[long_indices], tail_counts) - offsets, 8)
        tail = (
            u64_view[np.repeat(starts[long_indices], tail_counts) + offsets]
            & LOW_BYTE_MASKS[n_bytes]
        )
        hashes[long_indices] += sum_by_row(
            mix64(tail + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(tail_counts),
        )
        return mix64(hashes)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def byte_strided_view(
    data: np.ndarray, dtype: str = "<u8", beyond: int = 1
) -> np.ndarray:
    """Return a view of the ``dtype`` value starting at each byte, followed by ``beyond`` zeros."""
    padded = np.concatenate(
        [data, np.zeros(beyond + np.dtype(dtype).itemsize, np.uint8)]
    )
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.zeros(count, np.uint64)
    for i in range(n):
        combined *= GOLDEN_RATIO_64
        combined += hashes[i : i + count]
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert row sizes to offsets: their prefix sums, starting at zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = np.cumsum(sizes)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each sliding window of ``width`` elements that fits in one row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def sum_by_row(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the elements of each row. Empty rows sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    totals = np.zeros((len(non_empty), *sums.shape[1:]), sums.dtype)
    totals[non_empty] = sums
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each one that differs from its predecessor in any column."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_row_slices(
    offsets: np.ndarray, slice_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` elements, or one empty slice if there are no rows."""
    boundaries = run_offsets(changes(offsets[:-1] // slice_size)).tolist()
    return (
        slice(*pair) for pair in pairwise(boundaries if len(boundaries) > 1 else [0, 0])
    )


def map_in_slices(
    func: Callable[[Texts], pa.Array], column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Compute a value per text, calling ``func`` on about ``slice_bytes`` of whole texts at a time."""
    slices = iter_row_slices(Texts.of(column).bounds, slice_bytes)
    results = [func(Texts.of(column[rows])) for rows in slices]
    release_freed_memory()
    return pa.concat_arrays(results)


register_pickle_by_value(__name__)
