"""Exact substring deduplication using blockwise suffix array construction.

Follows Kärkkäinen ("Fast BWT in Small Space by Blockwise Suffix Sorting", 2007).
Only a sample of the suffixes is fully ranked: those whose position modulo a period lies in a
difference cover. For any two suffixes there is then a shift, shorter than the period, that moves
both into the sample. Two suffixes that match on their first period can therefore be ordered by two
stored ranks, regardless of common prefix length, and each bucket can be sorted independently.

Spark partitions the suffixes so that those with a long common prefix are in the same array; see
:mod:`tonewire.llm.repeats`.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tonewire.llm.buffers import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Spans,
    Texts,
    sizes_to_offsets,
    changes,
    byte_strided_view,
    mix64,
    run_offsets,
    sum_by_row,
)
from tonewire.llm.repeats import HOT_ANCHOR_THRESHOLD, remove_repeats
from tonewire.operators.shipping import register_pickle_by_value

MIN_REPEAT_BYTES = 100
BUCKET_SUFFIXES = 1 << 16

# A difference cover: every remainder modulo the period is the difference of two of its members.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

_OVERSAMPLING = 32
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_SHIFTED_COVER_MASK = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_SHIFT_INTO_COVER = (
    _SHIFTED_COVER_MASK[:, None] & _SHIFTED_COVER_MASK[None, :]
).argmax(axis=2)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = False,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (remaining bytes).

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs earlier
    in the corpus, including overlapping occurrences in the same text. Matches never cross document
    boundaries and are evaluated on the original input. With ``whole_characters``, a character is
    removed if any of its bytes is, so ``kept`` is valid UTF-8. ``hot_anchor`` only affects how the
    work is distributed.

    Nothing is removed from null, empty or short texts. Null ids sort last, and id ties are broken
    by text hash. Rows with the same id and text count as one document and get the same result.
    Other columns pass through unless an output column has the same name. Empty input produces
    empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte.")
    return remove_repeats(
        docs, SuffixSorting(min_bytes), "n_bytes", whole_characters, hot_anchor
    )


class Suffixes:
    """The suffixes of a byte array, with precomputed ranks for the difference cover sample."""

    def __init__(self, data: np.ndarray):
        self._eights = byte_strided_view(data, beyond=PERIOD)
        sample = np.add.outer(np.arange(0, len(data), PERIOD), COVER).ravel()
        ties = self._sort_by_period(sample[sample < len(data)])

        # The sample is periodic, so prefix doubling only visits sampled positions.
        ties = ties._replace(order=_sample_index(ties.order))
        self._ranks, offset = np.zeros(len(ties.order), np.int32), len(COVER)
        while True:
            self._ranks[ties.order] = np.cumsum(ties.starts_group)
            if not ties.refine(lambda tied, _: self._rank(tied + offset)):
                break
            offset *= 2

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start positions, one bucket at a time."""
        num_buckets = -(-len(suffixes) // bucket_size)
        sample = np.random.default_rng(0).choice(
            suffixes, _OVERSAMPLING * num_buckets * (num_buckets > 1)
        )
        splitters = self._sort(np.unique(sample))[_OVERSAMPLING::_OVERSAMPLING]

        bucket_ids = np.zeros(len(suffixes), np.min_scalar_type(len(splitters)))
        for start in range(0, len(suffixes), bucket_size):
            batch = slice(start, start + bucket_size)
            bucket_ids[batch] = self._count_below(splitters, suffixes[batch])
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all ties at once by sample rank."""

        def compare_to_pivot(tied: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            pivots = tied[(bounds[:-1] + bounds[1:]) // 2]
            return self._compare_by_ranks(tied, np.repeat(pivots, np.diff(bounds)))

        ties = self._sort_by_period(suffixes)
        while ties.refine(compare_to_pivot):
            continue
        return ties.order

    def _sort_by_period(self, suffixes: np.ndarray) -> "_Ties":
        keys = self._eight_bytes(suffixes)
        order = np.argsort(keys)
        ties = _Ties(suffixes[order], changes(keys[order]))
        for depth in range(8, PERIOD, 8):
            ties.refine(lambda tied, _: self._eight_bytes(tied + depth))
        return ties

    def _count_below(self, splitters: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        count = np.zeros(len(suffixes), np.int64)
        for level in reversed(range(len(splitters).bit_length())):
            probe = np.minimum(count + (1 << level), len(splitters))
            count = np.where(
                self._precedes(splitters[probe - 1], suffixes), probe, count
            )
        return count

    def _precedes(
        self, first: np.ndarray, second: np.ndarray, depth: int = 0
    ) -> np.ndarray:
        if depth == PERIOD:
            return self._compare_by_ranks(first, second) < 0
        first_keys = self._eight_bytes(first + depth)
        second_keys = self._eight_bytes(second + depth)
        precedes = first_keys < second_keys
        tied = np.flatnonzero(first_keys == second_keys)
        precedes[tied] = self._precedes(first[tied], second[tied], depth + 8)
        return precedes

    def _compare_by_ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes, returning -1, 0 or 1."""
        shift = _SHIFT_INTO_COVER[first & PERIOD - 1, second & PERIOD - 1]
        ranks = [
            self._rank(_sample_index(suffixes + shift)) for suffixes in (first, second)
        ]
        return np.sign(ranks[0] - ranks[1])

    def _rank(self, index: np.ndarray) -> np.ndarray:
        """Return ranks, negative and decreasing past the end so shorter suffixes sort first."""
        last = len(self._ranks) - 1
        return np.where(
            index <= last, self._ranks[np.minimum(index, last)], last - index
        )

    def _eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        return self._eights[positions].byteswap()


class _Ties(NamedTuple):
    """Partially sorted items, with a mask marking the start of each group of ties."""

    order: np.ndarray
    starts_group: np.ndarray

    def refine(self, key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> bool:
        """Split groups in place by ``key_fn(items, bounds)``. Return False if nothing was tied."""
        tied = np.flatnonzero(
            ~(self.starts_group & np.append(self.starts_group[1:], True))
        )
        if not len(tied):
            return False
        is_start = self.starts_group[tied]
        keys = key_fn(self.order[tied], run_offsets(is_start))
        group_ids = np.cumsum(is_start)

        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[group_ids[changes(keys) & ~is_start]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        by_group_and_key = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        self.order[tied[to_sort]] = self.order[tied[by_group_and_key]]
        self.starts_group[tied[to_sort]] |= changes(keys[by_group_and_key])
        return True


class SuffixSorting(NamedTuple):
    """Finds duplicate byte windows as adjacent entries in a suffix array."""

    width: int

    def units(self, texts: Texts) -> Spans:
        """Return one span per byte."""
        offsets = np.arange(len(texts.data) + 1, dtype=np.int32)
        return Spans(offsets[:-1], offsets[1:], texts.bounds)

    def symbols(self, texts: Texts, units: Spans) -> np.ndarray:
        """Return the raw bytes as symbols."""
        return texts.data

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its minimizer: the half-width substring with the smallest hash."""
        length = max(self.width // 2, 1)
        packed_bytes = (
            byte_strided_view(symbols, beyond=0) & LOW_BYTE_MASKS[min(length, 8)]
        )
        hashes = _sliding_window_reduce(
            mix64(packed_bytes), min(length, 8), length, _combine_hashes
        )
        indexed_hashes = hashes & ~LOW_BYTE_MASKS[3] | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_window_reduce(
            indexed_hashes, 1, self.width - length + 1, np.minimum
        )
        run_starts = np.flatnonzero(
            changes(minimizers[: len(symbols) - self.width + 1])
        )
        return run_starts, mix64(
            hashes[(minimizers[run_starts] & LOW_BYTE_MASKS[3]).astype(np.int64)]
        )

    def classes(self, texts: Texts, units: Spans, windows: np.ndarray) -> np.ndarray:
        """Assign equivalence class ids to runs of sorted suffixes with a ``width``-byte match."""
        prefixes = byte_strided_view(texts.data, f"S{self.width}")
        class_ids = np.zeros(len(texts.data), np.int32)
        prev_suffix = windows[:0]
        for bucket in Suffixes(texts.data).sorted_buckets(windows):
            suffixes = np.concatenate([prev_suffix, bucket])
            class_ids[suffixes] = (
                class_ids[prev_suffix].sum()
                + np.cumsum(changes(prefixes[suffixes]))
                - 1
            )
            prev_suffix = suffixes[-1:]
        return class_ids[windows]

    def rejoin(self, texts: Texts, units: Spans, keep_mask: np.ndarray) -> Texts:
        """Concatenate the remaining bytes of each text without separators."""
        return Texts(
            texts.data[keep_mask], sizes_to_offsets(sum_by_row(keep_mask, texts.bounds))
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_INDEX[positions & PERIOD - 1]


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ first >> 29) * GOLDEN_RATIO_64 + second


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


register_pickle_by_value(__name__)
