"""Weighted MinHash: shingling, consistent weighted sampling and weighted Jaccard similarity."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tonewire.llm.buffers import (
    GOLDEN_RATIO_64,
    Texts,
    sizes_to_offsets,
    changes,
    mix64,
    ngram_hashes,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    sum_by_row,
)
from tonewire.operators.shipping import register_pickle_by_value

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
ROUNDING_TOLERANCE = 1e-9

_VARIATE_BITS = 12
_SHINGLE_BATCH_SIZE = 512


class Shingles(NamedTuple):
    """The hashes and occurrence counts of each text's distinct shingles."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, size: int) -> "Shingles":
        """Build ASCII-lowercased shingles of ``size`` words. A shorter text yields one shingle."""
        lowercased = texts.ascii_lower()
        words = texts.words()
        word_counts = np.diff(words.bounds)
        pad_offsets = (size - 1) * np.arange(len(words.bounds))
        # Zero-pad each text so that a short one still forms a full shingle.
        padded_starts = (words.bounds + pad_offsets)[:-1]
        padded = np.zeros(len(words.starts) + pad_offsets[-1], np.uint64)
        padded[concat_ranges(padded_starts, word_counts)] = lowercased.hashes(
            words.starts, words.ends
        )
        shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        hashes = ngram_hashes(padded, size)[
            concat_ranges(padded_starts, shingle_counts)
        ]
        bounds = sizes_to_offsets(shingle_counts)

        text_ids = offsets_to_row_indices(bounds).astype(np.uint64)
        id_bits = len(bounds).bit_length()
        hashes = hashes[np.argsort(text_ids << 64 - id_bits | hashes >> id_bits)]
        runs = run_offsets(changes(text_ids, hashes))
        return cls(hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, bounds))


class ConsistentSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two weighted sets draw the same sample with a probability equal to their weighted Jaccard
    similarity. A shingle's three random variates come from three lookup tables, indexed by
    different bits of its hash, which is several times faster than generating them.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (1 << _VARIATE_BITS, bands * rows)
        self._bands = bands
        self._steps = rng.gamma(2.0, size=shape).astype(np.float32)
        self._log_scales = np.log(rng.gamma(2.0, size=shape)).astype(np.float32)
        self._phases = rng.random(shape, np.float32)

    def sample(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a set's MinHash signature: one hash per (shingle, quantized weight) sample."""
        columns = np.arange(self._steps.shape[1])
        min_cost = np.full(len(columns), np.inf)
        samples = np.zeros(len(columns), np.uint64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = hashes[start : start + _SHINGLE_BATCH_SIZE]
            step, log_scale, phase = (
                table.take(
                    batch.view(np.int64) >> i * _VARIATE_BITS & len(table) - 1, axis=0
                )
                for i, table in enumerate((self._steps, self._log_scales, self._phases))
            )
            level = np.floor(
                np.log(weights[start : start + len(batch), None]) / step + phase
            )
            cost = log_scale - step * (level - phase + 1)
            min_indices = cost.argmin(axis=0)
            batch_samples = (
                batch[min_indices]
                + level[min_indices, columns].astype(np.int64).view(np.uint64)
                * GOLDEN_RATIO_64
            )
            samples = np.where(
                cost[min_indices, columns] < min_cost, batch_samples, samples
            )
            min_cost = np.minimum(min_cost, cost[min_indices, columns])
        return mix64(mix64(samples) + columns.astype(np.uint64))

    def band_keys(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in the band match."""
        return (
            self.sample(hashes, weights)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )


class WeightedSets:
    """Weighted sets for exact comparison. Unshared shingles need only be counted in ``totals``."""

    def __init__(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        totals: np.ndarray,
    ):
        unique_hashes, self._shingles = np.unique(hashes, return_inverse=True)
        self._size = len(unique_hashes)
        self._weights = weights
        self._bounds = bounds
        self._totals = totals

    def similarities(self, probe: int) -> np.ndarray:
        """Return the weighted Jaccard similarity of every set to the set at index ``probe``."""
        probe_slice = slice(self._bounds[probe], self._bounds[probe + 1])
        probe_weights = np.zeros(self._size, self._weights.dtype)
        probe_weights[self._shingles[probe_slice]] = self._weights[probe_slice]
        intersection = sum_by_row(
            np.minimum(probe_weights[self._shingles], self._weights),
            self._bounds,
            np.float64,
        )
        return intersection / (self._totals + self._totals[probe] - intersection)

    def link(self, probes: Iterable[int], threshold: float) -> np.ndarray:
        """Link each probe to all similar sets and return each set's component representative."""
        components = np.arange(len(self._totals))
        for probe in probes:
            merge_mask = np.zeros(len(components), bool)
            merge_mask[
                components[self.similarities(probe) >= threshold - ROUNDING_TOLERANCE]
            ] = True
            components[merge_mask[components]] = probe
        return components


register_pickle_by_value(__name__)
