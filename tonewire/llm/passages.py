"""Document passages that a task scans for duplicate windows."""

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewire.llm.buffers import (
    Spans,
    Texts,
    to_list_array,
    to_struct_array,
    changes,
    ngram_hashes,
    concat_ranges,
    run_offsets,
    window_starts,
)
from tonewire.llm.documents import KEY_TYPE
from tonewire.operators.shipping import register_pickle_by_value

# Passages are shuffled in per-shard lists. Shard SETTLED holds spans to remove, without their text.
SCHEMA = f"shard int, passages array<struct<document {KEY_TYPE}, start int, end int, text binary>>"
SETTLED = -1


class WindowMatcher(Protocol):
    """Strategy for matching identical windows of ``width`` consecutive text units."""

    width: int

    def units(self, texts: Texts) -> Spans:
        """Return the span of each unit."""

    def symbols(self, texts: Texts, units: Spans) -> np.ndarray:
        """Encode each unit as an integer that is the same for equal units across all tasks."""

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select an anchor within each window, based only on that window's content.

        Returns the windows where the anchor position changes, and the hash of each such anchor.
        """

    def classes(self, texts: Texts, units: Spans, windows: np.ndarray) -> np.ndarray:
        """Assign compact class ids, which two windows share if and only if they are equal."""

    def rejoin(self, texts: Texts, units: Spans, keep_mask: np.ndarray) -> Texts:
        """Rebuild the texts from the units selected by ``keep_mask``."""


class Passages:
    """Text segments that start at the given unit ``offsets`` within their ``documents``.

    A window is identified by the index of its first unit in the flattened units of all segments.
    """

    def __init__(
        self,
        matcher: WindowMatcher,
        documents: pa.Array,
        offsets: np.ndarray,
        texts: Texts,
    ):
        self.method = matcher
        self.documents = documents
        self.offsets = offsets
        self.texts = texts
        self.units = matcher.units(texts)

    @classmethod
    def of(cls, matcher: WindowMatcher, batches: list[pa.RecordBatch]) -> "Passages":
        """Load passages from record batches that follow ``SCHEMA``."""
        flattened = pa.concat_arrays([batch["passages"].flatten() for batch in batches])
        offsets = flattened.field("start").to_numpy()
        texts = Texts.of(flattened.field("text"))
        return cls(matcher, flattened.field("document"), offsets, texts)

    def split_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Split windows into (duplicates, first occurrences) by their position in the corpus."""
        width = self.method.width
        windows = window_starts(self.units.bounds, width)
        class_ids = self.method.classes(self.texts, self.units, windows)
        doc_ranks = (
            pc.rank(self.documents, tiebreaker="dense").to_numpy().astype(np.int64)
        )
        positions = concat_ranges(
            doc_ranks << 32 | self.offsets, np.diff(self.units.bounds) - width + 1
        )
        first_positions = np.full(class_ids.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first_positions, class_ids, positions)
        is_duplicate = positions > first_positions[class_ids]
        return windows[is_duplicate], windows[~is_duplicate]

    def window_hashes(self, windows: np.ndarray) -> np.ndarray:
        """Hash the units of each window."""
        symbols = self.method.symbols(self.texts, self.units)
        return ngram_hashes(symbols.astype(np.uint64), self.method.width)[windows]

    def settle(self, windows: np.ndarray) -> pa.RecordBatch:
        """Build ``SCHEMA`` rows that mark windows for removal. ``windows`` must be sorted."""
        return self._rows(windows, np.full(len(windows), SETTLED), with_text=False)

    def send(self, windows: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
        """Build ``SCHEMA`` rows that route each window to its shard."""
        sorted_keys = np.sort(shards.astype(np.int64) << 32 | windows)
        return self._rows(sorted_keys & 0xFFFFFFFF, sorted_keys >> 32, with_text=True)

    def _rows(
        self, windows: np.ndarray, shards: np.ndarray, with_text: bool
    ) -> pa.RecordBatch:
        """Build ``SCHEMA`` rows, merging overlapping windows for the same shard into one passage."""
        units, width = self.units, self.method.width
        bounds = run_offsets(changes(shards) | (np.diff(windows, prepend=0) >= width))
        start = windows[bounds[:-1]]
        end = windows[bounds[1:] - 1] + width
        row_indices = np.searchsorted(units.bounds, start, "right") - 1
        shift = self.offsets[row_indices] - units.bounds[row_indices]
        texts = pa.nulls(len(row_indices), pa.binary())
        if with_text:
            texts = self.texts.cut(units.starts[start], units.ends[end - 1]).to_arrow()
        passages = to_struct_array(
            document=self.documents.take(row_indices),
            start=(start + shift).astype(np.int32),
            end=(end + shift).astype(np.int32),
            text=texts,
        )
        passage_shards = shards[bounds[:-1]].astype(np.int32)
        list_offsets = run_offsets(changes(passage_shards))
        return pa.record_batch(
            {
                "shard": passage_shards[list_offsets[:-1]],
                "passages": to_list_array(passages, list_offsets),
            }
        )


register_pickle_by_value(__name__)
