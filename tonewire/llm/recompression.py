"""Deduplicate word sequences using recompression (Jeż, 2013).

Each round replaces every run of one symbol with a new symbol, then does the same for every pair of
a "left" and a "right" symbol. A symbol's side depends only on the step and the symbol itself.
Replacements depend only on adjacent symbols, so two occurrences of a sequence compress identically
except at their boundaries. Trimming a window's boundaries therefore leaves a *core* of a few
high-level symbols that is independent of the window's position.

A new symbol's id is a hash of what it replaces, which keeps ids consistent across the cluster
without shuffling a dictionary. Spark counts the high-level cores over the corpus and co-locates
windows that share one; see :mod:`tonewire.llm.repeats`. These candidates are then verified by
recompressing them with collision-free ids.
"""

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonewire.llm.buffers import (
    GOLDEN_RATIO_64,
    Spans,
    Texts,
    sizes_to_offsets,
    changes,
    mix64,
    concat_ranges,
    run_offsets,
)
from tonewire.llm.repeats import HOT_ANCHOR_THRESHOLD, remove_repeats
from tonewire.operators.shipping import register_pickle_by_value

MIN_REPEAT_WORDS = 20

# Run compression always trims both ends of a window, so each round compresses pairs several times.
PAIR_STEPS_PER_ROUND = 3


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``n_spans`` and the deduplicated text ``kept``.

    Words are delimited by ASCII whitespace. A word is removed if it is part of a sequence of
    ``min_words`` words that also starts earlier in the corpus, including overlapping occurrences
    in the same text. Matches are evaluated on the original input and never cross documents.
    ``n_spans`` counts the runs of removed words, and ``kept`` joins the remaining words with single
    spaces. ``hot_anchor`` affects only partitioning, not the result.

    No words are removed from null, empty or short texts. Null ids sort last, and ties on id are
    broken by text hash. Rows with the same id and text are treated as one document and get the same
    result. Other columns pass through unless an output column has the same name. Empty input
    returns no rows.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word.")
    deduplicated = remove_repeats(
        docs, Recompression(min_words), "n_words", False, hot_anchor
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


class RecompressionStep(NamedTuple):
    """One compression step. New symbol ``i`` replaces ``symbols[bounds[i]:bounds[i + 1]]``.

    A core that started at old symbol ``j`` now starts at new symbol ``first[j]``, and one that
    ended there now ends at ``last[j]``. Symbols that could merge across its boundary are excluded.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray


SymbolNamer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def recompress(
    symbols: np.ndarray, assign_ids: SymbolNamer
) -> Iterator[RecompressionStep]:
    """Yield successive steps. ``assign_ids`` takes each replacement's two parts and all symbols."""
    for step_index in count():
        is_run_step = step_index % (PAIR_STEPS_PER_ROUND + 1) == 0
        if is_run_step:
            is_group_start = changes(symbols)
            can_merge_left = True
            can_merge_right = True
        else:
            can_merge_right = (
                mix64(symbols + np.uint64(step_index << 48)).view(np.int64) < 0
            )
            can_merge_left = ~can_merge_right
            is_group_start = np.append(
                True, ~(can_merge_right[:-1] & can_merge_left[1:])
            )
        bounds = run_offsets(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        yield RecompressionStep(
            symbols, bounds, group_ids + can_merge_left, group_ids - can_merge_right
        )

        sizes = np.diff(bounds)
        merged_groups = np.flatnonzero(sizes > 1)
        starts = bounds[merged_groups]
        second = (
            sizes[merged_groups].astype(np.uint64)
            if is_run_step
            else symbols[starts + 1]
        )
        new_ids = assign_ids(symbols[starts], second, symbols)
        symbols = symbols[bounds[:-1]]
        symbols[merged_groups] = new_ids


def global_names(
    first: np.ndarray, second: np.ndarray, taken: np.ndarray
) -> np.ndarray:
    """Return hash-based symbol ids that are consistent across tasks."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def exact_names(first: np.ndarray, second: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Return collision-free symbol ids that are valid only within this task."""
    return taken.max() + 1 + _factorize_pairs(first, second).astype(np.uint64)


class Recompression(NamedTuple):
    """Window matcher that finds identical word windows by their recompressed symbols."""

    width: int

    def units(self, texts: Texts) -> Spans:
        """Return the word spans, which are the units of matching."""
        return texts.words()

    def symbols(self, texts: Texts, units: Spans) -> np.ndarray:
        """Return the hash of each word."""
        return texts.hashes(units.starts, units.ends)

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its highest-level core that covers at least 40% of it."""
        first = active = np.arange(len(symbols) - self.width + 1)
        last = first + self.width - 1
        word_offsets = np.arange(len(symbols) + 1)
        core_starts = np.zeros_like(active)
        core_hashes = np.zeros(len(active), np.uint64)
        steps = recompress(symbols, global_names)
        while len(active):
            step = next(steps)
            next_first = step.first[first]
            next_last = step.last[last]
            next_offsets = word_offsets[step.bounds]
            can_advance = (
                5 * (next_offsets[next_last + 1] - next_offsets[next_first])
                >= 2 * self.width
            )
            if not can_advance.all():
                done = np.flatnonzero(~can_advance)
                pending = np.flatnonzero(can_advance)
                prefix_sums = np.cumsum(step.symbols)
                starts = first[done]
                core_starts[active[done]] = word_offsets[starts]
                tail_sums = prefix_sums[last[done]] - prefix_sums[starts]
                core_hashes[active[done]] = (
                    step.symbols[starts] * GOLDEN_RATIO_64 + tail_sums
                )
                active = active[pending]
                next_first = next_first[pending]
                next_last = next_last[pending]
            first = next_first
            last = next_last
            word_offsets = next_offsets
        run_starts = np.flatnonzero(changes(core_starts, core_hashes))
        return run_starts, mix64(core_hashes[run_starts])

    def classes(self, texts: Texts, units: Spans, windows: np.ndarray) -> np.ndarray:
        """Return an equivalence class id for each window.

        Two windows are equal if every step trims the same boundary symbols until both are empty.
        """
        word_ids = (
            texts.cut(units.starts, units.ends).to_arrow().dictionary_encode().indices
        )
        steps = recompress(word_ids.to_numpy().astype(np.uint64), exact_names)
        first = windows
        last = windows + self.width - 1
        active = np.arange(len(windows))
        class_ids, depths = np.zeros((2, len(windows)), np.int64)
        while len(active):
            step = next(steps)
            next_first = step.first[first]
            next_last = step.last[last]
            trim_lengths = (
                step.bounds[next_first] - first,
                last + 1 - step.bounds[next_last + 1],
            )
            for boundary, length in zip((first, last), trim_lengths):
                symbol = step.symbols[boundary].astype(np.int64)
                boundary_key = symbol * (self.width + 1) + np.minimum(
                    length, last + 1 - first
                )
                class_ids[active] = _factorize_pairs(class_ids[active], boundary_key)
            depths[active] += 1
            pending = next_first <= next_last
            first = next_first[pending]
            last = next_last[pending]
            active = active[pending]
        return _factorize_pairs(depths, class_ids)

    def rejoin(self, texts: Texts, units: Spans, keep_mask: np.ndarray) -> Texts:
        """Join the words selected by ``keep_mask`` with single spaces."""
        starts = units.starts[keep_mask]
        ends = units.ends[keep_mask]
        bounds = sizes_to_offsets(keep_mask)[units.bounds]
        # Copy the whitespace byte after every word except a text's last, then set it to a space.
        has_separator = np.ones(len(starts), bool)
        has_separator[bounds[1:][np.diff(bounds) > 0] - 1] = False
        sizes = ends - starts + has_separator
        data = texts.data[concat_ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        data[offsets[1:][has_separator] - 1] = ord(" ")
        return Texts(data, offsets[bounds])


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based id to each distinct pair."""
    return pd.factorize(first * (second.max(initial=0) + 1) + second)[0]


register_pickle_by_value(__name__)
