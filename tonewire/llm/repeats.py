"""Spark stages that co-locate identical windows and remove all but the first occurrence.

Shuffling every window would move about 100 times the corpus size. Instead:

1. Each window gets a content-defined anchor, and anchors are counted across the corpus. A window
   with a unique anchor is itself unique and needs no further processing.
2. The remaining windows are partitioned by anchor, so identical windows land in the same shard.
   The shard is derived from a pseudorandomly sampled occurrence of the anchor. Adjacent anchors of
   a long repeat sample the same location, so it is shuffled as long passages, not single windows.
3. Each shard finds exact matches using a :class:`~tonewire.llm.passages.WindowMatcher`.
4. Hot anchors are salted across as many shards as needed. The first occurrences in those shards
   are compared in one more round, partitioned by a hash of the full window.

Hashes are used only for routing, never to decide that two windows are equal.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, inline, lit, struct

from tonewire.llm.blocks import (
    Block,
    Corpus,
    compute_partition_count,
    get_shuffle_partitions,
)
from tonewire.llm.buffers import (
    Spans,
    Texts,
    to_struct_array,
    changes,
    is_utf8_continuation,
    mix64,
    concat_ranges,
    iter_row_slices,
    sum_by_row,
)
from tonewire.llm.documents import join_results, temp_column_name, with_struct_fields
from tonewire.llm.memory import release_freed_memory
from tonewire.llm.parcels import DistributedHashCounter
from tonewire.llm.passages import SCHEMA, SETTLED, WindowMatcher, Passages
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.scratch import materialize

HOT_ANCHOR_THRESHOLD = 4096
SHARD_BYTES = 2 << 20

# Length, in window widths, of the text sections that are sampled to assign shards.
_SECTION_WIDTHS = 20
_STRIDE = 1 << 15
_MIN_FILL_RATIO = 1 / 16
_FULL_TEXT_SENTINEL = np.iinfo(np.int32).max


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share the same anchor occurrence."""

    firsts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def find_repeats(
    docs: DataFrame, matcher: WindowMatcher, hot_anchor: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return materialized (document, spans) rows covering the units of windows seen earlier.

    Spans may overlap. A duplicate of an entire earlier text gets one span extending past its end.
    """
    corpus = Corpus(docs)
    counter = DistributedHashCounter(corpus.blocks, marked=True)
    n_shards = compute_partition_count(docs.sparkSession, corpus.bytes, SHARD_BYTES)
    # Lower the per-anchor limit when shards are undersized for parallelism on a large cluster.
    max_per_shard = math.ceil(
        hot_anchor * max(corpus.bytes / (n_shards * SHARD_BYTES), _MIN_FILL_RATIO)
    )

    def count_anchors(block: Block) -> pa.Table:
        runs = _find_anchor_runs(_to_full_text_passages(block, matcher))
        section_ids = block.number << 32 | runs.firsts // (
            _SECTION_WIDTHS * matcher.width
        )
        section_hashes = mix64(section_ids.astype(np.uint64)).astype(np.uint32)
        return counter.send(block.number, runs.anchors, section_hashes)

    def route_windows(block: Block) -> pa.Table:
        passages = _to_full_text_passages(block, matcher)
        runs = _find_anchor_runs(passages)
        counts, section_hashes = counter.read(block.parcels, runs.anchors)
        n_salts = -(-counts // max_per_shard)
        base_shard_ids = mix64(
            (section_hashes << 24 ^ block.number % n_salts).astype(np.uint64)
        ) % np.uint64(n_shards)
        # Salted shards see only some of an anchor's windows, so they use a separate id range.
        shard_ids = base_shard_ids.astype(np.int64) + n_shards * (n_salts > 1)
        is_candidate = counts > 1
        windows = concat_ranges(runs.firsts[is_candidate], runs.sizes[is_candidate])
        return pa.table(
            passages.send(
                windows, np.repeat(shard_ids[is_candidate], runs.sizes[is_candidate])
            )
        )

    anchor_counts = counter.answer(corpus.map(count_anchors, counter.schema))
    routed = corpus.map(route_windows, SCHEMA, anchor_counts)
    first_round = materialize(
        _find_repeats_in_shards(routed, matcher, n_shards), "passages"
    )
    is_resolved = col("shard") == SETTLED
    second_round = _find_repeats_in_shards(
        first_round.filter(~is_resolved), matcher, n_shards
    )
    resolved = first_round.filter(is_resolved).union(second_round)

    duplicate_docs = corpus.documents.filter("document != original")
    spans = resolved.select(inline("passages")).drop("text")
    spans = spans.union(
        duplicate_docs.select("document", lit(0), lit(_FULL_TEXT_SENTINEL))
    )
    doc_spans = spans.groupBy("document").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return materialize(doc_spans, "spans")


def remove_repeats(
    docs: DataFrame,
    matcher: WindowMatcher,
    size: str,
    whole_characters: bool,
    hot_anchor: int,
) -> DataFrame:
    """Add a unit count column named by ``size``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the deduplicated text as bytes.
    """

    @arrow_udf(f"{size} bigint, n_removed bigint, n_spans bigint, kept binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_row_slices(Texts.of(texts).bounds):
            chunk = Texts.of(texts[row_slice])
            units = matcher.units(chunk)
            is_removed = _build_span_mask(
                chunk, units, spans[row_slice], matcher.width, whole_characters
            )
            runs = Texts(is_removed, units.bounds).runs(is_removed)
            counts = {
                size: np.diff(units.bounds),
                "n_removed": sum_by_row(runs.ends - runs.starts, runs.bounds),
                "n_spans": np.diff(runs.bounds),
            }
            deduplicated = matcher.rejoin(chunk, units, ~is_removed).to_arrow()
            results.append(to_struct_array(**counts, kept=deduplicated))
        release_freed_memory()
        return pa.concat_arrays(results)

    spans_col = temp_column_name("spans")
    repeats_df = find_repeats(docs, matcher, hot_anchor).withColumnRenamed(
        "spans", spans_col
    )
    return with_struct_fields(
        join_results(docs, repeats_df), remove_spans("text", spans_col)
    ).drop(spans_col)


def _to_full_text_passages(block: Block, matcher: WindowMatcher) -> Passages:
    return Passages(
        matcher, block.documents, np.zeros(len(block.documents), np.int64), block.texts
    )


def _find_anchor_runs(texts: Passages) -> _AnchorRuns:
    """Select anchors over the concatenated texts, then drop windows that cross a text boundary."""
    matcher, bounds = texts.method, texts.units.bounds
    symbols = matcher.symbols(texts.texts, texts.units)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(symbols) - matcher.width + 1, _STRIDE):
        local_starts, hashes = matcher.anchors(
            symbols[offset : offset + _STRIDE + matcher.width - 1]
        )
        starts.append(local_starts + offset)
        anchors.append(hashes)
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    past_last_window = np.maximum(bounds[1:] - matcher.width + 1, bounds[:-1])
    splits = np.sort(np.concatenate([starts, bounds, past_last_window]))
    splits = splits[changes(splits)]
    in_bounds = (
        splits[:-1]
        < past_last_window[np.searchsorted(bounds, splits[:-1], "right") - 1]
    )
    run_starts = splits[:-1][in_bounds]
    return _AnchorRuns(
        run_starts,
        np.diff(splits)[in_bounds],
        anchors[starts.searchsorted(run_starts, "right") - 1],
    )


def _find_repeats_in_shards(
    routed: DataFrame, matcher: WindowMatcher, n_shards: int
) -> DataFrame:
    """Emit the repeats in each shard, and reroute the remaining windows of salted shards.

    When a shard's buffer exceeds its size limit, the repeats found so far are emitted and only
    first occurrences are retained. Memory therefore scales with the amount of distinct text,
    regardless of the number of duplicates.
    """

    def deduplicate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, free_bytes = [], 2 * SHARD_BYTES
        for chunk in (
            batch.slice(offset, 32)
            for batch in batches
            for offset in range(0, len(batch), 32)
        ):
            if free_bytes < 0:
                passages = Passages.of(matcher, buffer)
                repeats, first_seen = passages.split_repeats()
                yield passages.settle(repeats)
                buffer = [passages.send(first_seen, np.zeros_like(first_seen))]
                free_bytes = max(2 * SHARD_BYTES, buffer[0].nbytes)
            buffer.append(chunk)
            free_bytes -= chunk.nbytes

        passages = Passages.of(matcher, buffer)
        repeats, first_seen = passages.split_repeats()
        yield passages.settle(repeats)
        if key[0].as_py() >= n_shards:
            shard_ids = passages.window_hashes(first_seen) % np.uint64(n_shards)
            for offset in range(0, len(first_seen), _STRIDE):
                yield passages.send(
                    first_seen[offset : offset + _STRIDE],
                    shard_ids[offset : offset + _STRIDE],
                )
        release_freed_memory()

    # Shards are expensive for their size, so assign them round-robin and avoid coalescing tasks.
    partitioned = routed.repartitionById(
        get_shuffle_partitions(routed.sparkSession), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(deduplicate_shard, SCHEMA)


def _build_span_mask(
    texts: Texts, units: Spans, spans: pa.ListArray, width: int, whole_characters: bool
) -> np.ndarray:
    """Return a boolean mask of the units covered by each text's spans."""
    sizes = np.diff(units.bounds)
    flat_spans = spans.flatten()
    row_indices = np.repeat(
        np.arange(len(sizes)), spans.value_lengths().fill_null(0).to_numpy()
    )
    max_ends = np.where(sizes >= width, sizes, 0)[row_indices]
    starts = units.bounds[row_indices] + flat_spans.field("start").to_numpy()
    ends = units.bounds[row_indices] + np.minimum(
        flat_spans.field("end").to_numpy(), max_ends
    )
    if whole_characters:
        splits_character = np.append(
            is_utf8_continuation(texts.data)[units.starts], False
        )
        splits_character[units.bounds] = False
        for _ in range(3):
            starts = starts - splits_character[starts]
            ends = ends + splits_character[ends]
    # Sorting starts and ends independently preserves the union and lets overlaps be trimmed.
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    mask = np.zeros(len(units.starts), bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask


register_pickle_by_value(__name__)
