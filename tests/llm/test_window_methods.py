"""Tests of suffix sorting and recompression within a single task."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import generate_text
from tonewire.llm.buffers import Texts, window_starts
from tonewire.llm.recompression import Recompression
from tonewire.llm.suffix_array import COVER, PERIOD, Suffixes, SuffixSorting


def repetitive_sequences(symbols: list):
    run_strategy = st.tuples(
        st.lists(st.sampled_from(symbols), max_size=5), st.integers(1, 40)
    )
    run_lists = st.lists(run_strategy, max_size=6)
    return run_lists.map(
        lambda runs: [s for pattern, count in runs for s in pattern * count] * 2
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150)
@given(repetitive_sequences([0, 1, 97, 255]).map(bytes), st.sampled_from([40, 10_000]))
def test_concatenated_buckets_equal_suffix_array(data, bucket_size):
    suffixes = Suffixes(np.frombuffer(data, np.uint8))
    buckets = list(suffixes.sorted_buckets(np.arange(len(data)), bucket_size))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_buckets_stay_small_when_all_suffixes_tie():
    buckets = Suffixes(np.ones(20_000, np.uint8)).sorted_buckets(
        np.arange(20_000), 1_000
    )
    assert max(map(len, buckets)) < 2_000


@pytest.mark.parametrize("kind, separator", [(SuffixSorting, ""), (Recompression, " ")])
@settings(max_examples=150)
@given(
    units=repetitive_sequences(list("abc")), width=st.sampled_from([1, 2, 3, 7, 20, 41])
)
def test_equal_windows_share_an_anchor_and_a_unique_class_id(
    kind, separator, units, width
):
    units = ["a"] * width + units
    method = kind(width)
    texts = Texts.of(pa.array([separator.join(units)]))
    spans = method.units(texts)
    windows = plain.windows("".join(units), width)

    class_ids = method.classes(
        texts, spans, window_starts(spans.bounds, width)
    ).tolist()
    assert len(set(zip(windows, class_ids))) == len(set(windows)) == len(set(class_ids))

    starts, hashes = method.anchors(method.symbols(texts, spans))
    anchor_indices = np.searchsorted(starts, np.arange(len(windows)), "right") - 1
    assert len(set(zip(windows, hashes[anchor_indices]))) == len(set(windows))
    # Two occurrences of a window are never counted as one occurrence of its anchor.
    assert len(set(zip(windows, anchor_indices))) == len(windows)


@pytest.mark.parametrize(
    "method, share", [(SuffixSorting(100), 0.05), (Recompression(20), 0.6)]
)
def test_anchors_are_sparse_and_unique_in_non_repeating_text(method, share):
    texts = Texts.of(pa.array([generate_text(5_000, "fresh")]))
    symbols = method.symbols(texts, method.units(texts))
    _, hashes = method.anchors(symbols)
    assert len(set(hashes)) == len(hashes) < share * len(symbols)
