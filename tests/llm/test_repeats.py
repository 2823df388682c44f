"""Tests of byte- and word-level substring deduplication against a brute-force reference."""

import random

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import tuples
from tonewire.llm import repeats
from tonewire.llm.recompression import remove_repeated_words
from tonewire.llm.suffix_array import remove_repeated_bytes


def check_bytes(docs, rows, width=100, **options):
    result = remove_repeated_bytes(docs, width, **options)
    expected = plain.remove_repeats(rows, str.encode, width)
    actual = tuples(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert actual == plain.sort_rows(
        (*counts, bytes(retained)) for *counts, retained in expected
    )
    return result


def check_words(docs, rows, width=20, **options):
    result = remove_repeated_words(docs, width, **options)
    expected = plain.remove_repeats(rows, lambda text: tuple(plain.words(text)), width)
    actual = tuples(result, "doc_id", "n_words", "n_removed", "n_spans", "kept")
    assert actual == plain.sort_rows(
        (*counts, " ".join(retained)) for *counts, retained in expected
    )
    return result


parametrize_bytes_and_words = pytest.mark.parametrize(
    "check", [check_bytes, check_words]
)


@parametrize_bytes_and_words
def test_edge_cases_and_conflicting_columns(spark, check):
    result = check(
        with_conflicting_columns(documents(spark, edge_case_rows())), edge_case_rows()
    )
    assert set(tuples(result, "spans", "document", "`a.b`")) == {("mine",) * 3}
    assert len(result.columns) == len(set(result.columns))


@parametrize_bytes_and_words
def test_empty_input(spark, check):
    check(documents(spark, []), [])


@parametrize_bytes_and_words
def test_dense_overlapping_repeats_with_small_alphabet(spark, check):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a a a ", "a b ", "b\n", "a\t "]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for i in range(120)
    ]
    check(documents(spark, rows), rows, 17)


@parametrize_bytes_and_words
@pytest.mark.usefixtures("as_if_huge")
def test_hot_keys_are_salted_and_oversized_shards_are_processed_in_batches(
    spark, monkeypatch, check
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1_000)
    hot_passage = generate_text(50, "hot")
    rows = [
        (i, f"{generate_text(i % 30, i % 90)} {replace_words(hot_passage, i % 70)} {i}")
        for i in range(300)
    ]
    rows += [(i, hot_passage) for i in range(300, 450)] + [
        (999, generate_text(40, "one row"))
    ] * 50
    check(documents(spark, rows), rows, hot_anchor=150)


def test_only_full_windows_within_one_document_match(spark):
    text = "".join(chr(33 + i) for i in range(90)) + "0123456789"
    rows = [
        (1, text[:50]),
        (2, text[50:]),
        (3, text),
        (4, text[:99] + "!"),
        (5, f"<{text}>"),
    ]
    result = remove_repeated_bytes(documents(spark, rows))
    assert tuples(result, "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 100),
    ]


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, the characters before the passage share their last byte; those after it, their first.
    passage = generate_text(30, "shared")
    rows = [(1, f"é{passage}é"), (2, f"<ĩ{passage}è>")]
    result = remove_repeated_bytes(
        documents(spark, rows), whole_characters=True
    ).filter("doc_id = 2")
    assert tuples(result, "kept") == [(b"<>",)]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_zero_window_width_is_rejected(spark, remove):
    with pytest.raises(ValueError, match="at least one"):
        remove(documents(spark, []), 0)
