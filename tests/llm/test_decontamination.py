"""Tests that winnowing finds the same contamination as brute-force n-gram matching."""

import random

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import get_physical_plan, tuples
from tonewire.llm.decontamination import drop_contaminated, find_contamination

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return documents(spark, items, 1).selectExpr(
        "doc_id AS item_id", "text", "0 AS words"
    )


def check(spark, docs, rows, items, window=13):
    result = find_contamination(docs, benchmark(spark, items), window)
    expected = [
        (row[0], *plain.compute_contamination(row[1], items, window)) for row in rows
    ]
    assert tuples(result, *RESULT_COLUMNS) == plain.sort_rows(expected)
    return result


@pytest.mark.parametrize("window", [13, 6])
def test_matches_reference_across_item_lengths_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "A", "b,", "é", "É"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=i))) for i in range(80)]
    items = [(i, " ".join(rows[79 - i][1].split()[i : 2 * i])) for i in range(3, 22)]
    rows += [(80, "a " * 40), (81, "so Rare-WORD"), (82, "rare")]
    items += [(30, "a " * 15), (31, "rare word"), (32, "SO")]
    check(spark, documents(spark, rows), rows, items, window)


def test_handles_edge_case_documents_and_benchmark_items(spark, as_if_huge):
    passage = generate_text(60, "passage")
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "ONE!"),
        (3, None),
        (4, "..."),
    ]
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result = check(spark, docs, edge_case_rows(), items)
    assert not any(
        node in get_physical_plan(result)
        for node in ("EvalPython", "InArrow", "NestedLoop")
    )

    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert tuples(clean_df) == [
        r for r in tuples(docs) if not plain.compute_contamination(r[1], items)[3]
    ]


def test_reports_spans_and_applies_contamination_threshold(spark):
    item = generate_text(13, "item")
    rows = [
        (1, f"{generate_text(247, 1)} {item}"),
        (2, f"{generate_text(248, 2)} {item}"),
        (3, f"{item} x {item}"),
    ]
    result = find_contamination(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert tuples(result, "doc_id", "spans", "contaminated") == [
        (1, [{"start": 247, "end": 260}], True),
        (2, [{"start": 248, "end": 261}], False),
        (3, [{"start": 0, "end": 13}, {"start": 14, "end": 27}], True),
    ]


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    check(spark, documents(spark, rows), rows, items)
