"""Tests of quality metrics and thresholds fitted per language and source."""

from tests.llm import plain
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import tuples
from tonewire.llm.quality import (
    COUNTS,
    drop_low_quality,
    fit_thresholds,
    evaluate_quality,
    measure_documents,
    sketch_signals,
)


def generate_text_with_symbols(count: int, seed: object) -> str:
    return replace_words(
        generate_text(100, seed), *range(0, 2 * count, 2), word="#tagged"
    )


def test_counts_and_base_rules_on_edge_cases(spark):
    five_gram = generate_text(5, "five")
    rows = edge_case_rows() + [
        (20, "a b\n\n \n \na b\na b\r\n<a> & b|\x0bc\x1cd\xa0e", "en", "a"),
        (21, "a " * 6, "en", "a"),
        (22, f"{five_gram} {generate_text(40, 22)} {five_gram}", "en", "a"),
        (23, f"{five_gram} {generate_text(39, 23)} {five_gram}", "en", "a"),
        (24, generate_text(9, 24), "en", "a"),
        (25, generate_text(10, 25), None, None),
    ]
    # A 20% repeated-word ratio just passes the base rule, but is an outlier when most ratios are 0.
    outliers = {20: ["symbols", "duplicate_lines"], 22: ["repeated_words"]}
    docs = with_conflicting_columns(documents(spark, rows))
    expected = []
    for doc_id, text, *_ in rows:
        counts = plain.quality_counts(text)
        base_failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        expected.append(
            (doc_id, *counts, base_failed, not (base_failed or doc_id in outliers))
        )
    quality_df = evaluate_quality(docs)
    actual = tuples(quality_df, "doc_id", *COUNTS[:5], "base_failed", "kept")
    assert actual == plain.sort_rows(expected)
    outliers_df = quality_df.filter("NOT (base_failed OR kept)")
    assert dict(tuples(outliers_df, "doc_id", "outliers")) == outliers

    retained_rows = tuples(drop_low_quality(docs))
    assert set(retained_rows) <= set(tuples(docs))
    assert [row[0] for row in retained_rows] == [row[0] for row in actual if row[-1]]


def test_outlier_thresholds_are_fitted_per_source(spark):
    rows = [(i, generate_text(100, i), "en", "news") for i in range(150)]
    rows += [
        (i, generate_text_with_symbols(20 + i % 20, i), "en", "forum")
        for i in range(150, 180)
    ]
    # The third source has too few documents, so it falls back to the language-level thresholds.
    rows += [
        (-i, generate_text_with_symbols(30, 0), "en", source)
        for i, source in enumerate(["forum", "news", "rare"], 1)
    ]
    quality_df = evaluate_quality(documents(spark, rows), min_documents=25)
    assert tuples(quality_df.filter("NOT kept"), "doc_id", "outliers") == [
        (-2, ["symbols"]),
        (-3, ["symbols"]),
    ]


def test_sparse_signal_threshold_is_fitted_per_source(spark):
    rows = [
        (i, generate_text(100, i), "en", source)
        for i in range(170)
        for source in ("news", "wiki")
    ]
    rows += [
        (i, generate_text_with_symbols(9 + i % 3, i), "en", "wiki")
        for i in range(170, 200)
    ]
    rows += [(i, generate_text(100, i), "en", "news") for i in range(170, 200)]
    rows += [
        (-1, generate_text_with_symbols(10, 0), "en", "news"),
        (-2, generate_text_with_symbols(50, 0), "en", "wiki"),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert dict(tuples(rejected_df, "doc_id", "outliers")) == {
        -1: ["symbols"],
        -2: ["symbols"],
    }


def test_merged_sketches_produce_accurate_quantiles(spark):
    rows = [(i, "x" * i, "en", None) for i in range(1, 501)]
    metrics_df = measure_documents(documents(spark, rows)).cache()
    sketches = [
        sketch_signals(metrics_df.filter(f"doc_id % 2 = {remainder}"))
        for remainder in (0, 1)
    ]
    merged_thresholds = fit_thresholds(sketches[0].union(sketches[1]), reach=0).first()
    low, high = merged_thresholds.limits["word_length"]
    assert abs(low / 100 - 1) <= 0.01 and abs(high / 400 - 1) <= 0.01
    assert (
        merged_thresholds == fit_thresholds(sketch_signals(metrics_df), reach=0).first()
    )
    metrics_df.unpersist()


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
