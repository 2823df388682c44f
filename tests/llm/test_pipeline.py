"""Tests that each corpus pipeline stage is applied and handles edge cases."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import get_physical_plan, collect_records
from tonewire.llm.resources import read_tokenizer

BENCHMARK_QUESTION = generate_text(30, "benchmark question")


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = documents(spark, [(1, BENCHMARK_QUESTION)]).selectExpr(
            "doc_id AS item_id", "text"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        result = corpus_pipeline.run(spark, str(tmp_path))
        added_columns = ["token_ids", "n_tokens", "ids_sha256", "decoded_sha256"]
        assert result.columns == docs.columns + added_columns
        return collect_records(result)

    return run_pipeline


def test_each_stage_removes_its_target_content_and_keeps_clean_documents(
    spark, run, tmp_path, output
):
    clean_texts = {i: generate_text(200, i, "en" if i % 2 else "de") for i in range(20)}
    unique_text = generate_text(150, "own") + "!"
    dirty_texts = {
        20: "12345 !!!",
        21: f"{generate_text(60, 21)} {generate_text(60, 21, 'de')}",
        22: clean_texts[1],
        23: replace_words(clean_texts[3], 100),
        24: unique_text + clean_texts[5][:600],
        25: clean_texts[7][:600],
        26: f"{generate_text(100, 26)} {BENCHMARK_QUESTION}",
    }
    labelled_rows = [
        (doc_id, text, "en" if doc_id % 2 else "de")
        for doc_id, text in clean_texts.items()
    ]
    result = run(documents(spark, labelled_rows + list(dirty_texts.items())))
    assert {row["doc_id"]: row["text"] for row in result} == clean_texts | {
        24: unique_text
    }
    assert all(row["n_chars"] == len(row["text"]) for row in result)
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in result)

    checkpointed_df = corpus_pipeline.run_resumable(spark, str(tmp_path), output)
    assert collect_records(checkpointed_df, "doc_id") == sorted(
        result, key=lambda row: row["doc_id"]
    )


def test_edge_cases_and_conflicting_columns(spark, run):
    result = run(with_conflicting_columns(documents(spark, edge_case_rows())))
    ids = [row["doc_id"] for row in result]
    assert (ids.count(6), ids.count(7), ids.count(None)) == (1, 2, 1)
    assert not {2, 3, 4, 2**63 - 1} & set(ids)
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"mine"}


def test_passage_deduplication_preserves_null_and_empty_texts(spark):
    docs = documents(spark, [(1, None), (2, ""), (None, "short"), (None, "short")])
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, "unused")
    assert sorted(map(repr, deduplicated_df.collect())) == sorted(
        map(repr, docs.collect())
    )


def test_encode_stage_matches_reference_tokenizer_and_evaluates_udf_once(spark):
    rows = [(i, generate_text(30_000, i)) for i in range(4)] + [(4, None)]
    encoded_df = corpus_pipeline.encode(
        spark, documents(spark, rows, partitions=1), "unused"
    )
    plan = get_physical_plan(encoded_df)
    assert plan.count(") ArrowEvalPython") == plan.count("encode(") == 1
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, None, "word_bpe_49k.json"))
    for row in collect_records(encoded_df):
        assert (
            row["token_ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )


def test_empty_input(spark, run):
    assert run(documents(spark, [])) == []
