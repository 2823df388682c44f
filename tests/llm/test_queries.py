"""Tests of the LLM corpus queries on the sample tables."""

import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import plain
from tests.support.compare import assert_matches_sql
from tests.support.inspection import collect_records, tuples
from tonewire.llm import queries
from tonewire.llm.resources import read_tokenizer
from tonewire.plans.specs import read_specs

SPECS = read_specs(Path(queries.__file__).parent)


@pytest.fixture(scope="module")
def small_data(sample_root) -> str:
    return str(sample_root / "sf0.001")


def read_documents(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", SPECS)
def test_query_matches_reference_sql(spark, sample_data, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_data), SPECS[name], sample_data
    )


def test_repeated_bytes(spark, small_data):
    reference_rows = plain.remove_repeats(read_documents(small_data), str.encode, 100)
    expected = [
        (*counts, sha256(bytes(retained))) for *counts, retained in reference_rows
    ]
    assert tuples(queries.repeated_bytes(spark, small_data)) == plain.sort_rows(
        expected
    )


def test_near_duplicate_classes(spark, small_data):
    actual = tuples(
        queries.near_duplicate_classes(spark, small_data), "doc_id", "class_id"
    )
    assert actual == plain.sort_rows(
        plain.near_duplicate_clusters(read_documents(small_data))
    )


def test_token_digests(spark, small_data):
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, None, "word_bpe_49k.json"))
    expected = []
    for doc_id, text, *_ in read_documents(small_data):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded)))
    assert tuples(queries.token_digests(spark, small_data)) == plain.sort_rows(expected)


def test_document_shards(spark, small_data):
    records = collect_records(queries.document_shards(spark, small_data), "doc_id")
    checksums = [zlib.crc32(row[1].encode()) for row in read_documents(small_data)]
    assert [row["text_crc32"] for row in records] == checksums
    assert {row["shard"] for row in records} == set(range(16))


def test_language_identification_is_accurate_on_held_out_texts(spark, sample_data):
    records = collect_records(queries.document_languages(spark, sample_data), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in records
    )
    pairs = zip(records, read_documents(sample_data), strict=True)
    is_correct = [
        row["lang_pred"] == source_row[2]
        for row, source_row in pairs
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample_data):
    records = collect_records(queries.language_model_scores(spark, sample_data))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1)
        for row in records
    )
    assert records[0]["train_tokens"] == sum(
        row["n_tokens"] for row in records if not row["held_out"]
    )
    beats_baseline = [
        row["score"] > row["base_score"] for row in records if row["held_out"]
    ]
    assert sum(beats_baseline) >= 0.9 * len(beats_baseline)


def test_quality_verdicts_match_labels(spark, large_sample_data):
    labels_df = spark.read.parquet(f"{large_sample_data}/labels.parquet")
    quality_df = queries.quality_verdicts(spark, large_sample_data).join(
        labels_df, "doc_id"
    )
    avg_quality = (
        quality_df.filter("NOT base_failed").groupBy("kept").avg("quality").collect()
    )
    assert dict(avg_quality)[False] < 0.2 and dict(avg_quality)[True] > 0.8
