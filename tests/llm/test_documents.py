"""Tests for document key ordering and expanding keyed documents back to input rows."""

from pyspark.sql.functions import col, count, spark_partition_id

from tests.llm.corpora import documents
from tests.support.inspection import tuples
from tonewire.llm.documents import document_key, doc_id_from_key, expand_to_input_rows
from tonewire.session import configured


def test_keys_sort_by_id_nulls_last_and_round_trip(spark):
    ids = [-(2**63), -1, 0, 1, 2**63 - 1, None]
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in reversed(ids)])
    keys_df = docs.select(document_key().alias("document")).orderBy("document")
    assert [
        row[0] for row in keys_df.select(doc_id_from_key(col("document"))).collect()
    ] == ids


def test_skewed_duplicates_are_expanded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("tonewire.llm.documents.REPEATS_PER_PORTION", 10)
    row_counts = {1: 1, 2: 10, 3: 11, 4: 500}
    docs = documents(
        spark, [(doc_id, "") for doc_id, n in row_counts.items() for _ in range(n)]
    )
    counts_df = docs.groupBy(document_key().alias("document")).agg(
        count("*").alias("rows")
    )

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        expanded_df = expand_to_input_rows(counts_df).withColumn(
            "task", spark_partition_id()
        )
        rows = tuples(expanded_df, "doc_id", "repeat", "task")
    expected = [
        (doc_id, repeat) for doc_id, n in row_counts.items() for repeat in range(n)
    ]
    assert sorted(row[:2] for row in rows) == expected
    assert len({partition_id for doc_id, _, partition_id in rows if doc_id == 4}) > 4
