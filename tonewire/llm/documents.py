"""Corpus table schemas, document keys, and helpers for joining results back to documents."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tonewire.operators.joins import join_broadcast_if_small
from tonewire.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

KEY_TYPE = "decimal(38, 0)"
_TEXT_HASH_MODULUS = 10**18
_NULL_ID_SENTINEL = str(2**63)

REPEATS_PER_PORTION = 1 << 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS`` from ``data_dir``, keeping any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a non-null numeric key that identifies a document and sorts by ``doc_id``, nulls last.

    The leading digits are the id and the last 18 digits are a hash of the text.
    """
    null_sentinel = lit(_NULL_ID_SENTINEL).cast(KEY_TYPE)
    doc_id = coalesce(col("doc_id").cast(KEY_TYPE), null_sentinel)
    return doc_id * _TEXT_HASH_MODULUS + pmod(
        xxhash64(text_or_empty()), lit(_TEXT_HASH_MODULUS)
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a :func:`document_key`."""
    return ((key - pmod(key, lit(_TEXT_HASH_MODULUS))) / _TEXT_HASH_MODULUS).try_cast(
        "bigint"
    )


def expand_to_input_rows(results: DataFrame) -> DataFrame:
    """Repeat each ``document`` ``rows`` times, adding ``doc_id`` and a 0-based ``repeat`` index.

    Heavily duplicated documents are repartitioned in chunks to avoid skew, so that no single task
    holds or writes all of their rows.
    """
    chunk_starts = sequence(lit(0), col("rows") - 1, lit(REPEATS_PER_PORTION))
    chunks = results.withColumn("first", explode(chunk_starts)).repartition(
        "document", "first"
    )
    repeat_indices = sequence(
        "first", least(col("first") + REPEATS_PER_PORTION, "rows") - 1
    )
    with_doc_id = chunks.withColumn("doc_id", doc_id_from_key(col("document")))
    return with_doc_id.withColumn("repeat", explode(repeat_indices)).drop("first")


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name("fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to materialized ``results`` on the :func:`document_key` in ``document``.

    The results are broadcast if their measured size allows it, which avoids shuffling the texts.
    """
    join_key = temp_column_name("document")
    keyed_docs = docs.withColumn(join_key, document_key())
    return join_broadcast_if_small(
        keyed_docs, results.withColumnRenamed("document", join_key), join_key, how
    ).drop(join_key)
