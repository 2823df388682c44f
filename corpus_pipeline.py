"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output, long texts are never truncated, and nulls in columns other than ``text`` pass through.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from tonewire.llm.bpe import encode_documents, load_codec
from tonewire.llm.decontamination import drop_contaminated
from tonewire.llm.documents import read_corpus_table
from tonewire.llm.language_id import drop_unidentified, train_language_id
from tonewire.llm.near_duplicates import drop_near_duplicates
from tonewire.llm.queries import with_token_digests
from tonewire.llm.stages import StageStore
from tonewire.llm.suffix_array import remove_repeated_bytes
from tonewire.sources.scratch import materialize
from tonewire.sources.tables import get_table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the ``lang`` column.

    Texts that are null, empty or contain no letters are dropped. Each row is classified by its
    text, even if its ``lang`` is null or wrong. Duplicate rows are all kept or all dropped.
    """
    return drop_unidentified(docs, train_language_id(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact and near duplicates.

    Duplicate rows count as exact duplicates, as do null and empty texts. Ties on id are broken by
    text hash.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring seen earlier in the corpus, respecting character boundaries.

    Documents whose entire text is removed are dropped; shortened ones get an updated ``n_chars``.
    Null and empty texts are unchanged. Duplicate rows count as one document and get the same edits.
    """
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = remove_repeated_bytes(packed_df, whole_characters=True)

    text = col("kept").cast("string")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    is_unchanged = col("n_removed") == 0
    has_text_left = col("n_removed") < col("n_bytes")
    # Emit zero or one row from a generator; a filter would evaluate the substring removal twice.
    output_rows = when(is_unchanged, array("row")).when(
        has_text_left, array(updated_row)
    )
    return deduped_df.select(inline(output_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digests of the ids and the decoded text to every row.

    Null and empty texts have no tokens. Existing columns with the same names are overwritten.
    """
    codec = load_codec(spark)
    return with_token_digests(encode_documents(docs, codec), codec, keep_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``output`` so a later call can resume.

    All stages rerun if any ``documents`` or ``benchmark`` file has changed since the last run.
    """
    input_paths = [
        get_table_path(sf_dir, table) for table in ("documents", "benchmark")
    ]
    store = StageStore(spark, output, input_paths)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.advance(name, partial(stage, spark, docs, sf_dir))
    return docs
