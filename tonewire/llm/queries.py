"""Queries that run each operator on a data directory and return one summary row per document.

Texts and token ids are reported as digests, so that two runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, lit, sha2, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewire.llm.bpe import BytePairCodec, encode_documents, load_codec
from tonewire.llm.buffers import (
    Texts,
    to_struct_array,
    sizes_to_offsets,
    iter_row_slices,
)
from tonewire.llm.chat import ChatTemplate, format_conversations, load_template
from tonewire.llm.decontamination import find_contamination
from tonewire.llm.documents import read_corpus_table, text_or_empty, with_struct_fields
from tonewire.llm.language_id import identify_languages, train_language_id
from tonewire.llm.language_model import score_documents, train_language_model
from tonewire.llm.memory import release_freed_memory
from tonewire.llm.near_duplicates import find_near_duplicates
from tonewire.llm.quality import evaluate_quality
from tonewire.llm.recompression import remove_repeated_words
from tonewire.llm.resources import broadcast_model
from tonewire.llm.sharding import shard_documents
from tonewire.llm.suffix_array import remove_repeated_bytes
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.operators.sizing import repartition_small_scan

SHARDS = 16

_CONVERSATION_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_tokens bigint"
)
_TOKEN_DIGESTS_SCHEMA = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
_ROWS_PER_BATCH = 4096


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` hash-based folds as held out. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def conversation_digests(
    turns: DataFrame, tokenizer: str | None = None, **options
) -> DataFrame:
    """Format conversations, then decode and hash their turns and the text that counts toward loss.

    Only multi-part conversations need a second shuffle. Their parts are hashed incrementally, so a
    long conversation never has to be held in memory in full.
    """
    template = load_template(turns.sparkSession, tokenizer)
    get_template = broadcast_model(turns.sparkSession, template)
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_DIGESTS_SCHEMA))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in zip(batch[0].to_pylist(), *batch.columns[1:])
        )
        rows = (
            (conv_id, *_summarize_formatted_chat(get_template(), conv_parts))
            for conv_id, conv_parts in groupby(parts, itemgetter(0))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    formatted = format_conversations(turns, template, **options)
    columns = ["conv_id", "part", "input_ids", "loss_mask", F.length("text")]
    single_part, multi_part = (
        formatted.where(condition).select(columns)
        for condition in ("n_parts = 1", "n_parts > 1")
    )
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    single_part_digests, multi_part_digests = (
        df.drop("part").mapInArrow(compute_digests, _CONVERSATION_DIGESTS_SCHEMA)
        for df in (single_part, sorted_parts)
    )
    return single_part_digests.union(multi_part_digests)


def _summarize_formatted_chat(template: ChatTemplate, parts: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for _, input_ids, loss_mask, length in parts:
        ids = np.asarray(input_ids.values)
        mask = np.asarray(loss_mask.values)
        for role, text in template.read_turns(ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in template.read_trained(ids, mask):
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += length.as_py()
        n_tokens += len(ids)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        repartition_small_scan(_read_documents(spark, data_dir)), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and filter results for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    outliers = array_join("outliers", ",").alias("outliers")
    quality_df = evaluate_quality(_read_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", outliers)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(3)
    predictions = identify_languages(
        repartition_small_scan(docs), train_language_id(docs.where(~held_out))
    )
    n_segments = size("segments").alias("n_segments")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_segments
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    return shard_documents(_read_documents(spark, data_dir), shards).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 100-byte substrings seen earlier in the corpus."""
    deduplicated = remove_repeated_bytes(_read_documents(spark, data_dir))
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word sequences seen earlier in the corpus."""
    deduplicated = remove_repeated_words(_read_documents(spark, data_dir))
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = load_codec(spark, tokenizer)
    encoded = encode_documents(
        repartition_small_scan(_read_documents(spark, data_dir)), codec
    )
    digests_df = with_token_digests(encoded, codec)
    return digests_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_token_digests(
    encoded: DataFrame, codec: BytePairCodec, keep_ids: bool = False
) -> DataFrame:
    """Decode ``token_ids`` and replace it with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Ids are hashed as little-endian 32-bit integers, and the decoded text as UTF-8. With
    ``keep_ids``, the same UDF call also returns the ids, so the plan encodes each text only once.
    """
    get_codec = broadcast_model(encoded.sparkSession, codec)

    def compute_slice_digests(ids: pa.ListArray) -> pa.StructArray:
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        id_bytes = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
        return to_struct_array(
            **({"token_ids": ids} if keep_ids else {}),
            n_tokens=np.diff(offsets),
            ids_sha256=_sha256_hex(Texts(id_bytes, 4 * offsets)),
            decoded_sha256=_sha256_hex(Texts.of(get_codec().decode(ids))),
        )

    @arrow_udf(
        f"token_ids array<int>, {_TOKEN_DIGESTS_SCHEMA}"
        if keep_ids
        else _TOKEN_DIGESTS_SCHEMA
    )
    def compute_digests(ids: pa.Array) -> pa.Array:
        row_slices = iter_row_slices(sizes_to_offsets(ids.value_lengths().to_numpy()))
        results = [compute_slice_digests(ids[row_slice]) for row_slice in row_slices]
        release_freed_memory()
        return pa.concat_arrays(results)

    return with_struct_fields(encoded, compute_digests("token_ids"))


def _sha256_hex(texts: Texts) -> pa.StringArray:
    buffers = (
        texts.data[start:end] for start, end in zip(texts.bounds, texts.bounds[1:])
    )
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )


register_pickle_by_value(__name__)
