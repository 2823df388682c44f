"""Distributed training and scoring for the :mod:`tonewire.llm.maxent` language model.

The vocabulary grows with the corpus, so it is materialized as a lookup table that document blocks
query during both training and scoring. The weights have a fixed size and are broadcast. They are
trained by iterative parameter mixing (McDonald et al., 2010): each task takes gradient steps on
its own documents, and Spark averages the updates.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tonewire.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Corpus,
    compute_partition_count,
    row_bytes,
)
from tonewire.llm.buffers import (
    Texts,
    to_list_array,
    to_struct_array,
    concat_ranges,
    iter_row_slices,
    sum_by_row,
)
from tonewire.llm.documents import KEY_TYPE, expand_to_input_rows
from tonewire.llm.maxent import (
    CELLS,
    CLASSES,
    SMOOTHING,
    MaxEnt,
    Tokens,
    assign_frequency_bands,
    assign_cells,
)
from tonewire.llm.memory import release_freed_memory
from tonewire.llm.parcels import (
    Route,
    assign_buckets,
    pack_messages,
    message_schema,
    unpack_senders,
    unpack_field,
)
from tonewire.llm.resources import broadcast_model, read_arrays, write_arrays
from tonewire.operators.joins import join_skewed
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.scratch import materialize
from tonewire.sources.storage import join_path

_TOKEN_COUNTS_SCHEMA = (
    "receiver int, key binary, count binary,"
    " cells array<struct<cell bigint, n_types bigint, n_tokens bigint>>"
)
_VOCABULARY_SCHEMA = "receiver int, key binary, count binary, leaf binary"
_EXAMPLES_SCHEMA = "key binary, bound binary, leaf binary, copies binary"
_SCORES_SCHEMA = f"original {KEY_TYPE}, n_tokens bigint, n_known bigint, base_score double, score double"
_WEIGHT_UPDATES_SCHEMA = message_schema("row", "uses", "change")
_WEIGHT_ROWS_PER_REDUCER = 512
# Each training task shuffles nearly all weights, so its input should be several times their size.
_BLOCKS_PER_TRAINING_TASK = 8


class LanguageModel(NamedTuple):
    """A trained model. ``vocabulary`` has one row of packed keys, counts and leaves per bucket."""

    maxent: MaxEnt
    vocabulary: DataFrame
    buckets: int
    n_tokens: int
    n_types: int


def train_language_model(docs: DataFrame, mixings: int = 2) -> LanguageModel:
    """Build the vocabulary and train on every token of every row, including duplicate rows.

    Rows are split by hash into ``mixings`` rounds, and the tasks' weights are averaged after each
    round. Token counts are exact; the weights vary slightly with the input partitioning.
    """
    spark = docs.sparkSession
    buckets = compute_partition_count(
        spark, docs.agg(F.sum(row_bytes())).first()[0] or 0, BLOCK_BYTES
    )
    token_counts = materialize(_count_tokens(docs, buckets), "counted")
    vocabulary = materialize(_assign_leaves(token_counts), "vocabulary")
    n_types, n_tokens = _cell_sizes(token_counts)

    maxent = MaxEnt(n_types, n_tokens)
    model = LanguageModel(
        maxent, vocabulary, buckets, int(n_tokens.sum()), int(n_types.sum())
    )
    assigned_round = pmod(xxhash64("doc_id", "text"), lit(mixings))
    for round_index in range(mixings):
        corpus = Corpus(docs.where(assigned_round == round_index))
        updates = materialize(
            _train_and_average_updates(_build_training_examples(corpus, model), maxent),
            "mixed",
        ).toArrow()
        deltas = unpack_field(updates, "change", np.float16).reshape(-1, CLASSES)
        maxent.weights[unpack_field(updates, "row", np.int32)] += deltas
    return model


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model to a new path. An unsaved model's vocabulary is lost when Spark exits."""
    model.vocabulary.write.parquet(join_path(path, "vocabulary"))
    sizes = np.array([model.buckets, model.n_tokens, model.n_types], np.int64)
    arrays = model.maxent.arrays() | {"sizes": sizes}
    write_arrays(model.vocabulary.sparkSession, join_path(path, "arrays"), arrays)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by :func:`save_language_model`, without collecting its vocabulary."""
    arrays = read_arrays(spark, join_path(path, "arrays"))
    vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
        join_path(path, "vocabulary")
    )
    return LanguageModel(
        MaxEnt.from_arrays(arrays), vocabulary, *arrays["sizes"].tolist()
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for each row.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is the same under a
    unigram model with add-0.5 smoothing over the vocabulary and the unknown token. ``n_known``
    counts the tokens seen in training. Tokens are identified by 64-bit hashes.

    A null or empty text contains only the end token. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input gives empty output. A model trained on an empty
    corpus treats every token as unknown.
    """
    corpus = Corpus(docs)
    get_maxent = broadcast_model(docs.sparkSession, model.maxent)
    smoothed_total = model.n_tokens + SMOOTHING * (model.n_types + 1)

    def score_block(block: Block) -> pa.Table:
        tokens, token_ids, (counts, leaves) = _unpack_lookup_results(
            block, "count", "leaf"
        )
        log_probs = get_maxent().log_probabilities(tokens, leaves[token_ids])
        smoothed_counts = counts + SMOOTHING
        offsets = tokens.bounds
        return pa.table(
            {
                "original": block.documents,
                "n_tokens": np.diff(offsets),
                "n_known": sum_by_row((counts > 0)[token_ids], offsets),
                "base_score": sum_by_row(
                    np.log10(smoothed_counts / smoothed_total)[token_ids], offsets
                ),
                "score": sum_by_row(log_probs, offsets) / np.log(10),
            }
        )

    scores = corpus.map(
        score_block, _SCORES_SCHEMA, _lookup_vocabulary(corpus, model, "count", "leaf")
    )
    results = expand_to_input_rows(join_skewed(corpus.documents, scores, ["original"]))
    return results.select("doc_id", "n_tokens", "n_known", "base_score", "score")


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[Tokens]:
    for batch in batches:
        for row_slice in iter_row_slices(Texts.of(batch["text"]).bounds, slice_bytes):
            yield Tokens.of(Texts.of(batch["text"][row_slice]))


def _count_tokens(docs: DataFrame, buckets: int) -> DataFrame:
    """Return each bucket's token keys and counts, with its type and token totals per cell."""
    route = Route.among(buckets, "key", "count")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_batches(batches, BLOCK_BYTES):
            keys, counts = np.unique(tokens.keys, return_counts=True)
            fields = {"key": keys, "count": counts.astype(np.int32)}
            # No response is expected, so the sender id only needs to balance messages across relays.
            sender = int(tokens.keys.sum()) % buckets
            yield from route.send(
                assign_buckets(keys, buckets), sender, **fields
            ).to_batches()

    def merge_counts(messages: pa.Table) -> pa.Table:
        token_ids, keys = pd.factorize(
            unpack_field(messages, "key", np.int64), sort=True
        )
        counts = np.bincount(
            token_ids, unpack_field(messages, "count", np.int32)
        ).astype(np.int64)
        cell_indices, cells = pd.factorize(
            assign_cells(keys, assign_frequency_bands(counts))
        )
        n_tokens = np.bincount(cell_indices, counts).astype(np.int64)
        sizes = to_struct_array(
            cell=cells, n_types=np.bincount(cell_indices), n_tokens=n_tokens
        )
        return pa.table(
            {
                "receiver": messages["receiver"][:1],
                "key": [keys.tobytes()],
                "count": [counts.tobytes()],
                "cells": to_list_array(sizes, [0, len(sizes)]),
            }
        )

    messages = route.deliver(
        docs.select("text").mapInArrow(count_partition, route.schema)
    )
    return messages.groupBy("receiver").applyInArrow(merge_counts, _TOKEN_COUNTS_SCHEMA)


def _assign_leaves(token_counts: DataFrame) -> DataFrame:
    """Assign each token its own leaf by numbering each cell's tokens across all buckets."""

    def assign_bucket_leaves(bucket: pa.Table, cells: pa.Table) -> pa.Table:
        bands = assign_frequency_bands(unpack_field(bucket, "count", np.int64))
        cells = cells.sort_by("cell")
        by_cell = np.argsort(
            assign_cells(unpack_field(bucket, "key", np.uint64), bands), kind="stable"
        )
        leaf_indices = np.empty(len(bands), np.int64)
        leaf_indices[by_cell] = concat_ranges(
            cells["first"].to_numpy(), cells["n_types"].to_numpy()
        )
        return bucket.append_column(
            "leaf", [[(leaf_indices * CLASSES + bands).tobytes()]]
        )

    running_total = F.sum("n_types").over(Window.partitionBy("cell").orderBy("bucket"))
    cells = token_counts.select(col("receiver").alias("bucket"), inline("cells"))
    cell_offsets = cells.select(
        "bucket", "cell", "n_types", (running_total - col("n_types")).alias("first")
    )
    groups = (
        token_counts.drop("cells")
        .groupBy("receiver")
        .cogroup(cell_offsets.groupBy("bucket"))
    )
    return groups.applyInArrow(assign_bucket_leaves, _VOCABULARY_SCHEMA)


def _cell_sizes(token_counts: DataFrame) -> np.ndarray:
    """Return the corpus-wide type and token counts for each cell."""
    totals = (
        token_counts.select(inline("cells"))
        .groupBy("cell")
        .sum("n_types", "n_tokens")
        .toArrow()
    )
    sizes = np.zeros((2, CELLS), np.int64)
    sizes[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    return sizes


def _build_training_examples(corpus: Corpus, model: LanguageModel) -> DataFrame:
    """Build one packed row per block with its tokens, their leaves and each text's row count."""

    def pack_block(block: Block) -> pa.Table:
        responses = block.parcels.filter(pc.is_null(block.parcels["original"]))
        duplicates = block.parcels.filter(pc.is_valid(block.parcels["original"]))
        (keys, offsets), token_ids, [leaves] = _unpack_lookup_results(
            block._replace(parcels=responses), "leaf"
        )
        copies = duplicates["copies"].take(
            pc.index_in(block.documents, duplicates["original"])
        )
        fields = {"key": keys, "bound": offsets, "leaf": leaves[token_ids]}
        fields["copies"] = copies.fill_null(1).to_numpy()
        return pa.table({name: [values.tobytes()] for name, values in fields.items()})

    copies = corpus.documents.groupBy("original").agg(F.sum("rows").alias("copies"))
    duplicates = copies.where("copies > 1").withColumn(
        "receiver", corpus.block_of("original")
    )
    messages = _lookup_vocabulary(corpus, model, "leaf").unionByName(
        duplicates, allowMissingColumns=True
    )
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    n_tasks = parallelism * math.ceil(
        corpus.blocks / _BLOCKS_PER_TRAINING_TASK / parallelism
    )
    return corpus.map(pack_block, _EXAMPLES_SCHEMA, messages).coalesce(n_tasks)


def _train_and_average_updates(examples: DataFrame, maxent: MaxEnt) -> DataFrame:
    """Train per partition and average each weight row's updates, weighted by per-task usage."""
    get_maxent = broadcast_model(examples.sparkSession, maxent)

    def pack_updates(
        rows: np.ndarray, usage_counts: np.ndarray, deltas: np.ndarray
    ) -> pa.Table:
        packed = deltas.astype(np.float16).view(f"V{2 * CLASSES}").ravel()
        fields = {
            "row": rows.astype(np.int32),
            "uses": usage_counts.astype(np.float32),
            "change": packed,
        }
        return pack_messages(rows // _WEIGHT_ROWS_PER_REDUCER, 0, **fields)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = get_maxent()
        weights = model.weights.copy()
        usage_counts = np.zeros(len(model.weights), np.int64)
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            tokens = Tokens(
                unpack_field(block, "key", np.uint64),
                unpack_field(block, "bound", np.int64),
            )
            leaves = unpack_field(block, "leaf", np.int64)
            copies = unpack_field(block, "copies", np.int64)
            model.learn(weights, usage_counts, tokens, leaves, copies)
            release_freed_memory()
        rows = np.flatnonzero(usage_counts)
        yield from pack_updates(
            rows, usage_counts[rows], weights[rows] - model.weights[rows]
        ).to_batches()

    def average_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_row = key[0].as_py() * _WEIGHT_ROWS_PER_REDUCER
        total_usage = np.zeros(_WEIGHT_ROWS_PER_REDUCER)
        weighted_sums = np.zeros((_WEIGHT_ROWS_PER_REDUCER, CLASSES))
        for message in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            rows = unpack_field(message, "row", np.int32) - first_row
            usage_counts = unpack_field(message, "uses", np.float32)
            total_usage[rows] += usage_counts
            weighted_sums[rows] += usage_counts[:, None] * unpack_field(
                message, "change", np.float16
            ).reshape(-1, CLASSES)
        rows = np.flatnonzero(total_usage)
        means = weighted_sums[rows] / total_usage[rows, None]
        yield from pack_updates(first_row + rows, total_usage[rows], means).to_batches()

    return (
        examples.mapInArrow(train_partition, _WEIGHT_UPDATES_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(average_updates, _WEIGHT_UPDATES_SCHEMA)
    )


def _lookup_vocabulary(corpus: Corpus, model: LanguageModel, *fields: str) -> DataFrame:
    """Return messages with the vocabulary ``fields`` of each block's distinct tokens (0 if unseen).

    If the corpus is larger than the training corpus, each bucket is replicated across tasks.
    """
    blocks, buckets = corpus.blocks, model.buckets
    request_route = Route.among(buckets, "key")
    response_route = Route.among(buckets, *fields)

    def build_requests(block: Block) -> pa.Table:
        keys, _ = np.unique(Tokens.of(block.texts).keys, return_counts=True)
        return request_route.send(assign_buckets(keys, buckets), block.number, key=keys)

    def build_responses(
        key: tuple, requests: pa.Table, vocabulary: pa.Table
    ) -> pa.Table:
        index = pd.Index(unpack_field(vocabulary, "key", np.uint64))
        positions = index.get_indexer(unpack_field(requests, "key", np.uint64))
        values = {
            name: np.append(unpack_field(vocabulary, name, np.int64), 0)[positions]
            for name in fields
        }
        return response_route.send(unpack_senders(requests), key[0].as_py(), **values)

    requests = request_route.deliver(corpus.map(build_requests, request_route.schema))
    replicas = max(blocks // buckets, 1)
    replica = floor(col("sender") / math.ceil(blocks / replicas)).cast("int")
    replica_ids = explode(sequence(lit(0), lit(replicas - 1))).alias("replica")
    replicated_vocabulary = model.vocabulary.select(
        "receiver", "key", *fields, replica_ids
    )
    salted_requests = requests.withColumn("replica", replica)
    groups = salted_requests.groupBy("receiver", "replica").cogroup(
        replicated_vocabulary.groupBy("receiver", "replica")
    )
    return response_route.deliver(
        groups.applyInArrow(build_responses, response_route.schema)
    )


def _unpack_lookup_results(
    block: Block, *fields: str
) -> tuple[Tokens, np.ndarray, list[np.ndarray]]:
    """Return a block's tokens, their block-local ids and the :func:`_lookup_vocabulary` results.

    The results hold one array per field, indexed by those ids.
    """
    tokens = Tokens.of(block.texts)
    token_ids, _ = pd.factorize(tokens.keys, sort=True)
    by_bucket = np.argsort(unpack_senders(block.parcels), kind="stable")
    return (
        tokens,
        token_ids,
        [unpack_field(block.parcels, name, np.int64)[by_bucket] for name in fields],
    )


register_pickle_by_value(__name__)
