"""Streaming join of the external entity and sentiment model outputs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, size, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tonewire.functions.annotations import chunk_entities, first_label
from tonewire.functions.entries import RESULT_ENTRIES, label_entities
from tonewire.streaming.pairing import join_streams_once
from tonewire.streaming.runtime import StreamTarget, start_append_stream

_PAIRED_SCHEMA = (
    "article_id bigint, ready_at timestamp, sentiment string,"
    f" {RESULT_ENTRIES} array<array<string>>"
)


def start_pairing(
    entity_annotations: DataFrame,
    sentiment_annotations: DataFrame,
    target: StreamTarget,
    max_gap: dt.timedelta = dt.timedelta(hours=24),
) -> StreamingQuery:
    """Start a query that appends an article's labelled entities once both annotations arrive.

    The annotation timestamps must be within ``max_gap`` of each other; arrival time and order do
    not matter. Only the timestamp and the entity names and types or the label are buffered.
    """
    event_time_micros = unix_micros("annotated_at")
    entities = entity_annotations.filter(size("ner_chunk") > 0).select(
        "article_id",
        event_time_micros.alias("tagged_at"),
        chunk_entities().alias("entities"),
    )
    labels = sentiment_annotations.select(
        "article_id",
        event_time_micros.alias("scored_at"),
        first_label().alias("sentiment"),
    )
    gap_micros = F.abs(col("tagged_at") - col("scored_at"))
    joined = join_streams_once(entities, labels).filter(
        gap_micros <= max_gap // dt.timedelta(microseconds=1)
    )
    ready_at = timestamp_micros(greatest("tagged_at", "scored_at")).alias("ready_at")
    labelled = joined.select("article_id", ready_at, "sentiment", label_entities())
    return start_append_stream(labelled, target)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by :func:`start_pairing`."""
    return spark.read.schema(_PAIRED_SCHEMA).parquet(path)
