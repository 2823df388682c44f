"""Helpers for reading file streams and starting queries with exactly-once output."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewire.config import validate_count, validate_location
from tonewire.session import configured
from tonewire.sources.layouts import MERGED, STREAM_LOG, ensure_layout
from tonewire.sources.merge_table import MergeTable
from tonewire.sources.storage import (
    first_visible_name,
    join_path,
    read_text_file,
    write_text_file_atomically,
)
from tonewire.sources.tables import SCHEMAS

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Without watermarks, state grows with the data. Unless the session sets its own provider, these
# defaults keep state on disk, checkpoint only changelogs, and use one store per join, not four.
STATE_STORE_DEFAULTS = {
    STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Marker file written to both the output and checkpoint directories, with the same stream ID.
STREAM_ID_FILE = "_stream_id"


class CheckpointMismatchError(ValueError):
    """Raised when the output and checkpoint directories do not belong to the same stream."""


@dataclass(frozen=True)
class StreamTarget:
    """Output, checkpoint and trigger settings for a streaming query.

    Attributes:
        output: the output directory.
        progress: the checkpoint directory for offsets and state, on shared storage. A query
            restarted with the same directories resumes where it stopped. The output and
            checkpoint directories are only valid as a pair.
        interval: the trigger interval, such as ``"1 minute"``. If unset, the query processes all
            available data and then stops.
        partitions: the number of shuffle and state partitions; defaults to the session setting.
            Spark fixes it on the first run, so choose it for the eventual state size.
    """

    output: str
    progress: str
    interval: str | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        validate_location(self.output)
        validate_location(self.progress)
        validate_count(self.partitions, "Partitions")


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if validate_count(max_files_per_trigger, "Files per batch") is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(validate_location(input_dir))


def start_append_stream(df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append a stream's rows to a Parquet sink."""
    writer = df.writeStream.format("parquet").option("path", target.output)
    return _start_query(df.sparkSession, writer, target, STREAM_LOG)


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: StreamTarget,
    layout: str,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``write_batch``, which must be idempotent."""
    return _start_query(
        df.sparkSession, df.writeStream.foreachBatch(write_batch), target, layout
    )


def start_merge_stream(
    df: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    table: MergeTable,
    target: StreamTarget,
) -> StreamingQuery:
    """Transform each micro-batch, reduce it to one row per key and merge it into ``table``.

    Running totals are stored only in the table and are available from ``read`` after every batch.
    A streaming aggregation without a watermark would have to duplicate them in its state store.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(table.fold(transform_batch(batch_df)), version=batch_id)

    return start_foreach_batch(df, merge_batch, target, MERGED)


def _bind_output_to_checkpoint(spark: SparkSession, target: StreamTarget) -> None:
    """Check that the output and checkpoint share a stream ID, writing one on the first run.

    Batch IDs restart at 0 with a new checkpoint, so new batches would be mistaken for replays.
    """
    checkpoint_marker = join_path(target.progress, STREAM_ID_FILE)
    output_marker = join_path(target.output, STREAM_ID_FILE)
    checkpoint_id = read_text_file(spark, checkpoint_marker)
    output_id = read_text_file(spark, output_marker)
    has_offsets = (
        first_visible_name(spark, join_path(target.progress, "offsets")) is not None
    )
    has_output = first_visible_name(spark, target.output) is not None
    if (has_output and not has_offsets) or (
        checkpoint_id != output_id and (output_id or has_offsets)
    ):
        raise CheckpointMismatchError(
            f"{target.output} was not written by the stream whose progress is in {target.progress}."
            " Go on with both of a stream's folders, or start with two new ones."
        )
    if checkpoint_id is None:
        write_text_file_atomically(
            spark, checkpoint_marker, checkpoint_id := uuid.uuid4().hex
        )
    if output_id is None:
        write_text_file_atomically(spark, output_marker, checkpoint_id)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, target: StreamTarget, layout: str
) -> StreamingQuery:
    ensure_layout(spark, target.output, layout)
    _bind_output_to_checkpoint(spark, target)
    conf_overrides = {}
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        conf_overrides = {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_DEFAULTS.items()
        }
    if target.partitions is not None:
        conf_overrides["spark.sql.shuffle.partitions"] = str(target.partitions)

    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    # A query copies the session config on start, so the overrides can be reverted afterwards.
    with configured(spark, conf_overrides):
        return (
            writer.option("checkpointLocation", target.progress)
            .trigger(**trigger)
            .start()
        )
