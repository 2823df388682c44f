"""Prevent writers with incompatible directory layouts from sharing a sink.

Spark ignores standalone files next to partition directories or a streaming metadata log, and
rejects inconsistent partition depths. Mixing layouts would silently lose rows, so each sink
records its layout in a marker file.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonewire.sources.storage import (
    exists,
    first_visible_name,
    join_path,
    read_text_file,
    write_text_file_atomically,
)

LAYOUT_FILE = "_layout"
FLAT = "loose files"
STREAM_LOG = "files in a stream's log"
MERGED = "merged changes"


class LayoutError(ValueError):
    """Raised when a sink already uses a different layout."""


def partitioned_layout(partition_columns: Sequence[str]) -> str:
    """Return the layout identifier for a table partitioned by the given columns."""
    return f"folders by {', '.join(partition_columns)}" if partition_columns else FLAT


def ensure_layout(spark: SparkSession, sink: str, layout: str) -> None:
    """Record the sink's layout, or raise :class:`LayoutError` on a mismatch. Call before writing."""
    marker_path = join_path(sink, LAYOUT_FILE)
    recorded_layout = read_text_file(spark, marker_path)
    current_layout = recorded_layout or _infer_layout(spark, sink) or layout
    if current_layout != layout:
        raise LayoutError(f"{sink} holds {current_layout}, so it cannot take {layout}.")
    if not recorded_layout:
        write_text_file_atomically(spark, marker_path, layout)


def _infer_layout(spark: SparkSession, sink: str) -> str | None:
    """Infer the layout of a sink with no marker by following one path. Return None if empty."""
    if exists(spark, join_path(sink, "_spark_metadata")):
        return STREAM_LOG
    partition_columns, current_dir = [], sink
    while (name := first_visible_name(spark, current_dir)) and "=" in name:
        partition_columns.append(name.partition("=")[0])
        current_dir = join_path(current_dir, name)
    if (
        name
        and not partition_columns
        and exists(spark, join_path(sink, name, "_SUCCESS"))
    ):
        return MERGED
    return partitioned_layout(partition_columns) if name or partition_columns else None
