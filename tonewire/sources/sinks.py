"""Result writers: append to an unpartitioned sink, or overwrite tables or individual partitions."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from tonewire.config import validate_count, validate_location
from tonewire.functions.entries import RESULT_ENTRIES
from tonewire.sources.crawl import PARTITION_COLUMNS, day_partition_path
from tonewire.sources.layouts import FLAT, ensure_layout, partitioned_layout
from tonewire.sources.storage import (
    exists,
    join_path,
    list_names,
    move_file,
    staging_folder,
)

log = logging.getLogger(__name__)

DATED_RESULT_SCHEMA = (
    "article_id bigint, date_crawled date, text string, source_domain string,"
    " date_publish timestamp, language string, positive double, neutral double, negative double,"
    f" score double, {RESULT_ENTRIES} array<array<string>>"
)

# File name prefix that marks a table as safe to overwrite in full.
_OVERWRITE_LAYOUT = "overwrite"


def append_to_sink(
    results: DataFrame, sink: str, files: int | None = None
) -> DataFrame:
    """Append rows to a Parquet directory and read back only the appended rows.

    ``files`` is the number of output files; by default no shuffle is performed. Files are staged
    and then moved into place, so the sink's existing files are never listed in full and several
    appends can run concurrently.

    Raises:
        LayoutError: before any write, if the sink does not have a flat layout.
    """
    spark = results.sparkSession
    if validate_count(files, "Files") is not None:
        results = results.repartition(files)
    ensure_layout(spark, validate_location(sink), FLAT)
    with staging_folder(spark, sink) as staging_dir:
        results.write.parquet(staging_dir, "append")
        file_names = [
            name
            for name in list_names(spark, staging_dir)
            if not name.startswith(("_", "."))
        ]
        for name in file_names:
            move_file(spark, join_path(staging_dir, name), join_path(sink, name))
    log.info("Appended results to %s.", sink)
    return spark.read.schema(results.schema).parquet(
        *(join_path(sink, name) for name in file_names)
    )


def create_table(
    rows: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new path, partitioned by ``partition_cols``, and read them back."""
    rows.write.parquet(validate_location(path), partitionBy=list(partition_cols))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_table(
    rows: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows``, overwriting any table from a previous call, and read them back.

    Rebalancing on ``partition_cols`` costs a shuffle, but produces one file per small partition
    while still splitting large partitions across tasks.

    Raises:
        FileExistsError: if ``path`` contains other data, such as files from an append sink.
    """
    allowed_prefixes = (
        f"{_OVERWRITE_LAYOUT}-",
        "_SUCCESS",
        "_temporary",
        *(f"{name}=" for name in partition_cols[:1]),
    )
    for name in list_names(rows.sparkSession, validate_location(path)):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"Not replacing {path}: {name} is no part of this table."
            )
    if partition_cols:
        rows = rows.hint("rebalance", *partition_cols)
    options = {
        "mapreduce.output.basename": _OVERWRITE_LAYOUT,
        "partitionOverwriteMode": "static",
    }
    rows.write.options(**options).parquet(
        path, "overwrite", partitionBy=list(partition_cols)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, base_path: str, partition_cols: Sequence[str], *metrics: Column
) -> dict[str, object]:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Spark swaps the partitions only after all new files are complete, so a failed write preserves
    the old rows. Small partitions get one file each, and skewed ones are split across tasks.

    Returns:
        The values of the aggregate ``metrics`` observed during the write, keyed by alias.

    Raises:
        LayoutError: before any write, if ``base_path`` is not partitioned by ``partition_cols``.
    """
    ensure_layout(
        rows.sparkSession,
        validate_location(base_path),
        partitioned_layout(partition_cols),
    )
    rebalanced = rows.hint("rebalance", *partition_cols)
    observation = Observation()
    if metrics:
        rebalanced = rebalanced.observe(observation, *metrics)
    writer = rebalanced.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(base_path, "overwrite", partitionBy=list(partition_cols))
    return observation.get if metrics else {}


def overwrite_day_partitions(
    results: DataFrame, sink: str, days: Sequence[dt.date], language: str
) -> dict[dt.date, int]:
    """Overwrite the partitions for ``days`` and ``language``; return each day's row count.

    ``results`` must be limited to ``days`` and ``language``. Days with no results are truncated.
    """
    count_exprs = (count_if(col("date_crawled") == day).alias(str(day)) for day in days)
    counts = overwrite_partitions(results, sink, PARTITION_COLUMNS, *count_exprs)
    for day in days:
        partition_dir = day_partition_path(sink, day, language)
        if not counts[str(day)] and exists(results.sparkSession, partition_dir):
            results.drop(*PARTITION_COLUMNS).limit(0).write.parquet(
                partition_dir, "overwrite"
            )
    return {day: counts[str(day)] for day in days}


def replace_day(
    results: DataFrame, sink: str, day: dt.date, language: str
) -> DataFrame:
    """Overwrite one day using :func:`overwrite_day_partitions` and read its rows back."""
    if not overwrite_day_partitions(results, sink, [day], language)[day]:
        return results.limit(0)
    reader = results.sparkSession.read.schema(results.schema).option("basePath", sink)
    return reader.parquet(day_partition_path(sink, day, language)).select(
        *results.columns
    )


def read_dated_results(spark: SparkSession, sink: str) -> DataFrame:
    """Read backfill or streaming results from a sink partitioned by day and language."""
    schema = StructType.fromDDL(DATED_RESULT_SCHEMA)
    return spark.read.schema(schema).parquet(sink).select(*schema.names)
