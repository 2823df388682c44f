"""Compaction and flattening of the append-only sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, posexplode

from tonewire.functions.dates import utc_month
from tonewire.functions.entries import (
    ARCHIVE_ENTRIES,
    entry_label,
    entry_name,
    entry_type,
)
from tonewire.sources.archive import (
    read_archive_articles,
    read_archive_rows,
    publish_day,
)
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import overwrite_table
from tonewire.sources.storage import is_same_path
from tonewire.sources.tables import get_table_path


def count_daily_sink_volume(results_df: DataFrame) -> DataFrame:
    """Count a sink's rows, non-null scores and entity entries per publish date."""
    return results_df.groupBy(publish_day()).agg(
        count("*").alias("n_rows"),
        count("score").alias("n_scored"),
        F.sum(array_size(ARCHIVE_ENTRIES)).alias("n_entries"),
    )


def compact_result_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a deduplicated archive copy partitioned by month, and return before/after counts.

    Each run overwrites the ``result_archive`` table in the data directory ``output``. The source
    archive is not modified.
    """
    target_path = get_table_path(output_path(spark, output), "result_archive")
    if is_same_path(spark, target_path, get_table_path(data_dir, "result_archive")):
        raise ValueError("An archive cannot be compacted onto itself.")

    month = utc_month("date_publish").alias("month")
    articles_df = read_archive_articles(spark, data_dir).select("*", month)
    compacted_df = overwrite_table(articles_df, target_path, ["month"])
    before_df = (
        read_archive_rows(spark, data_dir)
        .groupBy(month)
        .agg(count("*").alias("rows_before"))
    )
    after_df = compacted_df.groupBy("month").agg(
        count("*").alias("rows_after"),
        F.sum(array_size(ARCHIVE_ENTRIES)).alias("entries_after"),
    )
    return before_df.join(after_df, "month")


def flatten_entity_mentions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the nested results as a flat table with one row per mention.

    Archive rows are deduplicated first. ``position`` is the entry's 0-based array index. Each run
    overwrites the ``entity_mentions`` table in the data directory ``output``.
    """
    entries_df = read_archive_articles(spark, data_dir).select(
        "*", posexplode(ARCHIVE_ENTRIES).alias("position", "entry")
    )
    mentions_df = entries_df.select(
        "text",
        "source_domain",
        "date_publish",
        "position",
        entry_name("entry").alias("entity"),
        entry_type("entry").alias("entity_type"),
        entry_label("entry").alias("sentiment"),
        "score",
    )
    return overwrite_table(
        mentions_df, get_table_path(output_path(spark, output), "entity_mentions")
    )
