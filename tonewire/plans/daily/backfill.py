"""Resumable backfill of the daily job over a range of crawl dates."""

import datetime as dt
import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewire.config import DateLike, JobConfig, validate_count, resolve_crawl_date
from tonewire.operators.annotate import analyse_articles, dated_columns
from tonewire.operators.sizing import repartition_small_scan
from tonewire.plans.daily.job import load_models
from tonewire.sources.crawl import prepare_articles, read_crawl
from tonewire.sources.sinks import overwrite_day_partitions
from tonewire.sources.storage import exists, join_path

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "date_crawled date, language string, n_rows bigint"


def backfill(
    spark: SparkSession,
    config: JobConfig,
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
    days_per_step: int = 16,
) -> dict[dt.date, int]:
    """Process pending crawl days in the range, writing to the sink's day and language partitions.

    Each step writes a batch of days in one Spark job and then records them as finished. After an
    interruption, a new run skips finished days and overwrites any partial output for the others.
    Either end of the range may be open. ``config.date`` is ignored.

    Returns:
        The result row count for each day completed by this run.
    """
    validate_count(days_per_step, "Days per step")
    if config.limit is not None:
        raise ValueError(
            "A backfill takes no limit, since it records days as finished."
        )
    start_date, end_date = (
        None if day is None else resolve_crawl_date(day)
        for day in (first_day, last_day)
    )
    if start_date and end_date and start_date > end_date:
        raise ValueError("The first day is after the last day.")
    models = load_models(spark, config)

    crawl_df = read_crawl(spark, config.source).filter(
        col("language") == config.language
    )
    if start_date:
        crawl_df = crawl_df.filter(col("date_crawled") >= start_date)
    if end_date:
        crawl_df = crawl_df.filter(col("date_crawled") <= end_date)
    articles_df = prepare_articles(crawl_df)
    passthrough_cols = dated_columns(articles_df)

    pending_days = _get_pending_days(crawl_df, config)
    counts_by_day = {}
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        batch_df = articles_df.filter(col("date_crawled").isin(batch_days)).select(
            *passthrough_cols
        )
        batch_df = (
            batch_df.repartition(config.partitions)
            if config.partitions
            else repartition_small_scan(batch_df)
        )
        results_df = analyse_articles(batch_df, *models, passthrough_cols)
        batch_counts = overwrite_day_partitions(
            results_df, config.sink, batch_days, config.language
        )
        _record_finished(spark, config, batch_counts)
        counts_by_day |= batch_counts
    return counts_by_day


def finished_days(spark: SparkSession, sink: str) -> DataFrame:
    """Return (date_crawled, language, n_rows) for each day already backfilled into a sink."""
    if not exists(spark, _progress_path(sink)):
        return _build_progress_rows(spark, {}, "")
    return spark.read.schema(_PROGRESS_SCHEMA).parquet(_progress_path(sink))


def _progress_path(sink: str) -> str:
    # The underscore prefix hides the progress table from readers of the sink.
    return join_path(sink, "_backfill", "finished_days")


def _build_progress_rows(
    spark: SparkSession, counts: dict[dt.date, int], language: str
) -> DataFrame:
    columns = {
        "date_crawled": pa.array(list(counts), pa.date32()),
        "language": pa.array([language] * len(counts), pa.string()),
        "n_rows": pa.array(list(counts.values()), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _record_finished(
    spark: SparkSession, config: JobConfig, counts: dict[dt.date, int]
) -> None:
    progress_df = _build_progress_rows(spark, counts, config.language)
    progress_df.coalesce(1).write.parquet(_progress_path(config.sink), "append")
    log.info(
        "Finished %s to %s with %d rows.",
        min(counts),
        max(counts),
        sum(counts.values()),
    )


def _get_pending_days(crawl_df: DataFrame, config: JobConfig) -> list[dt.date]:
    progress_df = finished_days(crawl_df.sparkSession, config.sink)
    completed_days = _collect_crawl_days(
        progress_df.filter(col("language") == config.language)
    )
    return _collect_crawl_days(
        crawl_df.filter(~col("date_crawled").isin(completed_days))
    )


def _collect_crawl_days(rows: DataFrame) -> list[dt.date]:
    return sorted(day for (day,) in rows.select("date_crawled").distinct().collect())
