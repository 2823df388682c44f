"""Brand coverage over time, updated incrementally as results arrive in the sink.

The stream maintains one aggregate per brand and pane (a six-hour tumbling window). Sliding windows
and bursts can both be derived exactly from the panes, so a late row updates a single stored row,
and even the most covered brand has only four rows per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tonewire.functions.tone import valid_score
from tonewire.sources.archive import explode_brands
from tonewire.sources.merge_table import MergeTable
from tonewire.streaming.runtime import StreamTarget, start_merge_stream

PANE_HOURS = 6
WINDOW_HOURS = 24

_MICROS_PER_HOUR = 3_600_000_000
_SUM_COLUMNS = ("n_rows", "n_scored", "n_negative", "score_total")


def _build_summary_aggregations() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.min("worst_score").alias("worst_score"),
        F.min("first_publish").alias("first_publish"),
        F.max("last_publish").alias("last_publish"),
    ]


def pane_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of aggregates keyed by ``brand`` and ``pane`` (the pane's start time)."""

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("brand", "pane").agg(*_build_summary_aggregations())

    return MergeTable(spark, path, merge_aggregates)


def start_brand_panes(results: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that updates :func:`pane_table`. Input rows are not deduplicated."""

    def to_partial_aggregates(batch_df: DataFrame) -> DataFrame:
        score = col("score")
        return batch_df.select(
            "brand",
            F.window("date_publish", f"{PANE_HOURS} hours")["start"].alias("pane"),
            lit(1).alias("n_rows"),
            score.isNotNull().cast("int").alias("n_scored"),
            when(score < 0, 1).otherwise(0).alias("n_negative"),
            score.alias("score_total"),
            score.alias("worst_score"),
            col("date_publish").alias("first_publish"),
            col("date_publish").alias("last_publish"),
        )

    mentions = explode_brands(results, "date_publish", valid_score().alias("score"))
    table = pane_table(results.sparkSession, target.output)
    return start_merge_stream(mentions, to_partial_aggregates, table, target)


def aggregate_brand_windows(panes: DataFrame) -> DataFrame:
    """Aggregate each brand's scored rows and sentiment over 24-hour windows sliding by 6 hours."""
    window = F.window("pane", f"{WINDOW_HOURS} hours", f"{PANE_HOURS} hours")
    window_stats = (
        panes.filter(col("n_scored") > 0)
        .groupBy("brand", window)
        .agg(
            F.sum("n_scored").alias("n_rows"),
            F.sum("n_negative").alias("n_negative"),
            (F.sum("score_total") / F.sum("n_scored")).alias("mean_score"),
        )
    )
    bounds = (
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    )
    return window_stats.select("brand", *bounds, "n_rows", "n_negative", "mean_score")


def detect_coverage_bursts(
    panes: DataFrame, max_gap_hours: int = PANE_HOURS
) -> DataFrame:
    """Sessionize each brand's coverage into bursts, split at gaps over ``max_gap_hours``."""
    if max_gap_hours < PANE_HOURS:
        raise ValueError(
            f"Gaps shorter than a pane of {PANE_HOURS} hours cannot be seen."
        )
    brand_window = Window.partitionBy("brand").orderBy("pane")
    gap_micros = unix_micros("first_publish") - unix_micros(
        lag("last_publish").over(brand_window)
    )
    flagged = panes.withColumn(
        "after_quiet", gap_micros > max_gap_hours * _MICROS_PER_HOUR
    )
    sessionized = flagged.withColumn(
        "burst", count_if("after_quiet").over(brand_window)
    )
    bursts = sessionized.groupBy("brand", "burst").agg(*_build_summary_aggregations())
    return bursts.select(
        "brand", "first_publish", "last_publish", "n_rows", "worst_score"
    )
