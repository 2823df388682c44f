"""Data quality checks and repairs for results written by earlier runs."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    isnan,
    isnull,
    least,
    median,
    percentile,
    sequence,
    transform,
    when,
)

from tonewire.config import DEFAULT_SENTIMENT_MODEL
from tonewire.functions.entries import (
    ARCHIVE_ENTRIES,
    article_label,
    entry_name,
    entry_type,
)
from tonewire.functions.tone import CLASSES, SCORE_COLUMNS
from tonewire.models.registry import SENTIMENT_MODELS
from tonewire.operators.annotate import ARTICLE_COLUMNS, predict_sentiment
from tonewire.operators.ranking import share_of_group_total
from tonewire.sources.archive import read_archive_rows, publish_day
from tonewire.sources.scratch import materialize, output_path
from tonewire.sources.sinks import create_table

# Rounding tolerance for the consistency checks, since scores were computed in single precision.
TOLERANCE = 0.001

# Each day's volume is compared with the busy days within this many days before or after it.
NEARBY_DAYS = 28
BUSY_DAY_MEDIAN_RATIO = 0.25
MIN_BUSY_DAYS_PER_WEEK = 3
MIN_SHARE_OF_EXPECTED = 0.5
MAX_ROWS_PER_ARTICLE = 1.5


def audit_finding() -> Column:
    """Return the first score or label check that a stored row fails, or 'ok'.

    A label that is not the most probable class indicates that the scores belong to another article.
    """
    positive, neutral, negative, score = (col(name) for name in SCORE_COLUMNS)
    is_missing = greatest(*(isnull(name) | isnan(name) for name in SCORE_COLUMNS))
    is_invalid = (
        (least(*CLASSES) < 0)
        | (greatest(*CLASSES) > 1)
        | (F.abs(positive + neutral + negative - 1) > TOLERANCE)
        | (F.abs(score - (positive - negative)) > TOLERANCE)
    )
    label_prob = coalesce(
        *(when(article_label() == name, col(name)) for name in CLASSES)
    )
    return (
        when(is_missing, "missing_number")
        .when(is_invalid, "bad_number")
        .when(label_prob.isNull(), "bad_label")
        .when(label_prob < greatest(*CLASSES), "label_mismatch")
        .otherwise("ok")
    )


def archive_score_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count valid and invalid rows per day, and write the invalid rows out for re-scoring.

    Returns one row per day and :func:`audit_finding`, with its ``share`` of that day's rows.
    """
    audited_df = read_archive_rows(spark, data_dir).withColumn(
        "finding", audit_finding()
    )
    create_table(audited_df.filter(col("finding") != "ok"), output_path(spark, output))
    counts_df = audited_df.groupBy(publish_day(), "finding").agg(
        count("*").alias("n_rows")
    )
    return counts_df.withColumn("share", share_of_group_total("n_rows", "day"))


def rescore_broken_results(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DEFAULT_SENTIMENT_MODEL,
    model_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Re-score archived articles that fail the audit, and write the repaired rows.

    Entity names and types are reused, so no NER model runs. ``finding`` holds the failed check.
    """
    sentiment_model = SENTIMENT_MODELS.load(spark, model, model_store or data_dir)
    audited_df = read_archive_rows(spark, data_dir).withColumn(
        "finding", audit_finding()
    )
    invalid_df = audited_df.filter(col("finding") != "ok").distinct()

    passthrough_cols = [*ARTICLE_COLUMNS, "finding"]
    entities = transform(
        ARCHIVE_ENTRIES, lambda entry: array(entry_name(entry), entry_type(entry))
    )
    tagged_df = invalid_df.select(*passthrough_cols, entities.alias("entities"))
    rescored_df = predict_sentiment(tagged_df, sentiment_model, passthrough_cols)
    return create_table(rescored_df, output_path(spark, output))


def archive_day_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with low volume from a missed run or duplicate rows from a re-run.

    A day is *busy* if its article count is at least a quarter of the article-weighted median daily
    count. The report covers every calendar day from the first to the last busy day that falls in a
    7-day window with at least three busy days; outlier publish dates beyond that range are
    excluded. ``n_expected`` is the median count of the busy days within four weeks. It falls back
    to the overall weighted median if there are none, so outages of any length are detected.
    """
    archive_df = read_archive_rows(spark, data_dir)
    count_aggs = [F.sum("count").alias("n_rows"), count("*").alias("n_articles")]
    articles_df = archive_df.groupBy(*archive_df.columns).count()
    daily_df = materialize(articles_df.groupBy(publish_day()).agg(*count_aggs), "days")
    weighted_median = (
        daily_df.agg(percentile("n_articles", 0.5, col("n_articles"))).first()[0] or 0.0
    )
    busy_days_df = daily_df.filter(
        col("n_articles") >= BUSY_DAY_MEDIAN_RATIO * weighted_median
    )

    def group_by_sliding_window(start_offset: int, end_offset: int) -> GroupedData:
        window_day = explode(
            sequence(date_add("day", start_offset), date_add("day", end_offset))
        )
        return busy_days_df.withColumn("nearby", window_day).groupBy("nearby")

    weeks_df = group_by_sliding_window(0, 6).agg(count("*"), F.min("day"), F.max("day"))
    active_weeks_df = weeks_df.toDF("week", "n", "first", "last").filter(
        col("n") >= MIN_BUSY_DAYS_PER_WEEK
    )
    date_range_df = active_weeks_df.agg(
        sequence(F.min("first"), F.max("last")).alias("days")
    )
    medians_df = group_by_sliding_window(-NEARBY_DAYS, NEARBY_DAYS).agg(
        median("n_articles")
    )
    volume_df = (
        date_range_df.select(explode("days").alias("day"))
        .join(daily_df, "day", "left")
        .join(medians_df.toDF("day", "n_expected"), "day", "left")
        .fillna({"n_rows": 0, "n_articles": 0, "n_expected": weighted_median})
    )
    article_count = col("n_articles")
    status = (
        when(article_count < MIN_SHARE_OF_EXPECTED * col("n_expected"), "thin")
        .when(col("n_rows") > MAX_ROWS_PER_ARTICLE * article_count, "repeated")
        .otherwise("ok")
    )
    return volume_df.withColumn("status", status)
