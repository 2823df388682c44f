"""Brand sentiment time series.

A brand here is an organisation's name as spelled in the headlines. Articles are aggregated by brand
and day before any window function, so even high-volume brands have only one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    row_number,
    signum,
    sqrt,
    try_divide,
    unix_date,
)

from tonewire.functions.entries import article_label
from tonewire.functions.tone import CLASSES, valid_score
from tonewire.sources.archive import (
    read_archive_articles,
    explode_brands,
    publish_day,
    read_scored_articles,
)

BASELINE_DAYS = 28
MIN_BASELINE_ARTICLES = 5
MIN_BASELINE_STDDEV = 0.001


def _aggregate_daily_brand_scores(
    spark: SparkSession, data_dir: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the scored article count ``n`` and score sum ``total`` per brand and day."""
    scores_df = explode_brands(
        read_scored_articles(spark, data_dir), publish_day(), "score"
    )
    common_aggs = [count("*").alias("n"), F.sum("score").alias("total")]
    daily_df = scores_df.groupBy("brand", "day").agg(*common_aggs, *extra_aggs)
    return daily_df.withColumn("day_number", unix_date("day"))


def _brand_day_window() -> WindowSpec:
    return Window.partitionBy("brand").orderBy("day_number")


def brand_daily_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's articles per day and label, and average their valid scores.

    This is the base time series for downstream consumers. An article with an empty or malformed
    label is included in ``n_articles`` but not in any per-class count.
    """
    articles_df = explode_brands(
        read_archive_articles(spark, data_dir),
        publish_day(),
        article_label().alias("label"),
        "score",
    )
    return articles_df.groupBy("brand", "day").agg(
        count("*").alias("n_articles"),
        *(count_if(col("label") == label).alias(f"n_{label}") for label in CLASSES),
        avg(valid_score()).alias("mean_score"),
    )


def brand_rolling_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's rolling mean sentiment over the last 7 and 28 calendar days.

    Articles are weighted equally. Returns one row for each day on which the brand has an article.
    ``previous_day`` is the previous such day, regardless of the gap.
    """
    rolling_cols = []
    for days in (7, 28):
        window = _brand_day_window().rangeBetween(1 - days, 0)
        n = F.sum("n").over(window)
        rolling_cols += [
            n.alias(f"n_{days}d"),
            (F.sum("total").over(window) / n).alias(f"mean_{days}d"),
        ]
    previous_day = lag("day").over(_brand_day_window()).alias("previous_day")
    return _aggregate_daily_brand_scores(spark, data_dir).select(
        "brand", "day", *rolling_cols, previous_day
    )


def brand_tone_shocks(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.0
) -> DataFrame:
    """Flag anomalies in each brand's daily sentiment against a baseline of the previous 28 days.

    ``z`` is the day's deviation in standard errors. Days whose baseline has too few articles or
    too little variance are excluded.
    """
    sum_of_squares = F.sum(col("score") * col("score")).alias("squares")
    baseline_window = _brand_day_window().rangeBetween(-BASELINE_DAYS, -1)
    baseline_sums = {
        f"base_{name}": F.sum(name).over(baseline_window)
        for name in ("n", "total", "squares")
    }
    daily_df = _aggregate_daily_brand_scores(
        spark, data_dir, sum_of_squares
    ).withColumns(baseline_sums)

    base_n = col("base_n")
    base_total = col("base_total")
    variance = try_divide(
        col("base_squares") - base_total * base_total / base_n, base_n - 1
    )
    stats_df = daily_df.filter(base_n >= MIN_BASELINE_ARTICLES).select(
        "brand",
        "day",
        col("n").alias("n_articles"),
        (col("total") / col("n")).alias("mean_score"),
        "base_n",
        (base_total / base_n).alias("base_mean"),
        sqrt(greatest(variance, lit(0.0))).alias("base_sd"),
    )
    z_score = (
        (col("mean_score") - col("base_mean")) * sqrt("n_articles") / col("base_sd")
    )
    z_scores_df = stats_df.filter(col("base_sd") > MIN_BASELINE_STDDEV).withColumn(
        "z", z_score
    )
    return z_scores_df.withColumn("is_shock", F.abs("z") >= threshold)


def brand_negative_streaks(
    spark: SparkSession, data_dir: str, *, min_days: int = 2
) -> DataFrame:
    """Find each brand's streaks of consecutive days with more negative than positive articles."""
    daily_df = _aggregate_daily_brand_scores(
        spark, data_dir, F.sum(signum("score")).alias("balance")
    )
    # Gaps and islands: day number minus row number is constant across consecutive negative days.
    streak_id = col("day_number") - row_number().over(_brand_day_window())
    streaks_df = (
        daily_df.filter(col("balance") < 0)
        .withColumn("spell", streak_id)
        .groupBy("brand", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.sum("n").alias("n_articles"),
            (F.sum("total") / F.sum("n")).alias("mean_score"),
        )
    )
    return streaks_df.filter(col("n_days") >= min_days).drop("spell")
