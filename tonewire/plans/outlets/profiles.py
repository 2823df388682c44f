"""Per-outlet metrics. A null ``source_domain`` is treated as a separate outlet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    percentile_approx,
    size,
    try_divide,
    when,
)

from tonewire.functions.dates import utc_date
from tonewire.functions.tone import is_valid_score
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.archive import read_archive_rows
from tonewire.sources.crawl import read_english_articles
from tonewire.sources.tables import read_table

SCORE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of each outlet's approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def outlet_tone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outlet's headlines that mention an entity and summarise their sentiment.

    ``net_tone`` is the positive share minus the negative share of English headlines with an entity.
    """
    titles = read_english_articles(spark, data_dir).select(
        "article_id", "source_domain", "title"
    )
    matched = Gazetteer.load(spark, data_dir).with_matches(
        repartition_small_scan(titles), "title"
    )
    word_counts = Lexicon.load(spark, data_dir).with_word_counts(matched, "title")
    balance = when(size("matches") > 0, col("p") - col("n")).alias("balance")
    outlets = (
        word_counts.select("article_id", "source_domain", balance)
        .distinct()
        .groupBy("source_domain")
        .agg(
            count("*").alias("n_articles"),
            count("balance").alias("n_with_entity"),
            count_if(col("balance") > 0).alias("n_positive"),
            count_if(col("balance") < 0).alias("n_negative"),
        )
    )
    net_tone = try_divide(col("n_positive") - col("n_negative"), "n_with_entity")
    return outlets.withColumn("net_tone", net_tone)


def outlet_crawl_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay in days between publication and crawl for each outlet.

    This indicates how safely missing publish dates can be imputed from the crawl date. The
    quantiles are exact and are computed from a histogram with one row per outlet and delay.
    """
    delay = col("delay")
    delay_days = datediff("date_crawled", utc_date("date_publish")).alias("delay")
    histogram = (
        read_table(spark, data_dir, "articles")
        .groupBy("source_domain", delay_days)
        .agg(count_distinct("article_id").alias("n"))
    )

    def count_articles_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def quantile(numerator: int, denominator: int) -> Column:
        reaches_quantile = denominator * col("rank") >= numerator * col("n_delays")
        return F.min(when((delay >= 0) & reaches_quantile, delay))

    outlet_window = Window.partitionBy("source_domain")
    ranked = histogram.withColumns(
        {
            "rank": count_articles_if(delay >= 0).over(outlet_window.orderBy("delay")),
            "n_delays": count_articles_if(delay >= 0).over(outlet_window),
        }
    )
    return ranked.groupBy("source_domain").agg(
        F.sum("n").alias("n_articles"),
        count_articles_if(delay.isNull()).alias("n_undated"),
        count_articles_if(delay < 0).alias("n_future"),
        quantile(1, 2).alias("median_delay"),
        quantile(9, 10).alias("p90_delay"),
        quantile(1, 1).alias("max_delay"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per outlet for setting alert thresholds.

    Each quantile is an observed score of that outlet. Duplicate rows are included.
    """
    approx_quantiles = percentile_approx(
        "score", list(SCORE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    outlets = (
        read_archive_rows(spark, data_dir)
        .filter(is_valid_score())
        .groupBy("source_domain")
        .agg(count("*").alias("n_rows"), approx_quantiles.alias("quantiles"))
    )
    quantiles = (
        col("quantiles")[i].alias(name) for i, name in enumerate(SCORE_QUANTILES)
    )
    return outlets.select("source_domain", "n_rows", *quantiles)
