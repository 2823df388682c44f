"""Summary metrics per crawl day for monitoring the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, size

from tonewire.config import DEFAULT_ENTITY_MODEL, DEFAULT_SENTIMENT_MODEL
from tonewire.functions.tone import CLASSES
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.operators.annotate import predict_entities
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.crawl import read_english_articles, prepare_articles


def daily_run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    entity_model: str = DEFAULT_ENTITY_MODEL,
    sentiment_model: str = DEFAULT_SENTIMENT_MODEL,
    model_store: str | None = None,
) -> DataFrame:
    """Count the job's loaded rows, retained rows, entities and labels per crawl day.

    A sudden change in ``kept_share`` or in the label distribution indicates a broken crawl or
    model. Nothing is written, so this also serves as a dry run before switching models.
    """
    tagger = ENTITY_MODELS.load(spark, entity_model, model_store or data_dir)
    scorer = SENTIMENT_MODELS.load(spark, sentiment_model, model_store or data_dir)
    articles = prepare_articles(read_english_articles(spark, data_dir)).select(
        "date_crawled", "text"
    )

    counts = {
        "n_kept": F.count("*"),
        "n_entities": F.sum(size("entities")),
        **{f"n_{name}": count_if(col("sentiment") == name) for name in CLASSES},
    }
    scored = scorer.add_sentiment(
        predict_entities(repartition_small_scan(articles), tagger, drop_empty=True)
    )
    output_stats = scored.groupBy("date_crawled").agg(
        *(count.alias(name) for name, count in counts.items()),
        avg("score").alias("mean_score"),
    )
    input_counts = articles.groupBy("date_crawled").agg(F.count("*").alias("n_loaded"))
    daily_stats = input_counts.join(output_stats, "date_crawled", "left").fillna(
        0, list(counts)
    )
    return daily_stats.withColumn("kept_share", col("n_kept") / col("n_loaded"))
