"""Change tracking for pages across repeated fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from tonewire.functions.tone import majority_label
from tonewire.models.lexicon import Lexicon
from tonewire.operators.ordering import with_previous_row
from tonewire.sources.crawl import read_english_articles
from tonewire.sources.merge_table import MergeTable
from tonewire.sources.sinks import append_to_sink
from tonewire.sources.storage import exists

FETCH_ORDER = ("date_crawled", "article_id")
PAGE_COLUMNS = ("article_id", "title", "source_domain", "date_publish", "date_crawled")


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch and first crawl date for each URL.

    Max and min are unaffected by row order and duplicates, and support map-side aggregation.
    """
    latest_fetch = max_by(struct(*PAGE_COLUMNS), struct(*FETCH_ORDER)).alias("newest")
    pages_df = fetches.groupBy("url").agg(
        latest_fetch, F.min("first_crawled").alias("first_crawled")
    )
    return pages_df.select("url", "newest.*", "first_crawled")


def page_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the table that stores each URL's latest fetch and first crawl date."""
    return MergeTable(spark, path, _get_latest_fetches, keys=["url"])


def upsert_pages(
    batch_df: DataFrame, target_table: MergeTable, quarantine_path: str
) -> None:
    """Upsert a batch of crawled rows into the page table.

    Rows with a null URL are deduplicated and appended to ``quarantine_path``. Batches may arrive
    late or be replayed: an older fetch never replaces a newer one.
    """
    spark = batch_df.sparkSession
    null_url_df = batch_df.filter(col("url").isNull()).distinct()
    if exists(spark, quarantine_path):
        quarantined_df = spark.read.schema("article_id bigint").parquet(quarantine_path)
        null_url_df = null_url_df.join(quarantined_df, "article_id", "left_anti")
    append_to_sink(null_url_df, quarantine_path)

    valid_df = batch_df.filter(col("url").isNotNull())
    target_table.merge(
        _get_latest_fetches(valid_df.withColumn("first_crawled", col("date_crawled")))
    )


def headline_revision_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headline changes between consecutive fetches of a page, and compare their sentiment.

    Each URL's English fetches are ordered by crawl date, then id. The old and new titles are both
    labelled using the lexicon.
    """
    english_df = read_english_articles(spark, data_dir)
    fetches_df = english_df.select("url", "title", *FETCH_ORDER).filter(
        col("url").isNotNull() & col("title").isNotNull()
    )
    history_df = with_previous_row(
        fetches_df, "url", FETCH_ORDER, ["article_id", "title"]
    )
    revisions_df = history_df.filter(col("title") != col("previous.title")).select(
        "article_id",
        "url",
        col("previous.article_id").alias("previous_id"),
        col("previous.title").alias("old_title"),
        col("title").alias("new_title"),
    )

    lexicon = Lexicon.load(spark, data_dir)
    label = majority_label(col("p"), col("n"))
    for version in ("old", "new"):
        word_counts_df = lexicon.with_word_counts(revisions_df, f"{version}_title")
        revisions_df = word_counts_df.withColumn(f"{version}_sentiment", label).drop(
            "p", "n"
        )
    return revisions_df.withColumn(
        "tone_changed", col("old_sentiment") != col("new_sentiment")
    )
