"""Partitioning and row numbering of the crawl for the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tonewire.operators.ordering import add_row_index
from tonewire.sources.crawl import PARTITION_COLUMNS
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import overwrite_partitions
from tonewire.sources.tables import read_table


def partition_raw_crawl(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the crawl partitioned by day and language, and return per-partition counts.

    The daily job reads these partitions. Each is overwritten in full, so writing the same crawl
    again is idempotent.
    """
    target_path = output_path(spark, output)
    crawl_df = read_table(spark, data_dir, "articles")
    overwrite_partitions(crawl_df, target_path, PARTITION_COLUMNS)
    # An empty language partition value is read back as null.
    stored_df = (
        spark.read.schema(crawl_df.schema).parquet(target_path).fillna({"language": ""})
    )
    return stored_df.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_distinct("article_id").alias("n_articles"),
        count_if(col("date_publish").isNull()).alias("n_undated"),
        count_if(col("title").isNull()).alias("n_untitled"),
    )


def number_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 1-based row index ordered by crawl date and id, independent of input partitioning.

    The index has no gaps, and duplicates get consecutive values. It serves as a join key for
    results computed externally.
    """
    crawl_df = read_table(spark, data_dir, "articles").select(
        "article_id", "date_crawled", "title"
    )
    return add_row_index(crawl_df, ["date_crawled", "article_id"])
