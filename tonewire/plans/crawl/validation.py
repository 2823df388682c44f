"""Crawl validation and quarantine of invalid articles."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, size, when

from tonewire.functions.dates import utc_date
from tonewire.functions.text import (
    MODEL_TOKEN_LIMIT,
    TOKEN_PATTERN,
    exceeds_token_limit,
)
from tonewire.operators.copies import deduplicate_with_counts
from tonewire.sources.scratch import output_path
from tonewire.sources.sinks import create_table
from tonewire.sources.tables import read_validated_table

log = logging.getLogger(__name__)


def failed_article_checks() -> Column:
    """Return the names of the checks that a crawled row fails. A null publish date is allowed."""
    checks = {
        "no_title": col("title").isNull() | ~col("title").rlike(TOKEN_PATTERN),
        "too_long": exceeds_token_limit("title", MODEL_TOKEN_LIMIT),
        "no_source": col("source_domain").isNull() | (col("source_domain") == ""),
        "future_date": utc_date("date_publish") > col("date_crawled"),
    }
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def validate_crawl(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate articles, returning each one's occurrence count and failed checks.

    Full article rows are written to the ``verdict=clean`` or ``verdict=quarantine`` partition
    under ``output``. The failure count for each check is logged.
    """
    articles_df = deduplicate_with_counts(
        read_validated_table(spark, data_dir, "articles")
    )
    is_valid = size("problems") == 0
    validated_df = articles_df.withColumn(
        "problems", failed_article_checks()
    ).withColumn("verdict", when(is_valid, "clean").otherwise("quarantine"))
    stored_df = create_table(validated_df, output_path(spark, output), ["verdict"])

    counts_df = (
        stored_df.select(explode("problems").alias("problem"))
        .groupBy("problem")
        .count()
    )
    log.info("Articles per problem: %s", dict(sorted(counts_df.collect())))
    return stored_df.select(
        "article_id", "n_copies", "problems", is_valid.alias("valid")
    )
