"""Base views of the result archive for reporting.

The archive has no ID column, and re-runs have appended entire days more than once, so articles
are deduplicated on all columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode

from tonewire.functions.dates import utc_date
from tonewire.functions.entries import brand_names
from tonewire.functions.tone import is_valid_score
from tonewire.sources.tables import read_table


def read_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archive rows, including duplicates."""
    return read_table(spark, data_dir, "result_archive")


def read_archive_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per article. Each task deduplicates its rows before the shuffle."""
    return read_archive_rows(spark, data_dir).distinct()


def read_scored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated articles with a score in [-1, 1]."""
    return read_archive_rows(spark, data_dir).filter(is_valid_score()).distinct()


def publish_day() -> Column:
    """Return the UTC publication date, aliased as ``day``."""
    return utc_date("date_publish").alias("day")


def explode_brands(results: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each result to one row per distinct organisation (``brand``), keeping ``columns``."""
    return results.select(explode(brand_names()).alias("brand"), *columns)
