"""Read the news crawl, either partitioned as ``date_crawled=YYYY-MM-DD/language=xx`` or flat."""

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from tonewire.config import (
    DEFAULT_LANGUAGE,
    DateLike,
    validate_count,
    validate_location,
    validate_string,
    resolve_crawl_date,
)
from tonewire.functions.dates import utc_midnight
from tonewire.sources.scratch import materialize
from tonewire.sources.storage import exists, list_names, partition_path
from tonewire.sources.tables import SchemaError, read_with_inferred_schema, read_table

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("date_crawled", "language")
REQUIRED_COLUMNS = ("title", "source_domain", "date_publish", *PARTITION_COLUMNS)


def day_partition_path(root: str, day: dt.date, language: str) -> str:
    """Return the partition directory for a crawl day and language."""
    return partition_path(root, date_crawled=day, language=language) + "/"


def has_day_partitions(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains any ``date_crawled`` partition directories."""
    return any(name.startswith("date_crawled=") for name in list_names(spark, root))


def read_crawl(spark: SparkSession, source: str) -> DataFrame:
    """Read all days and languages. Filters on either column prune partitions or row groups."""
    return _require_columns(
        read_with_inferred_schema(spark, validate_location(source)), source
    )


def read_crawl_day(
    spark: SparkSession, source: str, day: dt.date, language: str
) -> DataFrame:
    """Read one day in one language without listing or opening files in other partitions."""
    partition_dir = day_partition_path(validate_location(source), day, language)
    if exists(spark, partition_dir):
        partition_values = {"date_crawled": lit(day), "language": lit(language)}
        return _require_columns(
            spark.read.parquet(partition_dir).withColumns(partition_values),
            partition_dir,
        )
    if has_day_partitions(spark, source):
        raise FileNotFoundError(f"The crawl has no folder {partition_dir}.")
    predicate = (col("date_crawled") == day) & (col("language") == language)
    return read_crawl(spark, source).filter(predicate)


def _require_columns(crawl: DataFrame, path: str) -> DataFrame:
    missing = [column for column in REQUIRED_COLUMNS if column not in crawl.columns]
    if missing:
        raise SchemaError(
            f"The crawl at {path} lacks the columns {', '.join(missing)}."
        )
    return crawl


def publish_time(crawl: DataFrame) -> Column:
    """Return ``date_publish``, falling back to the start of the crawl day in the same data type."""
    data_type = crawl.schema["date_publish"].dataType
    if isinstance(data_type, TimestampType):
        return coalesce("date_publish", utc_midnight("date_crawled"))
    return coalesce("date_publish", col("date_crawled").cast(data_type))


def prepare_articles(crawl: DataFrame) -> DataFrame:
    """Prepare model input by filling null publish dates and renaming ``title`` to ``text``."""
    return crawl.withColumn("date_publish", publish_time(crawl)).withColumnRenamed(
        "title", "text"
    )


def read_prepared_day(
    spark: SparkSession,
    source: str,
    date: DateLike | None = None,
    language: str = DEFAULT_LANGUAGE,
    limit: int | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Read and prepare one crawl day (yesterday by default), for jobs that count rows themselves.

    With a ``limit``, the selected rows are materialized so that downstream steps and retried
    tasks all see the same rows. If ``order_by`` is given, rows are sorted before the limit is
    applied, which makes trial runs reproducible.
    """
    day = resolve_crawl_date(date)
    validate_string(language, "Language")
    validate_count(limit, "Limit", minimum=0)

    articles = prepare_articles(read_crawl_day(spark, source, day, language))
    if limit is None:
        return articles
    candidates = articles.orderBy(*order_by) if order_by else articles
    return materialize(candidates.limit(limit), "trial_articles")


def log_load(day: dt.date, language: str, n_rows: int, n_partitions: int) -> None:
    """Log the row and partition counts of a loaded crawl day."""
    message = "Loaded %d articles of %s in language %r into %d partitions."
    log.info(message, n_rows, day, language, n_partitions)


def load_day(
    spark: SparkSession,
    source: str,
    date: DateLike | None = None,
    language: str = DEFAULT_LANGUAGE,
    partitions: int | None = None,
    limit: int | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call :func:`read_prepared_day` and log the row count. The count scans no text columns."""
    day = resolve_crawl_date(date)
    validate_count(partitions, "Partitions")
    articles = read_prepared_day(spark, source, day, language, limit, order_by)
    n_rows, n_input_partitions = (
        _with_partition_id(articles).agg(*_row_and_partition_counts()).first()
    )
    log_load(day, language, n_rows, partitions or n_input_partitions)
    return articles if partitions is None else articles.repartition(partitions)


@contextmanager
def logged_load(
    articles: DataFrame, day: dt.date, language: str
) -> Iterator[DataFrame]:
    """Yield ``articles``, then log the counts observed during the write inside the block."""
    observation = Observation()
    yield _with_partition_id(articles).observe(
        observation, *_row_and_partition_counts()
    ).drop("task")
    try:
        counts = observation.get
    except Py4JJavaError:
        counts = {}
    # Spark discards observed metrics if a downstream stage is empty, so fall back to recounting.
    log_load(
        day,
        language,
        **(
            counts
            or _with_partition_id(articles)
            .agg(*_row_and_partition_counts())
            .first()
            .asDict()
        ),
    )


def _with_partition_id(articles: DataFrame) -> DataFrame:
    return articles.withColumn("task", spark_partition_id())


def _row_and_partition_counts() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        zeroifnull(F.max("task") + 1).alias("n_partitions"),
    ]


def read_english_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the English rows of the ``articles`` table in ``data_dir``, including duplicates."""
    return read_table(spark, data_dir, "articles").filter(col("language") == "en")
