"""Deduplication. Crawl and model output rows with the same ``article_id`` are exact duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tonewire.operators.bloom import split_by_bloom_filter


def deduplicate_articles(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``article_id`` and ``columns``, keeping one row per article.

    Duplicates are dropped map-side before the shuffle. The result is partitioned by article, so
    downstream joins and aggregations on that key need no further shuffle.
    """
    return df.select("article_id", *columns).dropDuplicates(["article_id"])


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return one row per article, with ``n_copies``. Intended for wide rows with few duplicates.

    The ids are counted first, so only rows that may have duplicates are shuffled.
    """
    duplicate_ids = df.groupBy("article_id").count().filter(col("count") > 1)
    candidates, unique_rows = split_by_bloom_filter(df, duplicate_ids, ["article_id"])
    deduplicated = candidates.groupBy(*df.columns).agg(count("*").alias("n_copies"))
    return deduplicated.union(unique_rows.withColumn("n_copies", lit(1)))


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Stateful operators do no partial aggregation before their shuffle, so a burst of duplicates
    would otherwise all go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["article_id"].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``article_id``, no matter how late the duplicates arrive."""
    return deduplicate_within_batches(stream).dropDuplicates(["article_id"])
