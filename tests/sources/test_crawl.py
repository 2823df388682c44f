"""Tests for loading one day of crawl data."""

import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support.inspection import get_physical_plan, tuples
from tests.support.tables import DAY, MIDNIGHT, article, days, create_df, hours
from tonewire.config import resolve_bucket_url
from tonewire.plans.daily.steps import limited_trial_load, load_daily_articles
from tonewire.sources.crawl import (
    PARTITION_COLUMNS,
    day_partition_path,
    load_day,
    prepare_articles,
)
from tonewire.sources.tables import SchemaError

ROWS = [
    article(1, "Dated"),
    article(2, None, date_publish=None),
    article(2, None, date_publish=None),
    article(3, "Deutsch", language="de"),
    article(4, "Older", date_crawled=days(-1)),
]


@pytest.fixture
def folders(spark, output) -> str:
    create_df(spark, ROWS, "articles").write.partitionBy(*PARTITION_COLUMNS).parquet(
        output
    )
    return output


def test_partition_path_includes_date_and_language():
    path = day_partition_path(resolve_bucket_url("crawl"), DAY, "de")
    assert path == "s3a://crawl/date_crawled=2022-04-26/language=de/"


def test_language_is_escaped_to_prevent_path_traversal():
    assert day_partition_path("/crawl", DAY, "../*").endswith("/language=..%2F%2A/")


def test_reads_only_requested_partition(spark, folders):
    # Add a synthetic corrupt file to another partition; reading it would fail the load.
    Path(day_partition_path(folders, days(-1), "en"), "broken.parquet").write_text(
        "not Parquet"
    )

    loaded_df = load_day(spark, folders, DAY)
    assert tuples(
        loaded_df, "article_id", "text", "date_publish", "date_crawled", "language"
    ) == [
        (1, "Dated", hours(8), DAY, "en"),
        (2, None, MIDNIGHT, DAY, "en"),
        (2, None, MIDNIGHT, DAY, "en"),
    ]


def test_loaded_rows_have_requested_language(spark, folders):
    assert tuples(load_day(spark, folders, DAY, "de"), "article_id", "language") == [
        (3, "de")
    ]


def test_date_and_language_filters_are_pushed_down_for_unpartitioned_table(
    spark, sample_data
):
    plan = get_physical_plan(load_daily_articles(spark, sample_data))
    assert "EqualTo(date_crawled,2022-04-26), EqualTo(language,en)" in plan
    assert "Exchange" not in plan


def test_logs_row_and_partition_counts(spark, folders, caplog):
    with caplog.at_level(logging.INFO, "tonewire"):
        loaded_df = load_day(spark, folders, DAY, partitions=5)

    assert loaded_df.rdd.getNumPartitions() == 5
    assert (
        "Loaded 3 articles of 2022-04-26 in language 'en' into 5 partitions."
        in caplog.messages
    )


def test_missing_source_or_partition_raises(spark, folders):
    with pytest.raises(FileNotFoundError, match="There is no data at"):
        load_day(spark, f"{folders}-elsewhere", DAY)
    with pytest.raises(FileNotFoundError, match="no folder .*2022-04-01"):
        load_day(spark, folders, "2022-04-01")


def test_schema_error_lists_missing_columns(spark, output):
    create_df(spark, ROWS, "articles").drop("title", "date_publish").write.parquet(
        output
    )
    with pytest.raises(SchemaError, match="lacks the columns title, date_publish"):
        load_day(spark, output, DAY)


@pytest.mark.parametrize(("kind", "filled"), [("date", DAY), ("string", "2022-04-26")])
def test_filling_null_publish_date_preserves_column_type(spark, kind, filled):
    crawl_df = create_df(spark, [article(1, "Undated")], "articles")
    undated_df = crawl_df.withColumn("date_publish", lit(None).cast(kind))
    assert tuples(prepare_articles(undated_df), "date_publish") == [(filled,)]


@pytest.mark.parametrize("limit", [0, 7, 100_000, None])
def test_trial_load_returns_daily_rows_up_to_limit(spark, odd_data, limit):
    trial_df = limited_trial_load(spark, odd_data, limit=limit)
    daily_rows = tuples(load_daily_articles(spark, odd_data), *trial_df.columns)

    assert Counter(tuples(trial_df)) <= Counter(daily_rows)
    assert trial_df.count() == len(daily_rows[:limit])


def test_ordered_trial_load_returns_first_rows(spark, odd_data):
    ids = sorted(tuples(load_daily_articles(spark, odd_data), "article_id"))
    trial_df = limited_trial_load(spark, odd_data, limit=9, order_by=["article_id"])
    assert sorted(tuples(trial_df, "article_id")) == ids[:9]
