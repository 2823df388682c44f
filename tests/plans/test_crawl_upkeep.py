"""Tests for the output of the crawl storage and validation jobs."""

import logging
from pathlib import Path

import pytest

from tests.support.inspection import collect_records, tuples
from tests.support.tables import DAY, article, days, create_df, hours
from tonewire.plans.crawl.layout import partition_raw_crawl
from tonewire.plans.crawl.pages import upsert_pages, page_table
from tonewire.plans.crawl.validation import validate_crawl
from tonewire.sources.tables import SchemaError, read_table, get_table_path


def test_crawl_partitioning_is_lossless_and_idempotent(spark, odd_data, output):
    for _ in range(2):
        partition_raw_crawl(spark, odd_data, output=output)

    crawl = read_table(spark, odd_data, "articles")
    stored = spark.read.parquet(output)
    assert Path(output, "date_crawled=2022-04-26", "language=en").is_dir()
    assert stored.dtypes == crawl.dtypes
    assert tuples(stored) == tuples(crawl)


def test_validation_routes_full_records_to_clean_or_quarantine(
    spark, make_data, output, caplog
):
    valid = article(1, "word " * 512, date_publish=None)
    invalid = article(
        2, "?!", maintext="Body", source_domain="", date_publish=hours(24)
    )
    data_dir = make_data(articles=[valid, valid, invalid, invalid, article(3, None)])
    with caplog.at_level(logging.INFO, "tonewire"):
        validate_crawl(spark, data_dir, output=output)

    clean, quarantine = (
        collect_records(spark.read.parquet(f"{output}/verdict={verdict}"), "article_id")
        for verdict in ("clean", "quarantine")
    )
    problems = ["no_title", "no_source", "future_date"]
    assert clean == [valid | {"n_copies": 2, "problems": []}]
    assert quarantine[0] == invalid | {"n_copies": 2, "problems": problems}
    assert len(quarantine) == 2
    assert "{'future_date': 1, 'no_source': 1, 'no_title': 2}" in caplog.text


def test_validation_checks_column_types_first(spark, tmp_path):
    crawl = create_df(spark, [article(1, "Acme")], "articles")
    mistyped = crawl.withColumn("date_publish", crawl["date_publish"].cast("string"))
    mistyped.write.parquet(get_table_path(str(tmp_path), "articles"))
    with pytest.raises(
        SchemaError, match="date_publish should be timestamp but is string"
    ):
        validate_crawl(spark, str(tmp_path))


def test_upsert_of_late_or_replayed_batch_keeps_latest_record(spark, tmp_path, output):
    url = "https://news.example/story"
    null_url_row = article(9, "No address", url=None)
    newer = [
        article(2, "Tied", url=url),
        article(3, None, url=url),
        null_url_row,
        null_url_row,
    ]
    older = [article(8, "First draft", url=url, date_crawled=days(-5)), null_url_row]
    pages = page_table(spark, output)
    quarantine_path = str(tmp_path / "quarantine")

    for batch, first_crawled in ((newer, DAY), (older, days(-5)), (older, days(-5))):
        upsert_pages(create_df(spark, batch, "articles"), pages, quarantine_path)
        stored = tuples(
            pages.read(), "url", "article_id", "title", "date_crawled", "first_crawled"
        )
        assert stored == [(url, 3, None, DAY, first_crawled)]
    assert collect_records(spark.read.parquet(quarantine_path)) == [null_url_row]
