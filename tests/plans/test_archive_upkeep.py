"""Tests for the output of the archive compaction, publishing and repair jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support.inspection import get_parquet_mtimes, tuples
from tests.support.tables import days, create_df, hours, stored_result
from tonewire.plans.archive.audit import (
    archive_day_health,
    archive_score_audit,
    rescore_broken_results,
)
from tonewire.plans.archive.upkeep import (
    compact_result_archive,
    flatten_entity_mentions,
    count_daily_sink_volume,
)
from tonewire.sources.archive import read_archive_articles
from tonewire.sources.tables import get_table_path

VALID_RESULT = stored_result("Acme wins", "Acme")
# The label is positive, but the scores belong to a different, negative headline.
SWAPPED_RESULT = stored_result(
    "Borl wins", "Borl", positive=0.125, negative=0.625, score=-0.5
)


def test_compaction_is_idempotent_and_does_not_modify_source(spark, odd_data, tmp_path):
    source_mtimes = get_parquet_mtimes(odd_data)
    compacted_path = get_table_path(str(tmp_path), "result_archive")
    for _ in range(2):
        compact_result_archive(spark, odd_data, output=str(tmp_path))

    articles = read_archive_articles(spark, odd_data)
    assert repr(tuples(spark.read.parquet(compacted_path), *articles.columns)) == repr(
        tuples(articles)
    )
    assert Path(compacted_path, "month=1969-12-01").is_dir()
    assert get_parquet_mtimes(odd_data) == source_mtimes

    recompaction_stats = compact_result_archive(spark, str(tmp_path))
    assert recompaction_stats.filter(col("rows_before") != col("rows_after")).isEmpty()
    with pytest.raises(ValueError, match="onto itself"):
        compact_result_archive(spark, str(tmp_path), output=tmp_path.as_uri())


def test_publishing_mentions_overwrites_previous_output(spark, make_data, output):
    for rows in ([VALID_RESULT], [SWAPPED_RESULT, SWAPPED_RESULT]):
        flatten_entity_mentions(spark, make_data(result_archive=rows), output=output)
    published = spark.read.parquet(get_table_path(output, "entity_mentions"))
    assert tuples(published, "entity") == [("Borl",)]


def test_audit_quarantines_invalid_rows_with_their_finding(spark, make_data, output):
    rows = [
        VALID_RESULT,
        SWAPPED_RESULT,
        VALID_RESULT | {"score": None},
        VALID_RESULT | {"positive": 62.5},
    ]
    archive_score_audit(spark, make_data(result_archive=rows), output=output)
    assert tuples(spark.read.parquet(output), "text", "finding") == [
        ("Acme wins", "bad_number"),
        ("Acme wins", "missing_number"),
        ("Borl wins", "label_mismatch"),
    ]


def test_rescored_rows_pass_the_audit(spark, make_data, tmp_path):
    data_dir = make_data(
        result_archive=[VALID_RESULT, SWAPPED_RESULT, SWAPPED_RESULT],
        lexicon=[("wins", 2.0)],
    )
    rescore_broken_results(
        spark, data_dir, output=get_table_path(str(tmp_path), "result_archive")
    )
    assert tuples(archive_score_audit(spark, str(tmp_path)), "finding", "n_rows") == [
        ("ok", 1)
    ]


def test_day_health_flags_missing_and_duplicated_days_but_not_boundary_days(
    spark, make_data
):
    run_days = [0, 1, 2, 4, 5, 5, 6]
    rows = [
        stored_result(f"Story {i}", date_publish=hours(24 * day))
        for day in run_days
        for i in range(10)
    ]
    health = archive_day_health(spark, make_data(result_archive=rows))
    expected = ["ok", "ok", "ok", "thin", "ok", "repeated", "ok"]
    assert tuples(health, "day", "status") == [
        (days(offset), status) for offset, status in enumerate(expected)
    ]


def test_day_health_flags_every_outage_day_regardless_of_outage_length(
    spark, make_data
):
    outages = {10: 1, 20: 4, 30: 7, 45: 14, 70: 70}
    outage_days = {
        start + offset for start, length in outages.items() for offset in range(length)
    }
    counts = {day: 4 for day in range(145) if day not in outage_days} | {
        50: 1,
        -400: 1,
        -19_000: 30,
    }
    rows = [
        stored_result(f"Story {i}", date_publish=hours(24 * day))
        for day, count in counts.items()
        for i in range(count)
    ]
    assert sorted(
        tuples(archive_day_health(spark, make_data(result_archive=rows)))
    ) == [
        (
            days(day),
            counts.get(day, 0),
            counts.get(day, 0),
            4.0,
            "thin" if day in outage_days else "ok",
        )
        for day in range(145)
    ]


def test_sink_volume_counts_duplicates_and_all_non_null_scores(spark):
    rows = [
        VALID_RESULT,
        VALID_RESULT,
        stored_result("Two", "Acme", "Borl", score=None),
    ]
    rows.append(stored_result("None", score=50.0, date_publish=hours(24)))
    volume = count_daily_sink_volume(create_df(spark, rows, "result_archive"))
    assert tuples(volume) == [(days(0), 3, 2, 4), (days(1), 1, 1, 0)]
