"""Tests for appending to sinks and overwriting tables and partitions."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import format_string, lit, raise_error

from tests.support.inspection import get_parquet_mtimes, tuples
from tests.support.tables import DAY, days, create_df
from tonewire.sources import sinks
from tonewire.sources.crawl import day_partition_path
from tonewire.sources.sinks import (
    append_to_sink,
    create_table,
    overwrite_day_partitions,
    overwrite_table,
)

DATED_SCHEMA = "article_id bigint, date_crawled date, language string"


@pytest.fixture
def dated_sink(spark, output) -> str:
    english_df = create_df(spark, [(1, DAY, "en"), (2, days(-1), "en")], DATED_SCHEMA)
    overwrite_day_partitions(english_df, output, [DAY, days(-1)], "en")
    overwrite_day_partitions(
        create_df(spark, [(3, DAY, "de")], DATED_SCHEMA), output, [DAY], "de"
    )
    return output


def test_append_returns_new_rows_and_preserves_existing_files(spark, output):
    spark.range(2).write.parquet(output)
    mtimes_before = get_parquet_mtimes(output)

    assert tuples(append_to_sink(spark.range(1, 3), output)) == [(1,), (2,)]
    assert tuples(spark.read.parquet(output)) == [(0,), (1,), (1,), (2,)]
    assert mtimes_before.items() <= get_parquet_mtimes(output).items()


def test_append_writes_requested_number_of_files(spark, output):
    append_to_sink(spark.range(100), output, files=3)
    assert len(get_parquet_mtimes(output)) == 3


def test_append_does_not_list_sink_and_cleans_up_on_failure(spark, output, monkeypatch):
    append_to_sink(spark.range(1), output)
    list_names_spy = Mock(wraps=sinks.list_names)
    paths_before = sorted(Path(output).iterdir())
    monkeypatch.setattr(sinks, "list_names", list_names_spy)

    failing_col = (
        raise_error(format_string("task %d lost", "id")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="task 0 lost"):
        append_to_sink(spark.range(1, numPartitions=1).select(failing_col), output)
    assert sorted(Path(output).iterdir()) == paths_before
    assert len(append_to_sink(spark.range(1), output, files=1).inputFiles()) == 1
    assert output not in [call.args[1] for call in list_names_spy.call_args_list]


def test_sink_path_must_be_a_string(spark, tmp_path):
    with pytest.raises(TypeError, match="not a string"):
        append_to_sink(spark.range(1), tmp_path)


@pytest.mark.parametrize("folders", [[], ["date_crawled"]])
def test_overwritten_table_contains_only_new_rows(spark, output, folders):
    overwrite_table(create_df(spark, [(1, DAY, "en")], DATED_SCHEMA), output, folders)
    overwrite_table(
        create_df(spark, [(2, days(-1), "en")], DATED_SCHEMA), output, folders
    )
    assert tuples(spark.read.parquet(output), "article_id") == [(2,)]


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")

    with pytest.raises(FileExistsError, match="notes.txt"):
        overwrite_table(spark.range(1), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        create_table(spark.range(1), str(tmp_path))
    assert notes.read_text() == "keep me"


def test_refuses_to_overwrite_append_sink(spark, output):
    append_to_sink(spark.range(1), output)
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(5), output)
    assert tuples(spark.read.parquet(output)) == [(0,)]


@pytest.mark.parametrize("new_ids", [[4, 5], []])
def test_partition_overwrite_preserves_other_days_and_languages(
    spark, dated_sink, new_ids
):
    day_dir = Path(day_partition_path(dated_sink, DAY, "en"))
    other_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(dated_sink).items()
        if path.parent != day_dir
    }
    df = create_df(spark, [(key, DAY, "en") for key in new_ids], DATED_SCHEMA)

    assert overwrite_day_partitions(df, dated_sink, [DAY], "en") == {DAY: len(new_ids)}
    stored_ids = tuples(spark.read.parquet(dated_sink), "article_id")
    assert stored_ids == [(key,) for key in (2, 3, *new_ids)]
    assert other_mtimes.items() <= get_parquet_mtimes(dated_sink).items()


def test_failed_partition_overwrite_preserves_existing_rows(spark, dated_sink):
    mtimes_before = get_parquet_mtimes(dated_sink)
    failing_df = spark.range(1).select(
        raise_error(format_string("task %d lost", "id"))
        .cast("long")
        .alias("article_id"),
        lit(DAY).alias("date_crawled"),
        lit("en").alias("language"),
    )
    with pytest.raises(Exception, match="task 0 lost"):
        overwrite_day_partitions(failing_df, dated_sink, [DAY], "en")
    assert get_parquet_mtimes(dated_sink) == mtimes_before
