"""Tests for upserts into Parquet-backed tables."""

import pytest
from pyspark.sql import functions as F

from tests.support.inspection import get_parquet_mtimes, tuples
from tests.support.tables import create_df
from tonewire.sources.merge_table import MergeTable, latest_version_by

SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_merge_inserts_new_keys_and_updates_existing_keys(spark, output):
    table = MergeTable(spark, output, latest_version_by(["key"]), fan_in=2)
    expected = {}
    for version, keys in enumerate(["ab", "bc", "", "a", "d"]):
        changes = dict.fromkeys(keys, version)
        table.merge(create_df(spark, list(changes.items()), SCHEMA))
        expected |= changes
        assert tuples(table.read()) == sorted(expected.items())


def test_repeated_merges_compact_without_modifying_existing_files(spark, output):
    mtimes = {}
    for _ in range(10):
        table = MergeTable(spark, output, add_up, fan_in=3)
        table.merge(create_df(spark, [("a", 1)], SCHEMA))
        assert mtimes.items() <= get_parquet_mtimes(output).items()
        mtimes = get_parquet_mtimes(output)

    assert tuples(table.read()) == [("a", 10)]
    assert len(table.superseded_folders()) == 8


def test_replaying_a_version_is_idempotent(spark, output):
    for version in (0, 0, 1, 1):
        MergeTable(spark, output, add_up).merge(
            create_df(spark, [("a", 1)], SCHEMA), version
        )
    assert tuples(MergeTable(spark, output, add_up).read()) == [("a", 2)]


def test_stale_version_is_rejected_without_modifying_table(spark, output):
    table = MergeTable(spark, output, add_up)
    table.merge(create_df(spark, [("a", 1)], SCHEMA), version=5)
    with pytest.raises(ValueError, match="Got version 0 .* which is at 5"):
        table.merge(create_df(spark, [("a", 1)], SCHEMA), version=0)
    assert tuples(table.read()) == [("a", 1)]


def test_uncommitted_merge_preserves_previous_state(spark, output):
    table = MergeTable(spark, output, add_up)
    changes_df = create_df(spark, [("a", 10)], SCHEMA)
    table.merge(create_df(spark, [("a", 1)], SCHEMA))
    uncommitted_dir = f"{output}/000000000001-0-abc"
    changes_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).save(uncommitted_dir)
    assert tuples(table.read()) == [("a", 1)]
    assert table.superseded_folders() == []

    table.merge(changes_df)
    assert tuples(table.read()) == [("a", 11)]
    assert table.superseded_folders() == [uncommitted_dir]


def test_read_before_first_merge_raises(spark, output):
    table = MergeTable(spark, output, add_up)
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="Nothing has been merged"):
        table.read()


def test_compacted_table_is_plain_parquet_and_accepts_further_merges(spark, output):
    table = MergeTable(spark, output, add_up, fan_in=3, keys=["key"])
    for keys in (["a", "b"], ["b", None]):
        table.merge(create_df(spark, [(key, 1) for key in keys], SCHEMA))
    compacted_dir = table.compact()
    assert tuples(spark.read.parquet(compacted_dir), "key", "n") == [
        ("a", 1),
        ("b", 2),
        (None, 1),
    ]
    assert table.compact() == compacted_dir and len(table.superseded_folders()) == 2

    for n_merges in range(1, 5):
        table.merge(create_df(spark, [("c", 1), (None, 1)], SCHEMA))
        assert tuples(table.read()) == [
            ("a", 1),
            ("b", 2),
            ("c", n_merges),
            (None, 1 + n_merges),
        ]
