"""Tests for checkpointing intermediate results to shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support.inspection import get_parquet_mtimes, get_physical_plan, tuples
from tonewire.session import configured
from tonewire.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    IterationCheckpoint,
    materialize,
    get_checkpoint_dir,
)


def session_without_shared_folder(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.fixture
def shared(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR_CONF: str(tmp_path)}):
            yield tmp_path


def test_materialized_dataframe_is_read_from_checkpoint_dir(spark, shared):
    materialized_df = materialize(
        spark.range(3).select((col("id") * 2).alias("even")), "evens"
    )

    assert tuples(materialized_df) == [(0,), (2,), (4,)]
    assert len(get_parquet_mtimes(shared)) == len(materialized_df.inputFiles()) > 0
    assert "Range" not in get_physical_plan(materialized_df)


def test_checkpoint_keeps_only_latest_iteration_and_preserves_other_tables(
    spark, shared
):
    df = initial_df = materialize(spark.range(3), "start")
    checkpoint = IterationCheckpoint("doubled")
    for _ in range(3):
        df = checkpoint.advance(df.withColumn("id", col("id") * 2))

    assert len(get_parquet_mtimes(shared)) == len(initial_df.inputFiles()) + len(
        df.inputFiles()
    )
    assert sorted(tuples(df)) == [(0,), (8,), (16,)]
    assert tuples(initial_df) == [(0,), (1,), (2,)]


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpoint = IterationCheckpoint("numbers")
    df = checkpoint.advance(spark.range(3))
    with pytest.raises(Exception, match="broken pass"):
        checkpoint.advance(df.filter(raise_error("broken pass").isNull()))
    assert tuples(df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(session_without_shared_folder(master))


def test_local_session_falls_back_to_local_disk():
    assert get_checkpoint_dir(session_without_shared_folder("local[2]")).startswith(
        "file://"
    )
