"""Tests for size measurement and size-based collection and repartitioning."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from tests.support.inspection import get_physical_plan
from tests.support.tables import create_text_df
from tonewire.operators.sizing import (
    MAX_DICTIONARY_BYTES,
    collect_if_small,
    measure_size,
    repartition_small_scan,
)


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert len(collect_if_small(spark.range(5), 5)) == 5
    assert collect_if_small(spark.range(6), 5) is None
    oversized_df = spark.range(2).selectExpr(
        f"repeat('x', {MAX_DICTIONARY_BYTES // 2} + int(id)) AS text"
    )
    assert collect_if_small(oversized_df, 5) is None


def test_measure_size_counts_all_text_bytes(spark):
    size = measure_size(create_text_df(spark, ["é" * 500, None]))
    assert size.rows == 2 and 1000 < size.bytes < 1100
    assert measure_size(spark.range(0)) == (0, 0)


@pytest.mark.parametrize(
    ("n_rows", "n_row_groups", "is_shuffled"),
    [(1000, 1, False), (3_000_000, 1, True), (3_000_000, 10, False)],
)
def test_scan_is_repartitioned_only_if_most_cores_would_be_idle(
    spark, tmp_path, monkeypatch, n_rows, n_row_groups, is_shuffled
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    path = str(tmp_path / "with space.parquet")
    random_table = pa.table({"noise": np.random.default_rng(0).random(n_rows)})
    pq.write_table(random_table, path, row_group_size=n_rows // n_row_groups)

    assert (
        "Exchange"
        in get_physical_plan(repartition_small_scan(spark.read.parquet(path)))
    ) == is_shuffled
