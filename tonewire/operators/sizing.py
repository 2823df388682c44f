"""DataFrame size checks for broadcast, collect and repartition decisions."""

import math
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct, to_json, when

from tonewire.sources.storage import get_parquet_file_stats

MAX_BROADCAST_BYTES = 64 << 20
MAX_DICTIONARY_BYTES = 16 << 20

_TYPICAL_ROW_BYTES = 512

# Spark's defaults for the maximum row group size on write and the minimum split size on read.
ROW_GROUP_BYTES = 128 << 20
MIN_SPLIT_BYTES = 4 << 20

MIN_TASK_BYTES = 256 << 10


def _row_bytes() -> Column:
    return octet_length(to_json(struct("*")))


class DataFrameSize(NamedTuple):
    """The measured size of a DataFrame."""

    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the data is small enough to broadcast."""
        return self.bytes <= MAX_BROADCAST_BYTES


def measure_size(df: DataFrame) -> DataFrameSize:
    """Count rows and bytes in one pass, without collecting the rows to the driver."""
    row_count, total_bytes = df.agg(count("*"), F.sum(_row_bytes())).first()
    return DataFrameSize(row_count, total_bytes or 0)


def collect_if_small(lookup_df: DataFrame, max_rows: int) -> pa.StructArray | None:
    """Collect a lookup table, or return None if it exceeds the row or total byte limit.

    The size check fetches at most ``max_rows + 1`` rows, and only the byte count of wide rows.
    """
    sized_df = lookup_df.withColumn("row_bytes", _row_bytes())
    is_small_row = col("row_bytes") <= _TYPICAL_ROW_BYTES
    masked_cols = {name: when(is_small_row, col(name)) for name in lookup_df.columns}
    table = sized_df.withColumns(masked_cols).limit(max_rows + 1).toArrow()
    row_sizes = table["row_bytes"].to_numpy()
    if len(table) > max_rows or row_sizes.sum() > MAX_DICTIONARY_BYTES:
        return None
    if (row_sizes > _TYPICAL_ROW_BYTES).any():
        table = lookup_df.toArrow()
    columns = [table[name].combine_chunks() for name in lookup_df.columns]
    return pa.StructArray.from_arrays(columns, lookup_df.columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan with few row groups to parallelize expensive per-row work.

    Spark cannot split a row group, so such a scan would use only a few cores. Input that already
    uses at least half of the cores is never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    if num_tasks <= 2 * max(
        1, size_bytes // ROW_GROUP_BYTES
    ) or num_tasks <= 2 * _estimate_nonempty_tasks(df):
        return df
    return df.repartition(num_tasks)


def _estimate_nonempty_tasks(df: DataFrame) -> float:
    """Estimate a scan's non-empty task count from its first file; infinity if it has no files."""
    files = df.inputFiles()
    if not files:
        return math.inf
    file_bytes, num_row_groups = get_parquet_file_stats(
        df.sparkSession, unquote(files[0])
    )
    return len(files) * min(num_row_groups, math.ceil(file_bytes / MIN_SPLIT_BYTES))
