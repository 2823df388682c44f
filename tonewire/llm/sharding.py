"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Splitters come from exact counts rather than sampling: each pass counts the bytes below a set of
probe keys, then refines the probes wherever a splitter is still too far from its target. These
passes read only keys and sizes. The documents themselves are shuffled once.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    expr,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tonewire.llm.documents import temp_column_name, text_or_empty
from tonewire.sources.scratch import materialize

# A sort key is a text hash followed by an id hash, so duplicate texts sort next to each other.
TEXT_BITS, ID_BITS = 42, 21

MAX_PARTS = 1 << 17
MAX_PROBES = 1 << 18
MAX_BITS_PER_PASS = 11


class Splitter(NamedTuple):
    """A partition's inclusive upper bound key and the exact cumulative row count at that key."""

    key: int
    rows: int


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes, with cumulative totals below them."""

    lowest: int
    highest: int
    bytes: int
    rows: int
    bytes_below: int = 0
    rows_below: int = 0


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot`` (0-based consecutive index in the shard).

    A row's size is the UTF-8 length of its text plus one, so null and empty texts count as one
    byte. Each shard boundary deviates from its target by at most ``tolerance`` of a shard or half
    the largest row, whichever is greater. Duplicate texts share a shard unless that would violate
    this bound, so large duplicate groups are split. Rows are ordered pseudo-randomly by ``seed``;
    ties are broken by id, nulls last, and duplicate rows get adjacent slots. Small or empty inputs
    leave shards empty. Other columns pass through unless an output column has the same name.

    Each shard is split into enough partitions for the sort to use all shuffle partitions. The
    splitters' row counts give the slot offset of each partition.
    """
    if not 0 < num_shards <= MAX_PARTS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_PARTS}.")
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_per_shard = min(
        math.ceil(shuffle_partitions / num_shards), MAX_PARTS // num_shards
    )

    key_col = temp_column_name("key")
    partition_col = temp_column_name("part")
    size = octet_length(text_or_empty()).cast("bigint") + 1
    keyed_df = docs.withColumns({key_col: _sort_key(seed), "size": size})
    sizes_df = materialize(keyed_df.select(col(key_col).alias("key"), "size"), "sizes")
    splitters = find_splitters(sizes_df, num_shards, parts_per_shard, tolerance)

    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = (
        offset - row_offsets[i - i % parts_per_shard]
        for i, offset in enumerate(row_offsets)
    )
    window = Window.partitionBy(partition_col).orderBy(
        key_col, asc_nulls_last("doc_id"), "text"
    )
    shard_columns = {
        "shard": (col(partition_col) / parts_per_shard).cast("int"),
        "slot": get(_bigint_array(slot_offsets), partition_col)
        + row_number().over(window)
        - 1,
    }
    assigned_df = keyed_df.withColumn(
        partition_col, _partition_index(col(key_col), splitters)
    )
    return (
        assigned_df.repartitionById(num_shards * parts_per_shard, partition_col)
        .withColumns(shard_columns)
        .drop(key_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`shard_documents` output to a new path as Parquet, partitioned by ``shard``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    sizes_df: DataFrame, num_shards: int, parts_per_shard: int, tolerance: float
) -> list[Splitter]:
    """Return sorted splitters for ``num_shards * parts_per_shard`` ranges of (key, size) rows.

    Each pass collects at most ``MAX_PROBES`` counts. Shard boundaries are computed separately, so
    they do not depend on ``parts_per_shard``.
    """
    *totals, max_size = sizes_df.agg(*_bin_aggregates(), F.max("size")).first()
    if max_size is None:
        return [Splitter(0, 0)] * (num_shards * parts_per_shard - 1)
    root_bin = _HistogramBin(*totals)

    def compute_splitters(num_ranges: int, indices: Iterable[int]) -> list[Splitter]:
        targets = [index * root_bin.bytes // num_ranges for index in indices]
        max_error = max(tolerance * root_bin.bytes / num_ranges, max_size / 2)
        return _refine_splitters(sizes_df, root_bin, targets, max_error)

    last_splitter = Splitter(root_bin.highest, root_bin.rows)
    shard_bounds = [
        Splitter(-1, 0),
        *compute_splitters(num_shards, range(1, num_shards)),
        last_splitter,
    ]
    inner_splitters = iter(
        compute_splitters(
            num_shards * parts_per_shard,
            (i for i in range(num_shards * parts_per_shard) if i % parts_per_shard),
        )
    )
    splitters = []
    for low, high in zip(shard_bounds, shard_bounds[1:]):
        splitters += [
            *(
                min(max(next(inner_splitters), low), high)
                for _ in range(parts_per_shard - 1)
            ),
            high,
        ]
    return splitters[:-1]


def _refine_splitters(
    sizes_df: DataFrame, root_bin: _HistogramBin, targets: list[int], max_error: float
) -> list[Splitter]:
    """Find a splitter within ``max_error`` bytes of each target cumulative byte count."""
    splitters, bins, shift = [], [root_bin], TEXT_BITS + ID_BITS
    while True:
        pending_targets, bins_to_split = [], {}
        byte_offsets = [hist_bin.bytes_below for hist_bin in bins]
        for target in targets:
            hist_bin = bins[bisect_right(byte_offsets, target) - 1]
            lower_error = target - hist_bin.bytes_below
            upper_error = hist_bin.bytes_below + hist_bin.bytes - target
            if (
                min(lower_error, upper_error) > max_error
                and hist_bin.lowest < hist_bin.highest
            ):
                pending_targets.append(target)
                bins_to_split[hist_bin.lowest >> shift] = hist_bin
            elif lower_error <= upper_error:
                splitters.append(Splitter(hist_bin.lowest - 1, hist_bin.rows_below))
            else:
                splitters.append(
                    Splitter(hist_bin.highest, hist_bin.rows_below + hist_bin.rows)
                )
        if not pending_targets:
            return sorted(splitters)

        pass_bits = min(
            (MAX_PROBES // len(bins_to_split)).bit_length() - 1, MAX_BITS_PER_PASS
        )
        max_range_bits = max(
            (hist_bin.lowest ^ hist_bin.highest).bit_length()
            for hist_bin in bins_to_split.values()
        )
        # Try all boundaries between distinct texts before splitting a group of duplicates.
        next_shift = max(
            max_range_bits - pass_bits, ID_BITS if max_range_bits > ID_BITS else 0
        )
        targets, bins, shift = (
            pending_targets,
            _compute_histogram(sizes_df, bins_to_split, shift, next_shift),
            next_shift,
        )


def _compute_histogram(
    sizes_df: DataFrame,
    parent_bins: dict[int, _HistogramBin],
    shift: int,
    next_shift: int,
) -> list[_HistogramBin]:
    """Split bins of ``2 ** shift`` keys into sorted, non-empty bins of ``2 ** next_shift`` keys."""
    filtered_df = sizes_df.filter(
        f"shiftright(key, {shift}) IN ({_format_bigint_literals(parent_bins)})"
    )
    bin_stats = (
        filtered_df.groupBy(shiftright("key", next_shift))
        .agg(*_bin_aggregates())
        .collect()
    )
    running_totals = {
        prefix: (hist_bin.bytes_below, hist_bin.rows_below)
        for prefix, hist_bin in parent_bins.items()
    }
    bins = []
    for _, min_key, max_key, num_bytes, num_rows in sorted(bin_stats):
        hist_bin = _HistogramBin(
            min_key, max_key, num_bytes, num_rows, *running_totals[min_key >> shift]
        )
        running_totals[min_key >> shift] = (
            hist_bin.bytes_below + num_bytes,
            hist_bin.rows_below + num_rows,
        )
        bins.append(hist_bin)
    return bins


def _bin_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), F.count("*")]


def _sort_key(seed: int) -> Column:
    text_hash = shiftrightunsigned(xxhash64(lit(seed), text_or_empty()), 64 - TEXT_BITS)
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - ID_BITS)
    return shiftleft(text_hash, ID_BITS).bitwiseOR(id_hash)


def _partition_index(key: Column, splitters: list[Splitter]) -> Column:
    """Count the splitters below ``key`` using binary search."""
    splitter_keys = _bigint_array(splitter.key for splitter in splitters)
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length() + 1))]

    def advance(count: Column, step: Column) -> Column:
        return when(get(splitter_keys, count + step - 1) < key, count + step).otherwise(
            count
        )

    return aggregate(lit(steps), lit(0), advance)


def _bigint_array(values: Iterable[int]) -> Column:
    return expr(f"array({_format_bigint_literals(values)})").cast("array<bigint>")


def _format_bigint_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in values)
