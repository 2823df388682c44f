"""Verification of near-duplicate candidate groups without an all-pairs comparison.

Members of a group are first compared with one of them, the *pivot*. This takes linear time and
resolves a duplicate cluster of any size. Only members left disconnected from the pivot (flagged
``apart``) can have undiscovered edges:

- If they do not fit in one tile, they may form another large cluster, such as the duplicates of a
  revised text. They are assigned a new pivot.
- Weighted Jaccard distance satisfies the triangle inequality, so two similar texts are about
  equally far from the pivot. Members are bucketed into *rings* by that distance, and a
  disconnected member is compared only with the rings within its search radius.

All comparisons run in tiles of bounded size.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tonewire.llm.blocks import compute_partition_count
from tonewire.llm.buffers import Texts
from tonewire.llm.documents import KEY_TYPE
from tonewire.llm.parcels import unpack_field
from tonewire.llm.weighted_minhash import ROUNDING_TOLERANCE, WeightedSets
from tonewire.operators.joins import join_skewed
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.scratch import materialize

# Members still disconnected after this many pivots are compared with each other, ring by ring.
MAX_PIVOTS = 4
RING_WIDTH = 0.05

_LINK_SCHEMA = f"document {KEY_TYPE}, linked {KEY_TYPE}"
_PIVOT_RESULT_SCHEMA = (
    f"{_LINK_SCHEMA}, apart boolean, distance double, leader {KEY_TYPE}, is_split boolean,"
    " rarity double, size bigint"
)
_RING_KEYS = ["leader", "ring"]


def verified_links(
    members: DataFrame, vectors: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return (a, b) edges with the same connected components as all similar within-group pairs.

    ``members`` is a materialized table of (leader, document, size), including the leaders.
    ``vectors`` has the ``hashes``, ``weights``, ``total`` and ``rarity`` of each ``document``.
    """
    features_df = vectors.select("document", "hashes", "weights", "total", "rarity")
    total_shingles = members.agg(F.sum("size")).first()[0] or 1
    shingles_per_tile = math.ceil(
        total_shingles
        / compute_partition_count(members.sparkSession, total_shingles, tile_shingles)
    )

    def verify_tiles(
        df: DataFrame, tile_keys: list[str], link_fn: Callable, schema: str
    ) -> DataFrame:
        tiles = join_skewed(df, features_df, ["document"]).groupBy(tile_keys)
        return tiles.applyInArrow(lambda table: link_fn(table, threshold), schema)

    members = members.withColumn("pivot", col("leader"))
    edge_dfs = []
    for iteration in range(1, MAX_PIVOTS + 1):
        pivot_tiles_df = _assign_pivot_tiles(members, shingles_per_tile)
        pivot_results_df = verify_tiles(
            pivot_tiles_df, ["leader", "tile"], _link_to_pivot, _PIVOT_RESULT_SCHEMA
        )
        pivot_results_df = materialize(pivot_results_df, "verdicts")
        edge_dfs.append(pivot_results_df.select("document", "linked"))
        if pivot_results_df.filter("is_split AND apart").isEmpty():
            break

        # Disconnected members have been compared within their own tile, but not across tiles.
        max_disconnected_size = tile_shingles if iteration < MAX_PIVOTS else math.inf
        unresolved_df = materialize(
            _get_unresolved_members(
                pivot_results_df.filter("is_split"), max_disconnected_size
            ),
            "unsettled",
        )
        probes_df = unresolved_df.filter("apart")
        targets_df = unresolved_df.filter("pivot IS NULL")
        ring_tiles_df = _assign_ring_tiles(
            probes_df, targets_df, 1 - threshold, shingles_per_tile
        )
        # Materialize the edges so that tasks reading them do not need a second Python worker.
        ring_edges_df = verify_tiles(
            ring_tiles_df, [*_RING_KEYS, "batch", "tile"], _link_probes, _LINK_SCHEMA
        )
        edge_dfs.append(materialize(ring_edges_df, "links"))
        members = unresolved_df.filter("pivot IS NOT NULL")
        if members.isEmpty():
            break
    return (
        reduce(lambda acc, df: acc.union(df), edge_dfs).toDF("a", "b").filter("a != b")
    )


def _assign_pivot_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each member to one ``tile`` of its group and replicate the pivot to all of them."""
    tile_counts_df = members.groupBy("leader").agg(
        _tile_count(tile_shingles).alias("tiles")
    )
    is_pivot = col("document") == col("pivot")
    tile_ids = when(is_pivot, _all_buckets("tiles")).otherwise(
        array(_hash_bucket("tiles"))
    )
    return join_skewed(members, tile_counts_df, ["leader"]).select(
        "leader",
        "document",
        "size",
        is_pivot.alias("is_pivot"),
        (col("tiles") > 1).alias("is_split"),
        explode(tile_ids).alias("tile"),
    )


def _get_unresolved_members(
    pivot_results_df: DataFrame, max_disconnected_size: float
) -> DataFrame:
    """Return the rows of groups with disconnected members, except those equal to the old pivot.

    If the total size of a group's disconnected members exceeds ``max_disconnected_size``, the one
    with the lowest ``rarity`` becomes their new ``pivot``.
    """
    pivot_candidate = F.min(struct("rarity", "document"))["document"]
    next_pivot = when(F.sum("size") > max_disconnected_size, pivot_candidate).alias(
        "pivot"
    )
    unresolved_groups_df = (
        pivot_results_df.filter("apart").groupBy("leader").agg(next_pivot)
    )
    members = join_skewed(
        pivot_results_df.filter("distance > 0"), unresolved_groups_df, ["leader"]
    )
    pivot = when(col("apart"), col("pivot")).alias("pivot")
    return members.select("leader", "document", "size", "apart", "distance", pivot)


def _assign_ring_tiles(
    probes_df: DataFrame, targets_df: DataFrame, radius: float, tile_shingles: int
) -> DataFrame:
    """Pair each ``batch`` of probes within ``radius`` of a ring with each ``tile`` of that ring."""

    def ring_index(offset: float) -> Column:
        return floor((col("distance") + offset) / RING_WIDTH)

    search_radius = radius + 2 * ROUNDING_TOLERANCE
    probes_df = probes_df.withColumn(
        "ring", explode(sequence(ring_index(-search_radius), ring_index(search_radius)))
    )
    targets_df = targets_df.withColumn("ring", ring_index(0))
    is_probe = col("is_probe")
    combined_df = probes_df.withColumn("is_probe", lit(True))
    combined_df = combined_df.union(targets_df.withColumn("is_probe", lit(False)))

    tile_counts_df = combined_df.groupBy(*_RING_KEYS, "is_probe").agg(
        _tile_count(tile_shingles).alias("needed")
    )
    grid_sizes_df = tile_counts_df.groupBy(_RING_KEYS).agg(
        F.max(when(is_probe, col("needed"))).alias("batches"),
        F.max(when(~is_probe, col("needed"))).alias("tiles"),
    )
    batch_ids = when(is_probe, array(_hash_bucket("batches"))).otherwise(
        _all_buckets("batches")
    )
    tile_ids = when(is_probe, _all_buckets("tiles")).otherwise(
        array(_hash_bucket("tiles"))
    )
    batched_df = join_skewed(
        combined_df, grid_sizes_df.dropna(), _RING_KEYS
    ).withColumn("batch", explode(batch_ids))
    return batched_df.select(
        *_RING_KEYS, "document", "is_probe", "batch", explode(tile_ids).alias("tile")
    )


def _tile_count(tile_shingles: int) -> Column:
    """Compute a group's tile count, allowing two texts per tile regardless of their length."""
    return ceil(least(F.sum("size") / tile_shingles, count("*") / 2))


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("document", "leader"), col(count_col))


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count_col) - 1)


def _link_to_pivot(tile: pa.Table, threshold: float) -> pa.Table:
    """Link a tile's members, using the pivot and all members dissimilar to it as probes.

    ``apart`` flags members outside the pivot's connected component within the tile.
    """
    sets = _to_weighted_sets(tile)
    pivot_index = pc.index(tile["is_pivot"], True).as_py()
    similarities = sets.similarities(pivot_index)
    similarities[pivot_index] = 1
    components = sets.link(
        [pivot_index, *np.flatnonzero(similarities < threshold - ROUNDING_TOLERANCE)],
        threshold,
    )
    passthrough_columns = {
        name: tile[name]
        for name in ("document", "leader", "is_split", "rarity", "size")
    }
    result_columns = {
        "linked": tile["document"].take(components),
        "apart": components != components[pivot_index],
        "distance": 1 - similarities,
    }
    return pa.table(passthrough_columns | result_columns)


def _link_probes(tile: pa.Table, threshold: float) -> pa.Table:
    components = _to_weighted_sets(tile).link(
        np.flatnonzero(tile["is_probe"].to_numpy()), threshold
    )
    return pa.table(
        {"document": tile["document"], "linked": tile["document"].take(components)}
    )


def _to_weighted_sets(tile: pa.Table) -> WeightedSets:
    hashes = unpack_field(tile, "hashes", np.uint64)
    weights = Texts.of(tile["weights"])
    totals = tile["total"].to_numpy()
    return WeightedSets(
        hashes, weights.data.view(np.float32), weights.bounds // 4, totals
    )


register_pickle_by_value(__name__)
