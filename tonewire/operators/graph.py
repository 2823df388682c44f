"""Graph algorithms implemented as iterative joins and aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from tonewire.operators.joins import join_broadcast_if_small, join_skewed
from tonewire.operators.sizing import measure_size
from tonewire.operators.union_find import flatten_links
from tonewire.sources.scratch import IterationCheckpoint, materialize

ITERATIONS_PER_CHECKPOINT = 5
JUMPS_PER_PASS = 4


def shared_group_pagerank(
    members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return PageRank as (node, strength, rank), weighting edges by the number of shared groups.

    ``members`` has a (group, node) row for each member of a group of two or more. Edges are never
    materialized: a node's inflow from a group is the sum of all members' contributions minus its
    own, so the cost is linear in the row count. Ranks start uniform and always sum to 1. Inflows
    are partially aggregated before the shuffle, so hub nodes cause no skew.
    """
    window = Window.partitionBy("group")
    df = materialize(
        members.withColumn("others", count("*").over(window) - 1), "members"
    )
    strength = F.sum("others").alias("strength")
    nodes = df.groupBy("node").agg(strength, lit(1.0).alias("rank"))
    size = measure_size(nodes)
    if size.fits_broadcast:
        # Repartition once so that all iterations up to a checkpoint reuse the same shuffle.
        df = df.repartition("group")

    rank = ((1 - damping) + damping * F.sum("inflow")).alias("rank")
    checkpoint = IterationCheckpoint("ranks")
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            nodes = checkpoint.advance(nodes)
        contributions = nodes.select(
            "node", (col("rank") / col("strength")).alias("share")
        )
        joined = join_broadcast_if_small(df, contributions, "node", "left", size)
        inflows = joined.withColumn(
            "inflow", F.sum("share").over(window) - col("share")
        )
        nodes = inflows.groupBy("node").agg(strength, rank)
    return nodes.withColumn("rank", col("rank") / max(size.rows, 1))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for (a, b) edges; a component's id is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in the longest path length.
    Each task also applies path compression to its local links, which saves most iterations.
    """
    links = edges.select(col("a").alias("node"), col("b").alias("parent"))
    checkpoint = IterationCheckpoint("links")
    while True:
        links = checkpoint.advance(links.mapInArrow(flatten_links, links.schema))
        with_roots = links.union(links.select("parent", "parent"))
        labels = with_roots.groupBy("node").agg(
            F.min("parent").alias("component"), F.max("parent").alias("rival")
        )
        if labels.filter(col("component") != col("rival")).isEmpty():
            return labels.drop("rival")
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the smallest among its parent and the parent's parents."""
    min_parents = links.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("lowest")
    )
    joined = join_skewed(
        links.withColumnRenamed("parent", "via"), min_parents, ["via"], "left"
    )
    return joined.select("node", coalesce("lowest", "via").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its smallest parent."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_skewed(links, min_parents, ["node"])
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return (node, ancestor), the reflexive transitive closure of the (node, parent) rows.

    The input has one row per node. A path ends at a null or unknown parent, or on a cycle.
    Each iteration concatenates known paths (pointer jumping), so their length grows geometrically.
    """
    next_unvisited = when(~array_contains("chain", col("next")), col("next"))
    paths = parents.select(
        "node", array("node").alias("chain"), col("parent").alias("next")
    )
    checkpoint = IterationCheckpoint("chains")
    while True:
        known_paths = paths.toDF("next", "continuation", "after")
        for _ in range(JUMPS_PER_PASS):
            extended_path = coalesce(array_union("chain", "continuation"), "chain")
            paths = paths.join(known_paths, "next", "left").select(
                "node", extended_path.alias("chain"), col("after").alias("next")
            )
        paths = checkpoint.advance(paths.withColumn("next", next_unvisited))
        if paths.filter(col("next").isNotNull()).isEmpty():
            return paths.select("node", explode("chain").alias("ancestor"))
