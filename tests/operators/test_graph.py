"""Test co-occurrence counts and graph algorithms against reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.inspection import collect_records, tuples
from tests.support.tables import create_df
from tonewire.operators import sizing
from tonewire.operators.cooccurrence import TILE_NAMES, Cooccurrence
from tonewire.operators.graph import (
    find_ancestors,
    connected_components,
    shared_group_pagerank,
)
from tonewire.session import configured


@pytest.mark.parametrize(
    ("tile_names", "min_shared"), [(TILE_NAMES, 2), (3, 1), (3, 2)]
)
def test_pair_counts_are_complete_with_and_without_tiling(
    spark, tile_names, min_shared
):
    rng = random.Random(0)
    names = [f"name {i}" for i in range(30)]
    samples = [rng.sample(names, size) for size in (0, 1, 2, 3, 3, 4, 7, 7, 20, 20)]
    pair_counts = Counter(
        pair for sample in samples for pair in combinations(sorted(sample), 2)
    )

    articles = create_df(
        spark,
        [(sample, 0.5) for sample in samples],
        "names array<string>, score double",
    )
    counts_df = Cooccurrence(articles, tile_names).pair_counts(
        min_shared, F.sum("score")
    )
    assert sorted(tuples(counts_df)) == sorted(
        (*pair, n, n / 2) for pair, n in pair_counts.items() if n >= min_shared
    )


@pytest.mark.parametrize(
    "max_bytes", [sizing.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
def test_pagerank_matches_power_iteration(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", max_bytes)
    groups = [(0, 1)] * 3 + [(0, 2, 3)] + [(2, 3)] * 4 + [(4, 5)] * 2
    edges = [(0, 1, 3), (0, 2, 1), (0, 3, 1), (2, 3, 5), (4, 5, 2)]
    weights = np.zeros((6, 6))
    expected = np.full(6, 1 / 6)
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    for _ in range(7):
        expected = 0.15 / 6 + 0.85 * weights @ (expected / weights.sum(axis=0))

    memberships = [
        (group_id, node) for group_id, nodes in enumerate(groups) for node in nodes
    ]
    ranks = shared_group_pagerank(
        create_df(spark, memberships, "group int, node int"), 7, 0.85
    )
    assert [row["rank"] for row in collect_records(ranks, "node")] == pytest.approx(
        expected
    )


def test_connected_components_merge_long_chains_across_partitions(spark):
    chain = random.Random(0).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(900, 1000)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges = create_df(
            spark, [*zip(chain, chain[1:]), *star], "a int, b int"
        ).repartition(8)
        components = dict(tuples(connected_components(edges)))
    assert components == dict.fromkeys(chain, 0) | dict.fromkeys(range(900, 1001), 900)


def test_find_ancestors_handles_long_chains_and_cycles(spark):
    parents = {node: node + 1 for node in range(60)} | {
        60: 55,
        70: 70,
        71: None,
        72: 999,
    }
    expected = set()
    for start in parents:
        node = start
        while node in parents and (start, node) not in expected:
            expected.add((start, node))
            node = parents[node]

    ancestors = find_ancestors(
        create_df(spark, list(parents.items()), "node int, parent int")
    )
    assert sorted(tuples(ancestors)) == sorted(expected)
