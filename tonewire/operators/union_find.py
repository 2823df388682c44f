"""Partition-local union-find step for connected components."""

from collections.abc import Iterator

import pyarrow as pa

from tonewire.operators.shipping import register_pickle_by_value

MAX_NODES_IN_MEMORY = 1_000_000


def flatten_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite (node, parent) edges to point to the smallest node in each local component."""
    parents, schema = {}, None
    for batch in batches:
        schema = batch.schema
        for node, parent in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(
                (_find_root(parents, node), _find_root(parents, parent))
            )
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= MAX_NODES_IN_MEMORY:
            yield _links_to_roots(parents, schema)
            parents = {}
    if parents:
        yield _links_to_roots(parents, schema)


def _find_root(parents: dict, node: object) -> object:
    path = []
    while node in parents:
        path.append(node)
        node = parents[node]
    parents.update(dict.fromkeys(path, node))
    return node


def _links_to_roots(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
    nodes = list(parents)
    return pa.record_batch(
        [nodes, [_find_root(parents, node) for node in nodes]], schema=schema
    )


register_pickle_by_value(__name__)
