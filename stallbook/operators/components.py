"""Connected components of a graph of any size and diameter, using randomized contraction.

Each iteration labels every node with the minimum-priority node it is known to be connected to,
and drops edges between nodes with the same label. Priorities are rehashed in each iteration, so
even a long chain shrinks by a constant fraction each time (Bögeholz, Brand and Todor, 2020). Each
task resolves connectivity across its whole chunk of edges, which usually saves most iterations.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import look_up
from stallbook.storage.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return each `node` of the string edges (`a`, `b`) with its `component` label.

    A component is labeled with one of its members. Edges are chunked within their partitions and
    never grouped by node, so a node may have any degree.
    """
    label_mappings = []
    edges = materialize(edges.select("a", "b").distinct(), "edges")
    while edge_count := edges.count():
        labels = materialize(
            _find_min_priority_neighbors(
                edges, edge_count, chunk_edges, seed=len(label_mappings)
            ),
            "names",
        )
        label_mappings.append(labels)
        edges = materialize(_contract_edges(edges, labels), "edges")

    if not label_mappings:
        return edges.toDF("node", "component")
    components = label_mappings.pop()
    while label_mappings:
        final_labels = components.toDF("component", "final")
        components = look_up(label_mappings.pop(), final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _find_min_priority_neighbors(
    edges: DataFrame, edge_count: int, chunk_edges: int, seed: int
) -> DataFrame:
    priorities = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_luck")
        for endpoint in ("a", "b")
    )
    return (
        edges.coalesce(-(-edge_count // chunk_edges))
        .select("a", "b", *priorities)
        .mapInArrow(
            partial(_label_chunks, chunk_edges), "node string, luck long, name string"
        )
        .groupBy("node")
        .agg(F.min(F.struct("luck", "name"))["name"].alias("component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("a", "new_a"), "a")
        .join(labels.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _label_chunks(
    chunk_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        pending = (
            batch_table if pending is None else pa.concat_tables([pending, batch_table])
        )
        while pending.num_rows >= chunk_edges:
            yield _label_chunk(pending.slice(0, chunk_edges))
            pending = pending.slice(chunk_edges)
    if pending is not None and pending.num_rows:
        yield _label_chunk(pending)


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the minimum-priority node reachable within this chunk.

    The output holds the label in `name` and the label's priority in `luck`.
    """
    endpoints = pc.dictionary_encode(
        pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    )
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    priorities = np.empty(len(nodes), np.int64)
    priorities[node_indices] = np.concatenate(
        [edges["a_luck"].to_numpy(), edges["b_luck"].to_numpy()]
    )
    priority_order = np.argsort(priorities)
    rank = np.argsort(priority_order)
    roots = priority_order[
        _find_component_roots(*rank[node_indices].reshape(2, -1), len(nodes))[rank]
    ]
    return pa.record_batch(
        {"node": nodes, "luck": priorities[roots], "name": nodes.take(roots)}
    )


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's lowest reachable index, using union-find with path compression."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
