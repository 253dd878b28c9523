"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.frames import stored

EDGE_SCHEMA = "child long, parent long"

# Number of edges a task buffers before contracting and emitting them.
MAX_EDGES_IN_MEMORY = 500_000


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges ``left[i]``-``right[i]``."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def contract_to_stars(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges to stars, preserving connectivity. Each output edge points to a smaller node."""

    def contract(buffer: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(buffer), return_inverse=True)
        parents = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"child": nodes[nodes != parents], "parent": parents[nodes != parents]}
        )

    buffer, n_edges = [], 0
    for left, right in edges:
        buffer.append(np.stack([left, right]))
        n_edges += len(left)
        if n_edges >= MAX_EDGES_IN_MEMORY:
            yield contract(buffer)
            buffer, n_edges = [], 0
    if n_edges:
        yield contract(buffer)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``child``, ``parent``) to ``root``, the smallest node in its component.

    Roots themselves are omitted. Two steps alternate until the edges form disjoint stars (Kiveris et al., 2014):
    edges are partitioned by child and contracted to stars, then each edge is redirected to its parent's smallest
    parent (pointer jumping). The number of iterations is roughly logarithmic in the longest path. The edge count
    never grows, and edges are contracted before each shuffle, so no task receives all edges of a high-degree node.
    """
    while True:
        edges = stored(
            _reduce_edges(_reduce_edges(edges).repartition("child")), "links"
        )
        endpoints = edges.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (parent, above)"
        )
        node_stats = endpoints.groupBy("parent").agg(
            F.min("above").alias("above"), F.count("*").alias("links")
        )
        unconverged = stored(
            node_stats.filter("above IS NOT NULL AND links > 1").drop("links"),
            "unsettled",
        )
        if unconverged.isEmpty():
            return edges.toDF("node", "root")
        edges = edges.join(unconverged, "parent", "left").select(
            "child", F.coalesce("above", "parent").alias("parent")
        )


def min_label_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Given ``nodes`` (``node``, ``label``), return each ``node`` with the ``smallest`` label in its component."""
    with_roots = nodes.join(find_component_roots(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = stored(with_roots, "rooted")
    min_labels = stored(
        with_roots.groupBy("root").agg(F.min("label").alias("smallest")), "smallest"
    )
    return with_roots.join(min_labels, "root").select("node", "smallest")


def _reduce_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (batch["child"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    # Sort so that a child's edges are contracted together and task retries produce the same stars.
    return edges.sortWithinPartitions("child", "parent").mapInArrow(
        contract_partition, EDGE_SCHEMA
    )
