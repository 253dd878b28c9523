"""Near-duplicate detection for embeddings using a forest of random-projection spill trees."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.components import find_local_roots, min_label_per_component
from plaudit.llm.expressions import all_finite
from plaudit.llm.frames import column, stored

# Nodes at the same tree level share this many projection directions, so a tree stays small at any depth.
DIRECTIONS_PER_LEVEL = 61

# Maximum sample size for detecting dense clusters. Sampling affects how edges are counted, never which are valid.
PROBE_SAMPLE_SIZE = 2048
NO_DENSE_CLUSTER = -1


@dataclass(frozen=True)
class SpillForest:
    """Matches vectors whose cosine similarity, computed in double precision, is at least ``threshold``.

    Each tree recursively splits the unit vectors by the sign of a random Gaussian projection until the average
    leaf holds about ``leaf_size`` vectors. A vector whose projection is within ``spill`` of zero is assigned to
    both children. Vectors that share a leaf are compared exactly, so there are no false positives. The forest has
    at least ``min_trees`` trees, and enough to find a pair exactly at the threshold with probability ``recall``;
    recall is higher for more similar pairs. The splits depend only on ``seed``, so this holds for any data.

    A leaf with more than ``tile_size`` vectors is still compared exhaustively, in tiles distributed across tasks.
    A tile emits a count and at most one edge per vector instead of every pair. Exact duplicates are merged first.
    Splits cannot separate a dense cluster of near-duplicates, but all vectors within half the threshold angle of
    its centroid must match each other, so they are counted directly and compared only with the rest of their leaves.
    """

    threshold: float = 0.95
    recall: float = 0.99
    min_trees: int = 8
    spill: float = 0.08
    leaf_size: int = 256
    tile_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 <= self.spill <= 0.5
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and spill from 0 to 0.5"
            )

    def groups(
        self, vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding"
    ) -> DataFrame:
        """Group near-duplicates, returning each row's id with ``n_links``, ``component_id`` and ``kept``.

        ``n_links`` is the number of other rows it matches, and ``component_id`` is the smallest id in its connected
        component. ``kept`` is true if the row's id equals ``component_id``; for a null id, this requires all ids
        in the component to be null.

        Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing. Vectors of
        different dimensions never match. Duplicate rows match like any other identical vectors.
        """
        is_valid = all_finite(column(vector)) & F.exists(
            column(vector), lambda x: x != 0
        )
        rows = vectors.select(
            column(id_column).alias("label"),
            F.when(is_valid, column(vector)).alias("vector"),
        )
        distinct = rows.dropna(subset="vector").groupBy("vector")
        distinct = distinct.agg(
            F.min("label").alias("label"), F.count("*").alias("copies")
        )
        nodes = stored(
            distinct.withColumn("node", F.monotonically_increasing_id()),
            "distinct-vectors",
        )

        routed = self._routed(nodes)
        tiles = self._tiles(routed).groupBy("width", "leaf", "first", "second")
        matches = tiles.applyInArrow(
            lambda tile: self._compare(tile), "node long, partners long, parent long"
        )
        matches = stored(matches.union(_dense_cluster_edges(routed)), "vector-links")
        edges = matches.filter("node != parent").select(
            F.col("node").alias("child"), "parent"
        )
        match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        components = min_label_per_component(nodes.select("node", "label"), edges)
        node_results = (
            nodes.drop("label")
            .join(components, "node")
            .join(match_counts, "node", "left")
        )

        component_id = F.coalesce("smallest", "label")
        return rows.join(node_results, "vector", "left").select(
            F.col("label").alias(id_column),
            F.expr("coalesce(copies - 1, 0) + coalesce(partners, 0)").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("label")).alias("kept"),
        )

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of trees and their depth for ``n_vectors`` distinct vectors."""
        child_fraction = (1 + math.erf(self.spill / math.sqrt(2))) / 2
        depth = max(
            1, math.ceil(math.log(self.leaf_size / max(n_vectors, 1), child_fraction))
        )
        # A split separates a pair if one projection is above the margin and the other, conditioned on it, is below.
        grid = np.linspace(self.spill, 8, 8000)
        scale = math.sqrt(2 * (1 - self.threshold**2))
        p_other_below = np.array(
            [math.erfc((self.spill + self.threshold * x) / scale) / 2 for x in grid]
        )
        p_separated = 2 * np.trapezoid(
            np.exp(-(grid**2) / 2) / math.sqrt(2 * math.pi) * p_other_below, grid
        )
        p_miss_per_tree = max(1 - (1 - p_separated) ** depth, 1e-9)
        return (
            max(self.min_trees, math.ceil(math.log(1 - self.recall, p_miss_per_tree))),
            depth,
        )

    def _routed(self, nodes: DataFrame) -> DataFrame:
        """Assign each distinct vector to its ``leaves`` and its dense cluster (``crowd``)."""
        n_vectors = nodes.count()
        (n_trees, depth), centroids = self.shape(n_vectors), self._crowd_centres(
            nodes, n_vectors
        )
        cos_half_angle = math.sqrt((1 + self.threshold) / 2) + 1e-9

        @F.arrow_udf("array<long>")
        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return self._leaves(vectors, n_trees, depth)

        @F.arrow_udf("long")
        def assign_cluster(vectors: pa.Array) -> pa.Array:
            cluster_ids = np.full(len(vectors), NO_DENSE_CLUSTER)
            for indices, unit_vectors in _group_by_dimension(vectors):
                for cluster_id, centroid in enumerate(centroids):
                    if len(centroid) == unit_vectors.shape[1]:
                        cluster_ids[
                            indices[unit_vectors @ centroid >= cos_half_angle]
                        ] = cluster_id
            return pa.array(cluster_ids)

        routed = nodes.drop("label").withColumns(
            {"leaves": assign_leaves("vector"), "crowd": assign_cluster("vector")}
        )
        return stored(routed, "routed-vectors")

    def _crowd_centres(self, nodes: DataFrame, n_vectors: int) -> list[np.ndarray]:
        """Return the unit centroids of dense clusters estimated from a sample to exceed ``tile_size``."""
        is_sampled = (
            F.pmod(F.xxhash64("vector"), F.lit(2 * n_vectors // PROBE_SAMPLE_SIZE + 1))
            == 0
        )
        sample = (
            nodes.filter(is_sampled)
            .select("vector")
            .limit(PROBE_SAMPLE_SIZE)
            .toArrow()["vector"]
        )
        centroids = []
        for _, unit_vectors in _group_by_dimension(sample.combine_chunks()):
            is_similar = unit_vectors @ unit_vectors.T >= self.threshold
            while (
                len(members := is_similar[is_similar.sum(axis=1).argmax()].nonzero()[0])
                > 3
            ):
                if len(members) * n_vectors <= self.tile_size * len(sample):
                    break
                centroid = unit_vectors[members].sum(axis=0)
                centroids.append(centroid / np.linalg.norm(centroid))
                is_similar[members] = is_similar[:, members] = False
        return centroids

    def _tiles(self, routed: DataFrame) -> DataFrame:
        """Replicate each vector, per leaf, to every tile (``first``, ``second``) that includes its ``chunk``.

        In an oversized leaf, the last chunks are reserved for the largest dense cluster. No tile pairs two of them.
        """
        leaf_key = ["width", "leaf"]
        members = routed.select(
            "*", F.size("vector").alias("width"), F.explode("leaves").alias("leaf")
        )
        largest = F.max(
            F.when(F.col("crowd") != NO_DENSE_CLUSTER, F.struct("count", "crowd"))
        ).alias("largest")
        sizes = (
            members.groupBy(*leaf_key, "crowd")
            .count()
            .groupBy(leaf_key)
            .agg(F.sum("count").alias("size"), largest)
        )
        large_leaves = sizes.filter(F.col("size") > self.tile_size).selectExpr(
            *leaf_key,
            "largest.crowd AS main_crowd",
            f"ceil(nvl(largest.count, 0) / {self.tile_size}) AS crowd_chunks",
            f"ceil((size - nvl(largest.count, 0)) / {self.tile_size}) AS chunks",
        )
        in_main_cluster = F.col("crowd") == F.col("main_crowd")
        node_hash = F.xxhash64("node")
        chunks = F.greatest("chunks", F.lit(1))
        cluster_chunks = F.coalesce("crowd_chunks", F.lit(0))
        chunk = F.when(
            in_main_cluster, chunks + F.pmod(node_hash, cluster_chunks)
        ).otherwise(F.pmod(node_hash, chunks))
        paired_chunks = F.sequence(
            F.lit(0),
            F.when(in_main_cluster, chunks).otherwise(chunks + cluster_chunks) - 1,
        )
        return (
            members.join(stored(large_leaves, "large-leaves"), leaf_key, "left")
            .select(
                *members.columns,
                chunk.alias("chunk"),
                F.explode(paired_chunks).alias("met"),
            )
            .withColumns(
                {"first": F.least("chunk", "met"), "second": F.greatest("chunk", "met")}
            )
            .drop("met")
        )

    def _leaves(self, vectors: pa.Array, n_trees: int, depth: int) -> pa.Array:
        """Return each vector's leaf ids. A leaf id is the tree index followed by one bit per split."""
        vector_indices, leaves = [], []
        for indices, unit_vectors in _group_by_dimension(vectors):
            for tree in range(n_trees):
                rng = np.random.default_rng([self.seed, tree])
                rows = np.arange(len(indices))
                nodes = np.full(len(indices), tree)
                for _ in range(depth):
                    directions = rng.standard_normal(
                        (unit_vectors.shape[1], DIRECTIONS_PER_LEVEL)
                    )
                    projections = (unit_vectors @ directions)[
                        rows, nodes % DIRECTIONS_PER_LEVEL
                    ]
                    left = projections <= self.spill
                    right = projections > -self.spill
                    rows = np.append(rows[left], rows[right])
                    nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
                vector_indices.append(indices[rows])
                leaves.append(nodes)
        vector_indices = np.concatenate(vector_indices)
        offsets = np.append(0, np.bincount(vector_indices).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(leaves)[vector_indices.argsort(kind="stable")]
        )

    def _compare(self, tile: pa.Table) -> pa.Table:
        """Count the tile's matches and contract them to stars. A pair is counted only in its first shared leaf."""
        leaf, first, second = (
            tile[name][0].as_py() for name in ("leaf", "first", "second")
        )
        nodes, copies, chunk, cluster = (
            tile[name].to_numpy() for name in ("node", "copies", "chunk", "crowd")
        )
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        rows, columns = np.flatnonzero(chunk == first), np.flatnonzero(chunk == second)
        is_match = unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold
        is_match &= (cluster[rows, None] != cluster[columns]) | (
            cluster[columns] == NO_DENSE_CLUSTER
        )
        if first == second:
            is_match = np.triu(is_match, 1)
        row_mask = is_match.any(axis=1)
        column_mask = is_match.any(axis=0)
        rows, columns, is_match = (
            rows[row_mask],
            columns[column_mask],
            is_match[np.ix_(row_mask, column_mask)],
        )

        leaf_rows, leaf_columns = (
            _members_of_earlier_leaves(tile["leaves"].take(idx), leaf)
            for idx in (rows, columns)
        )
        for earlier_leaf in leaf_rows.keys() & leaf_columns.keys():
            is_match[np.ix_(leaf_rows[earlier_leaf], leaf_columns[earlier_leaf])] = (
                False
            )

        match_counts = np.zeros(len(nodes), np.int64)
        match_counts[rows] += is_match @ copies[columns]
        match_counts[columns] += copies[rows] @ is_match
        left, right = is_match.nonzero()
        parents = nodes[find_local_roots(len(nodes), rows[left], columns[right])]
        return pa.table(
            {"node": nodes, "partners": match_counts, "parent": parents}
        ).filter(match_counts > 0)


def _dense_cluster_edges(routed: DataFrame) -> DataFrame:
    """Return each dense cluster member's match count within the cluster and an edge to its smallest node.

    There are fewer clusters than sampled vectors, so the cluster table is safe to broadcast.
    """
    members = routed.filter(F.col("crowd") != NO_DENSE_CLUSTER)
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("parent")
    )
    return members.join(F.broadcast(clusters), "crowd").selectExpr(
        "node", "size - copies AS partners", "parent"
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized vectors for each distinct vector dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, _normalize_vectors(vectors.take(indices))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension, rescaling first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _members_of_earlier_leaves(
    leaves: pa.ChunkedArray, current_leaf: int
) -> dict[int, list[int]]:
    members: dict[int, list[int]] = {}
    for row, row_leaves in enumerate(leaves.to_pylist()):
        for leaf in row_leaves:
            if leaf < current_leaf:
                members.setdefault(leaf, []).append(row)
    return members
