"""Cluster apps by shared attributes, such as authors or words, without pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import with_preceding_sum, top_per_group
from plaudit.workspace import checkpoint

# Round sums to this precision before comparing, so results do not depend on floating-point summation order.
DECIMALS = 6


class AppLabelPropagation:
    """Label propagation on a bipartite graph, given as distinct (``app_id``, ``via``) rows in ``edges``.

    Apps are sorted by degree and assigned round-robin to ``num_groups`` groups. In each of ``num_iterations``
    iterations, an app moves to the group where its affinity most exceeds the value expected from the group's size.
    Groups that no app selects disappear. Each iteration joins every edge to one aggregated count per group, so
    the cost stays linear even for high-degree ``via`` nodes.

    ``members`` holds the ``group`` of each app that shares a ``via`` with another app.
    """

    def __init__(self, edges: DataFrame, num_groups: int = 64, num_iterations: int = 6):
        shared_nodes = (
            edges.groupBy("via")
            .agg(F.expr("count(*) - 1 AS others"))
            .filter("others > 0")
        )
        self._links = Lookup(Lookup(shared_nodes, "via").join(edges, "inner"), "via")
        app_degrees = self._links.table.groupBy("app_id").agg(
            F.count("*").alias("links"), F.lit(1).alias("one")
        )
        ranked = with_preceding_sum(
            app_degrees, [], [F.desc("links"), "app_id"], "one", "place"
        )
        self.members = Lookup(
            ranked.selectExpr("app_id", "links", f"int(place % {num_groups}) AS group"),
            "app_id",
        )
        for iteration in range(num_iterations if self.members.row_count else 0):
            self.members = self.members.derive(checkpoint(self._moved(iteration)))

    def sizes(self) -> dict[int, int]:
        """Return the edge count of each group."""
        return dict(self.members.table.groupBy("group").sum("links").collect())

    def affinities(self) -> DataFrame:
        """Compute each app's ``affinity`` to each target group (``towards``).

        Each edge contributes a total weight of 1, split evenly across the other apps that share its ``via``.
        """
        labelled_edges = self.members.join(self._links.table)
        group_counts = self._links.derive(
            labelled_edges.groupBy("via", F.col("group").alias("towards")).count()
        )
        affinity = F.expr(
            f"round(sum((count - int(towards = group)) / others), {DECIMALS}) AS affinity"
        )
        return (
            group_counts.join(labelled_edges)
            .groupBy("app_id", "links", "group", "towards")
            .agg(affinity)
            .filter("affinity > 0")
        )

    def _moved(self, iteration: int) -> DataFrame:
        sizes = self.sizes()
        shares = F.map_from_arrays(
            F.lit(list(sizes)),
            F.lit([size / sum(sizes.values()) for size in sizes.values()]),
        )
        excess_affinity = F.col("affinity") - F.col("links") * shares[F.col("towards")]
        best_groups = top_per_group(
            self.affinities(),
            ["app_id"],
            [excess_affinity.desc(), "towards"],
            1,
            "choice",
        )
        # Skip some apps on alternate iterations, or two connected apps could swap groups indefinitely.
        skip_update = F.expr(
            f"{iteration} % 2 = 1 AND pmod(xxhash64(app_id, {iteration}), 3) = 0"
        )
        return best_groups.select(
            "app_id",
            "links",
            F.when(skip_update, F.col("group"))
            .otherwise(F.col("towards"))
            .alias("group"),
        )
