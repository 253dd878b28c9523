"""Adjust app approval for author leniency, estimated from each author's other reviews.

A recommendation (1 or 0) is modelled as the global mean plus an app effect plus an author effect, fitted
by ridge regression. Given the app effects, the author effects have a closed form. Substituting it
leaves one sparse linear system in the app effects, which is solved by conjugate gradients with the
vectors stored as DataFrames; only scalars are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.approval import percentage
from plaudit.operators.authors import filter_authored_recommendations
from plaudit.operators.lookup import Lookup
from plaudit.workspace import cached, checkpoint_with_metrics, compute_metrics

MAX_ITERATIONS = 1000

# Authors with more apps than this are sharded across tasks to limit skew.
APPS_PER_SHARD = 20_000
_SHARD_KEY = ["author_id", "shard"]


def adjusted_approval(
    reviews: DataFrame,
    l2_penalty: float = 5.0,
    tolerance: float = 1e-9,
    apps_per_shard: int = APPS_PER_SHARD,
) -> DataFrame:
    """Compute each app's raw approval and its ``adjusted_percentage``, ``100 * (mean + app effect)``.

    ``l2_penalty`` is the weight on the squared effects. Every effect is within ``tolerance`` of the exact solution.
    """
    interactions, metrics = checkpoint_with_metrics(
        filter_authored_recommendations(reviews)
        .groupBy("author_id", "app_id")
        .agg(F.count("*").alias("reviews"), F.count_if("recommended").alias("liked")),
        mean=F.try_divide(F.sum("liked"), F.sum("reviews")),
    )
    global_mean = metrics.mean or 0.0
    interactions = interactions.withColumn(
        "surplus", F.col("liked") - global_mean * F.col("reviews")
    )
    authors = interactions.groupBy("author_id").agg(
        (F.sum("reviews") + l2_penalty).alias("mass"),
        F.sum("surplus").alias("author_surplus"),
        F.count("*").alias("apps"),
    )
    authors = Lookup(authors, "author_id")
    skewed_authors = Lookup(
        authors.table.filter(F.col("apps") > apps_per_shard).select("author_id"),
        "author_id",
        recompute=True,
    )
    interactions = authors.join(interactions).withColumn(
        "pull", F.expr("reviews / mass")
    )
    system = interactions.groupBy("app_id").agg(
        F.sum("reviews").alias("review_count"),
        percentage(F.sum("liked"), F.sum("reviews")).alias("percentage_liked"),
        (F.expr("sum(reviews * (1 - pull))") + l2_penalty).alias("diagonal"),
        ((F.sum("pull") + 1) * l2_penalty).alias("row_sum"),
        F.expr("sum(surplus - pull * author_surplus)").alias("residual"),
    )
    # Single-app authors only contribute to the diagonal. The rest produce the off-diagonal terms, with one edge per
    # app regardless of review count. Partition the edges by author and shard once to avoid a shuffle per iteration.
    shard = F.pmod(F.hash("app_id"), F.ceil(F.col("apps") / apps_per_shard)).alias(
        "shard"
    )
    edges = (
        interactions.filter("apps > 1")
        .select("author_id", shard, "app_id", "reviews", "pull")
        .repartition(*_SHARD_KEY)
    )
    with cached(edges):
        solution = _conjugate_gradients(system, edges, skewed_authors, tolerance)
    adjusted = 100 * (global_mean + F.col("effect"))
    return solution.select(
        "app_id",
        "review_count",
        "percentage_liked",
        adjusted.alias("adjusted_percentage"),
    )


def _conjugate_gradients(
    system: DataFrame, edges: DataFrame, skewed_authors: Lookup, tolerance: float
) -> DataFrame:
    """Solve the system with a Jacobi (diagonal) preconditioner and add the solution as ``effect``.

    The matrix has non-positive off-diagonal entries and positive row sums, so the largest
    ``abs(residual) / row_sum`` bounds the error of every effect.
    """
    app_lookup = Lookup(system, "app_id")
    state = app_lookup.table.withColumns(
        {"effect": F.lit(0.0), "direction": F.lit(0.0)}
    )
    previous_rho = float("inf")
    for _ in range(MAX_ITERATIONS):
        rho, error_bound = compute_metrics(
            state,
            energy=F.expr("sum(residual * residual / diagonal)"),
            error=F.expr("max(abs(residual) / row_sum)"),
        )
        if (error_bound or 0.0) <= tolerance:
            return state
        beta, previous_rho = rho / previous_rho, rho
        state = state.withColumn(
            "direction", F.expr("residual / diagonal") + beta * F.col("direction")
        )
        edges_with_direction = app_lookup.derive(
            state.select("app_id", "direction")
        ).join(edges)
        state_with_product = _with_matrix_vector_product(
            state, edges_with_direction, skewed_authors
        )
        state, metrics = checkpoint_with_metrics(
            state_with_product, curvature=F.expr("sum(direction * image)")
        )
        step_size = rho / metrics.curvature
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        )
    raise ArithmeticError(
        f"the app effects did not converge in {MAX_ITERATIONS} iterations"
    )


def _with_matrix_vector_product(
    state: DataFrame, edges_with_direction: DataFrame, skewed_authors: Lookup
) -> DataFrame:
    """Add ``image``, the product of the matrix and ``direction``, from edges joined to their app's direction.

    Aggregating by author avoids materialising the matrix, which has an entry for every pair of
    apps that share an author. For ``skewed_authors``, only partial sums are shuffled between shards.
    """
    totals = edges_with_direction.groupBy(_SHARD_KEY).agg(
        F.expr("sum(reviews * direction) AS total")
    )
    if skewed_authors.row_count:
        author_totals = (
            skewed_authors.join(totals, "semi")
            .groupBy("author_id")
            .agg(F.sum("total").alias("pooled"))
        )
        totals = (
            skewed_authors.derive(author_totals)
            .join(totals)
            .select(*_SHARD_KEY, F.coalesce("pooled", "total").alias("total"))
        )
    off_diagonal = (
        edges_with_direction.join(totals.hint("merge"), _SHARD_KEY)
        .groupBy("app_id")
        .agg(F.expr("sum(pull * (total - reviews * direction)) AS coupling"))
    )
    product = F.expr("diagonal * direction - coalesce(coupling, 0)")
    return (
        state.join(off_diagonal.hint("merge"), "app_id", "left")
        .withColumn("image", product)
        .drop("coupling")
    )
