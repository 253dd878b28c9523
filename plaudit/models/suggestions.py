"""Suggest apps that an author is likely to recommend, based on popularity within their group.

Apps are clustered into groups by shared authors. Each group ranks all apps by how often its authors
review them and by their approval rate. An author receives the top-ranked apps for their primary group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.models.grouping import AppLabelPropagation
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import with_preceding_sum, top_per_group
from plaudit.workspace import checkpoint, checkpoint_with_metrics

# Pseudo-count of reviews that smooths each group's scores towards global popularity, reducing noise in small groups.
PRIOR_REVIEWS = 20
# Fallback group for authors whose apps have no group; it ranks apps by global popularity.
UNGROUPED = -1


def suggest_apps(reviews: DataFrame, k: int = 5, num_groups: int = 64) -> DataFrame:
    """Return the top ``k`` unreviewed apps for each author who has recommended at least one app."""
    interactions, metrics = checkpoint_with_metrics(
        reviews.filter(all_not_null("author_id", "app_id"))
        .groupBy("author_id", "app_id")
        .agg(F.expr("count_if(recommended) > 0 AS liked")),
        size=F.count("*"),
    )
    clustering = AppLabelPropagation(
        interactions.selectExpr("app_id", "author_id AS via"), num_groups
    )
    author_group_counts = (
        clustering.members.join(interactions)
        .groupBy("author_id", F.coalesce("group", F.lit(UNGROUPED)).alias("group"))
        .agg(F.count("*").alias("apps"), F.bool_or("liked").alias("liked"))
    )
    authors = author_group_counts.groupBy("author_id").agg(
        F.expr("max_by(group, struct(apps, group)) AS group"),
        F.sum("apps").alias("apps"),
        F.bool_or("liked").alias("liked"),
    )
    # Over-fetch so that k candidates remain even if they include every app the author has already reviewed.
    candidate_ranks = authors.filter("liked").selectExpr(
        "author_id", "group", f"explode(sequence(0, apps + {k} - 1)) AS place"
    )
    candidates = _rank_apps_per_group(interactions, metrics.size, clustering).join(
        candidate_ranks, "inner"
    )
    unreviewed = candidates.join(interactions, ["author_id", "app_id"], "anti")
    ranked = top_per_group(unreviewed, ["author_id"], ["place"], k, "suggestion_rank")
    return ranked.select("author_id", "suggestion_rank", "app_id", "score")


def _rank_apps_per_group(
    interactions: DataFrame, interaction_count: int, clustering: AppLabelPropagation
) -> Lookup:
    """Compute every app's ``score`` and zero-based rank (``place``) for each ``group``."""
    group_sizes = clustering.sizes() | {UNGROUPED: 0}
    group_size_map = F.map_from_arrays(
        F.lit(list(group_sizes)), F.lit(list(group_sizes.values()))
    )
    app_stats = interactions.groupBy("app_id").agg(
        F.count("*").alias("audience"), F.count_if("liked").alias("fans")
    )
    prior = PRIOR_REVIEWS * F.col("audience") / max(interaction_count, 1)
    review_rate = (F.expr("nvl(affinity, 0)") + prior) / (
        F.col("group_size") + PRIOR_REVIEWS
    )
    scores = checkpoint(
        app_stats.select("*", F.explode(group_size_map).alias("group", "group_size"))
        .join(
            clustering.affinities().selectExpr(
                "app_id", "towards AS group", "affinity"
            ),
            ["app_id", "group"],
            "left",
        )
        .select(
            "group",
            "app_id",
            (review_rate * F.expr("(fans + 1) / (audience + 2)")).alias("score"),
        )
    )
    ranked = with_preceding_sum(
        scores.withColumn("one", F.lit(1)),
        ["group"],
        [F.desc("score"), "app_id"],
        "one",
        "place",
    )
    return Lookup(ranked.drop("one"), ["group", "place"])
