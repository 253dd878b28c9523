"""App similarity by shared authors. Results are exact: no author or neighbour is dropped by a cap.

A self-join on author is quadratic in each author's app count, so skew is handled by splitting authors
into three tiers:

* Light authors, the vast majority, have few apps and use an ordinary self-join. Their pairs give each
  app a lower bound (``floor``) on the similarity of its k-th nearest neighbour.
* Heavy authors generate new candidates only for ``open`` apps, where heavy and masked authors alone
  could reach that bound. This join is salted to spread each author's apps over several tasks. For all
  other apps, heavy authors are counted only for the few candidate pairs that remain after pruning.
* Masked authors, the heaviest and typically bots that review everything, are excluded from the pair
  joins. Each is one bit of a per-app bitmask, and the shared count is the bit count of two masks' AND.

The worst case is many apps whose audiences are mostly heavy authors, in different combinations. The
lower bounds prune nothing there, and the cost is quadratic in the number of those apps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import top_per_group
from plaudit.operators.partitioning import get_shuffle_partitions
from plaudit.workspace import checkpoint, checkpoint_with_metrics

# Authors with more apps than this are treated as heavy (skewed join keys).
APPS_PER_SHARD = 256
# Number of bits in a bigint, excluding the sign bit.
MASK_BITS = 63

PAIR = ("app_id", "other_app_id")


def distinct_author_app_pairs(reviews: DataFrame) -> DataFrame:
    """Return the distinct ``(author_id, app_id)`` pairs, regardless of recommendation."""
    return checkpoint(
        reviews.select("author_id", "app_id")
        .filter(all_not_null("author_id", "app_id"))
        .distinct()
    )


def similar_apps(
    author_apps: DataFrame,
    k: int = 5,
    min_shared: int = 2,
    apps_per_shard: int = APPS_PER_SHARD,
) -> DataFrame:
    """Return each app's top ``k`` neighbours by author Jaccard similarity, given ``distinct_author_app_pairs``.

    Only apps that share at least ``min_shared`` authors qualify, and ties go to the smaller id.
    """
    app_counts = author_apps.groupBy("author_id").agg(F.count("*").alias("apps"))
    heavy_authors = Lookup(
        app_counts.filter(F.col("apps") > apps_per_shard), "author_id"
    )
    masked_author_ids = [
        row.author_id
        for row in heavy_authors.table.orderBy(F.desc("apps"), "author_id").take(
            MASK_BITS
        )
    ]
    # Each author's bit index in the mask, or -1 for authors handled by a join.
    bit_index = (
        F.array_position(
            F.lit(masked_author_ids).cast("array<bigint>"), F.col("author_id")
        ).cast("int")
        - 1
    )
    author_apps = heavy_authors.join(author_apps).withColumn("bit", bit_index)
    is_heavy = F.expr("apps IS NOT NULL AND bit < 0")

    mask = F.expr("bit_or(IF(bit < 0, 0L, shiftleft(1L, bit))) AS mask")
    profiles = author_apps.groupBy("app_id").agg(
        F.count("*").alias("size"), mask, F.count_if(is_heavy).alias("heavy")
    )
    profile_lookup = Lookup(profiles.filter(F.col("size") >= min_shared), "app_id")

    def get_top_neighbours(pairs: DataFrame) -> DataFrame:
        scored_pairs = _with_jaccard_similarity(pairs, profile_lookup).filter(
            F.col("shared_authors") >= min_shared
        )
        return top_per_group(
            scored_pairs,
            ["app_id"],
            [F.desc("jaccard"), "other_app_id"],
            k,
            "overlap_rank",
        )

    pairs = _count_light_author_pairs(
        author_apps.filter("apps IS NULL"),
        at_least=min_shared - heavy_authors.row_count,
    )
    if masked_author_ids:
        pairs = checkpoint(pairs)
        lower_bounds = (
            get_top_neighbours(pairs)
            .filter(F.col("overlap_rank") == k)
            .selectExpr("app_id", "jaccard AS floor")
        )
        bounds = profile_lookup.table.join(lower_bounds, "app_id", "left").selectExpr(
            "app_id",
            "nvl(floor, 0) AS floor",
            "(bit_count(mask) + heavy) / size >= nvl(floor, 0) AS open",
        )
        bounds = Lookup(bounds, "app_id")
        max_shared = "(shared_authors + least(heavy, other_heavy))"
        candidates = bounds.join(
            _with_jaccard_similarity(pairs, profile_lookup)
        ).filter(f"open OR {max_shared} / (size + other_size - {max_shared}) >= floor")
        partial_counts = candidates.select(*PAIR, "authors").union(
            _find_bitmask_candidates(bounds.join(profile_lookup.table), k, min_shared)
        )
        if heavy_authors.row_count > len(masked_author_ids):
            heavy_author_apps = bounds.join(author_apps.filter(is_heavy), "inner")
            partial_counts = partial_counts.union(
                _heavy_author_cooccurrences(
                    heavy_author_apps, candidates.filter("NOT open"), apps_per_shard
                )
            )
        pairs = partial_counts.groupBy(*PAIR).agg(F.sum("authors").alias("authors"))
    return get_top_neighbours(pairs).select(
        "app_id", "overlap_rank", "other_app_id", "shared_authors", "jaccard"
    )


def _with_jaccard_similarity(pairs: DataFrame, profile_lookup: Lookup) -> DataFrame:
    """Add both apps' profiles, ``shared_authors`` (including masked authors) and ``jaccard`` to each pair."""
    with_other_profile = profile_lookup.join(
        pairs.selectExpr("app_id AS own", "other_app_id AS app_id", "authors"), "inner"
    ).selectExpr(
        "own AS app_id",
        "authors",
        *(f"{name} AS other_{name}" for name in profile_lookup.table.columns),
    )
    return (
        profile_lookup.join(with_other_profile, "inner")
        .withColumn("shared_authors", F.expr("authors + bit_count(mask & other_mask)"))
        .withColumn(
            "jaccard", F.expr("shared_authors / (size + other_size - shared_authors)")
        )
    )


def _count_light_author_pairs(author_apps: DataFrame, at_least: int) -> DataFrame:
    """Return the app pairs with ``at_least`` or more shared ``authors``, in both directions."""
    author_apps = author_apps.select("author_id", "app_id")
    cooccurrences = author_apps.join(
        author_apps.withColumnRenamed("app_id", "other_app_id").hint("merge"),
        "author_id",
    )
    pair_counts = (
        cooccurrences.filter("app_id < other_app_id")
        .groupBy(*PAIR)
        .count()
        .filter(F.col("count") >= at_least)
    )
    both_directions = (
        "stack(2, app_id, other_app_id, other_app_id, app_id) AS (app_id, other_app_id)"
    )
    return pair_counts.selectExpr(both_directions, "count AS authors")


def _heavy_author_cooccurrences(
    author_apps: DataFrame, candidate_pairs: DataFrame, apps_per_shard: int
) -> DataFrame:
    """Return one row per shared heavy, unmasked author for all pairs of an open app and for ``candidate_pairs``."""
    other_apps = author_apps.selectExpr("author_id", "app_id AS other_app_id", "apps")
    shard_count = F.ceil(F.col("apps") / apps_per_shard).cast("int")
    open_app_matches = _sharded_join(
        author_apps.filter("open"), other_apps, "author_id", shard_count
    ).filter("app_id != other_app_id")
    candidate_matches = (
        Lookup(author_apps.select("app_id", "author_id"), "app_id")
        .join(candidate_pairs.filter("other_heavy > 0").select(*PAIR), "inner")
        .join(other_apps, ["author_id", "other_app_id"], "semi")
    )
    return (
        open_app_matches.select(*PAIR)
        .union(candidate_matches.select(*PAIR))
        .withColumn("authors", F.lit(1))
    )


def _find_bitmask_candidates(apps: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Find the candidates that could reach each open app's top ``k`` on masked authors alone.

    For a given shared author count, the candidate with the smaller audience has the higher Jaccard
    similarity. So ``k + 1`` apps can represent all apps with the same mask (one extra because the
    app itself may be among them), and the search runs per distinct mask instead of per app.
    """
    size_order = ["size", "other_app_id"]
    masked_apps = apps.filter(F.bit_count("mask") >= min_shared)
    set_bits = f"explode(filter(sequence(0, {MASK_BITS - 1}), bit -> getbit(mask, bit) = 1)) AS bit"
    representatives = top_per_group(
        masked_apps.withColumnRenamed("app_id", "other_app_id"),
        ["mask"],
        size_order,
        k + 1,
        "place",
    ).selectExpr("other_app_id", "size", "mask AS other_mask", set_bits)
    masks = (
        masked_apps.filter("open")
        .select("mask")
        .distinct()
        .selectExpr("mask", set_bits)
    )

    is_lowest_shared_bit = "(mask & other_mask & (shiftleft(1L, bit) - 1)) = 0"
    candidates = (
        _sharded_join(
            masks,
            representatives,
            "bit",
            F.lit(min(get_shuffle_partitions(apps.sparkSession), MASK_BITS)),
        )
        .filter(is_lowest_shared_bit)
        .withColumn("shared", F.expr("bit_count(mask & other_mask)"))
        .filter(F.col("shared") >= min_shared)
    )
    top_candidates = (
        top_per_group(candidates, ["mask", "shared"], size_order, k + 1, "place")
        .groupBy("mask")
        .agg(F.collect_list("other_app_id").alias("shortlist"))
    )
    return (
        Lookup(top_candidates, "mask")
        .join(masked_apps.filter("open"), "inner")
        .selectExpr("app_id", "explode(shortlist) AS other_app_id", "0 AS authors")
        .filter("app_id != other_app_id")
    )


def _sharded_join(
    rows: DataFrame, others: DataFrame, on: str, shards: Column
) -> DataFrame:
    """Run a salted inner join: hash ``others`` into ``shards`` buckets per key and replicate ``rows`` to each."""
    replicated = rows.withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1)))
    salted = others.withColumn("shard", F.pmod(F.hash("other_app_id"), shards))
    return replicated.join(salted.hint("merge"), [on, "shard"])


def audience_clusters(reviews: DataFrame) -> DataFrame:
    """Link each app to its nearest neighbour and return the connected components.

    ``cluster_id`` is the smallest ``app_id`` in the component; an unlinked app forms its own cluster.
    """
    nearest_neighbours = similar_apps(
        distinct_author_app_pairs(reviews), k=1
    ).selectExpr("app_id", "other_app_id AS closest_app_id")
    apps = reviews.select("app_id").filter(all_not_null("app_id")).distinct()
    assignments = _assign_cluster_roots(apps.join(nearest_neighbours, "app_id", "left"))
    clusters = assignments.groupBy("hub").agg(
        F.min("app_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        Lookup(clusters, "hub")
        .join(assignments)
        .select("app_id", "closest_app_id", "cluster_id", "cluster_size")
    )


def _assign_cluster_roots(edges: DataFrame) -> DataFrame:
    """Add a ``hub`` column holding the root of each app's cluster, found by pointer jumping.

    Similarity is symmetric and ties are broken by id, so every path ends in two apps that point
    at each other; the root is the smaller id. Each iteration doubles the distance that a pointer
    spans, so a path of n edges takes about log2(n) iterations.
    """
    pointers = checkpoint(
        edges.selectExpr(
            "*",
            "coalesce(closest_app_id, app_id) AS ahead",
            "least(closest_app_id, app_id) AS hub",
        )
    )
    next_hop_exprs = ["app_id AS ahead", "ahead AS further", "hub AS further_hub"]
    base_lookup = Lookup(pointers.selectExpr(next_hop_exprs), "ahead", recompute=True)
    while True:
        with_next_hop, metrics = checkpoint_with_metrics(
            base_lookup.derive(pointers.selectExpr(next_hop_exprs)).join(pointers),
            moved=F.expr("count_if(ahead != further OR hub != further_hub)"),
        )
        pointers = with_next_hop.selectExpr(
            *edges.columns, "further AS ahead", "further_hub AS hub"
        )
        if not metrics.moved:
            return pointers
