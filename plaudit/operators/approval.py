"""Per-app approval metrics: summaries, review enrichment, rankings and breakdowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.approval import (
    flag_counts,
    non_null_flag_count,
    percentage,
    percentage_liked,
    wilson_lower_bound,
)
from plaudit.functions.review import (
    is_finite_non_negative,
    normalized_language,
    all_not_null,
)
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import with_preceding_sum
from plaudit.schema import SEGMENT_COLUMNS
from plaudit.workspace import checkpoint

RANK_DECIMALS = 9

# Maximum number of elements in a Spark array.
LONGEST_LIST = 2**31 - 16


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return reviews with non-null ``app_id`` and ``recommended``."""
    return reviews.filter(all_not_null("app_id", "recommended"))


def summarize(
    reviews: DataFrame,
    by: Sequence[str] = ("app_id",),
    flag_column: str = "recommended",
) -> DataFrame:
    """Return the true and false flag counts and ``percentage_liked`` for each group."""
    return (
        reviews.groupBy(*by)
        .agg(*flag_counts(flag_column))
        .select("*", percentage_liked())
    )


def summarize_view(reviews: DataFrame, view: str) -> DataFrame:
    """Register the reviews as the temp view ``view`` for ad-hoc SQL, and summarize it per app."""
    reviews.createOrReplaceTempView(view)
    counts = reviews.sparkSession.sql(
        """
        SELECT app_id,
               count_if(recommended) AS recommended_count,
               count_if(NOT recommended) AS not_recommended_count
        FROM IDENTIFIER(:view)
        GROUP BY app_id
        """,
        args={"view": view},
    )
    return counts.select("*", percentage_liked())


def overview_of_view(reviews: DataFrame, view: str) -> DataFrame:
    """Like ``summarize_view``, but also count each app's reviews and distinct authors."""
    reviews.createOrReplaceTempView(view)
    count_exprs = F.count("*").alias("review_count"), F.count_distinct(
        "author_id"
    ).alias("reviewer_count")
    counts = (
        reviews.sparkSession.table(view)
        .groupBy("app_id")
        .agg(*count_exprs, *flag_counts())
    )
    return counts.select("*", percentage_liked())


def approval_lookup(reviews: DataFrame) -> Lookup:
    """Return the per-app summary as a reusable lookup keyed on ``app_id``."""
    return Lookup(summarize(reviews), "app_id")


def with_app_approval(reviews: DataFrame) -> DataFrame:
    """Add the app's three approval metrics to each review (null without an app), with ``app_id`` first."""
    return approval_lookup(reviews).join(reviews)


def collect_flags_per_app(reviews: DataFrame) -> DataFrame:
    """Collect each app's ``recommended`` flags into an array, false before true.

    Only the two counts are shuffled. The arrays are built afterwards, at one byte per flag. The query
    fails if an app's flag count exceeds Spark's array size limit.
    """
    flags = F.concat(
        F.array_repeat(F.lit(False), F.col("not_recommended_count").cast("int")),
        F.array_repeat(F.lit(True), F.col("recommended_count").cast("int")),
    )
    size_error = F.raise_error(
        F.format_string(
            "app %d has %d flags, too many for a list", "app_id", non_null_flag_count()
        )
    )
    checked_flags = F.when(non_null_flag_count() > LONGEST_LIST, size_error).otherwise(
        flags
    )
    return summarize(reviews).select(
        "app_id", checked_flags.alias("recommended_values")
    )


def rank_apps(reviews: DataFrame, z: float = 1.96) -> DataFrame:
    """Rank apps by the Wilson lower bound of their approval rate, which penalizes small samples.

    Apps with equal bounds share a rank.
    """
    lower_bound = wilson_lower_bound(
        F.col("recommended_count"), non_null_flag_count(), z
    )
    apps = checkpoint(
        summarize(verdicts(reviews)).select(
            "app_id",
            non_null_flag_count().alias("review_count"),
            percentage_liked(),
            lower_bound.alias("lower_bound"),
            F.round(lower_bound, RANK_DECIMALS).alias("tier"),
        )
    )
    tiers = with_preceding_sum(
        apps.groupBy("tier").count(), [], [F.desc("tier")], "count", "better_apps"
    )
    ranks = tiers.select(
        "tier", (F.col("better_apps") + 1).cast("int").alias("approval_rank")
    )
    return Lookup(ranks, "tier").join(apps).drop("tier")


def summarize_by_language(reviews: DataFrame) -> DataFrame:
    """Return approval per app and language, with the language's review share and the app's overall approval."""
    app_window = Window.partitionBy("app_id")
    app_review_count = F.sum(non_null_flag_count()).over(app_window)
    return summarize(
        verdicts(reviews).withColumn("lang", normalized_language()), ["app_id", "lang"]
    ).select(
        "*",
        (non_null_flag_count() / app_review_count).alias("share_of_app"),
        percentage(F.sum("recommended_count").over(app_window), app_review_count).alias(
            "app_percentage"
        ),
    )


def summarize_by_segment(
    reviews: DataFrame, segments: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return each app's approval where each boolean segment column is true (inside) and false (outside)."""

    def approval_percentage(condition: Column) -> Column:
        return percentage(
            F.count_if(condition & F.col("recommended")), F.count_if(condition)
        )

    def summarize_segment(segment: str) -> Column:
        inside, outside = F.col(segment), ~F.col(segment)
        return F.struct(
            F.lit(segment).alias("segment"),
            F.count_if(inside).alias("inside_count"),
            F.count_if(outside).alias("outside_count"),
            approval_percentage(inside).alias("inside_percentage"),
            approval_percentage(outside).alias("outside_percentage"),
        )

    apps = (
        verdicts(reviews)
        .groupBy("app_id")
        .agg(F.array(*map(summarize_segment, segments)).alias("segments"))
    )
    return apps.select("app_id", F.inline("segments"))


def summarize_by_playtime(reviews: DataFrame) -> DataFrame:
    """Return approval per app and exact playtime quartile; equal playtimes share a quartile."""
    playtimes = checkpoint(
        verdicts(reviews)
        .filter(is_finite_non_negative("author_playtime_at_review"))
        .groupBy("app_id", F.col("author_playtime_at_review").alias("playtime"))
        .agg(F.count("*").alias("reviews"), F.count_if("recommended").alias("liked"))
    )
    totals = Lookup(
        playtimes.groupBy("app_id").agg(F.sum("reviews").alias("app_reviews")), "app_id"
    )
    cumulative_counts = totals.join(
        with_preceding_sum(playtimes, ["app_id"], ["playtime"], "reviews", "shorter")
    )
    quartile = F.expr("int(1 + 4 * shorter DIV app_reviews)").alias("quartile")
    return cumulative_counts.groupBy("app_id", quartile).agg(
        F.sum("reviews").alias("review_count"),
        F.min("playtime").alias("min_playtime"),
        F.max("playtime").alias("max_playtime"),
        percentage(F.sum("liked"), F.sum("reviews")).alias("percentage_liked"),
    )


def helpfulness_weighted_approval(reviews: DataFrame) -> DataFrame:
    """Return each app's approval, weighting each review by one plus its helpful vote count."""
    weight = F.greatest(F.col("votes_helpful").cast("bigint"), F.lit(0)) + 1
    liked_weight = F.when(F.col("recommended"), weight).otherwise(0)
    return (
        verdicts(reviews)
        .groupBy("app_id")
        .agg(
            F.count("*").alias("review_count"),
            F.sum(weight).alias("total_weight"),
            percentage(F.count_if("recommended"), F.count("*")).alias(
                "percentage_liked"
            ),
            percentage(F.sum(liked_weight), F.sum(weight)).alias("weighted_percentage"),
        )
    )
