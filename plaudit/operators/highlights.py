"""Display titles and most helpful reviews for each app."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null, review_date
from plaudit.operators.approval import verdicts
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import last_per_group, top_per_group
from plaudit.schema import KEY_COLUMN


def most_helpful(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return each app's top ``k`` recommended and top ``k`` not-recommended reviews by helpful votes.

    Reviews crawled more than once are deduplicated first. Ranking shuffles only ids and votes; the
    review text is joined back to the top rows afterwards.
    """
    group_columns = ["app_id", "recommended"]
    candidates = verdicts(reviews).select(
        *group_columns, KEY_COLUMN, "review_id", "votes_helpful"
    )
    fallback_key = F.when(F.col("review_id").isNull(), F.col(KEY_COLUMN))
    descending_key = F.bitwise_not(KEY_COLUMN)
    deduplicated = last_per_group(
        candidates,
        [*group_columns, "review_id", fallback_key],
        ["votes_helpful", descending_key],
    )
    top_reviews = top_per_group(
        deduplicated,
        group_columns,
        [F.desc_nulls_last("votes_helpful"), KEY_COLUMN],
        k,
        "helpful_rank",
    )
    return (
        Lookup(top_reviews, KEY_COLUMN)
        .join(reviews.select(KEY_COLUMN, "review"), "inner")
        .select(
            *group_columns,
            "helpful_rank",
            KEY_COLUMN,
            "review_id",
            "votes_helpful",
            "review"
        )
    )


def current_titles(reviews: DataFrame) -> DataFrame:
    """Return each app's current title and its number of distinct titles as ``title_count``.

    The title with the latest valid review date is chosen. Ties go to the most frequent, then the last in sort order.
    """
    titles = (
        reviews.filter(all_not_null("app_id") & (F.trim("app_name") != ""))
        .groupBy("app_id", "app_name")
        .agg(F.max(review_date()).alias("last_used"), F.count("*").alias("uses"))
    )
    latest = last_per_group(
        titles,
        ["app_id"],
        ["last_used", "uses", "app_name"],
        F.count("*").alias("title_count"),
    )
    return latest.drop("uses")
