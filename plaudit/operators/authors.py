"""Per-author approval rates compared with those of the apps they reviewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.approval import (
    COUNT_COLUMNS,
    flag_counts,
    non_null_flag_count,
    percentage_liked,
)
from plaudit.functions.review import all_not_null
from plaudit.operators.approval import summarize
from plaudit.operators.lookup import Lookup


def filter_authored_recommendations(reviews: DataFrame) -> DataFrame:
    """Return reviews with non-null ``author_id``, ``app_id`` and ``recommended``."""
    return reviews.filter(all_not_null("author_id", "app_id", "recommended"))


def author_profiles(reviews: DataFrame) -> DataFrame:
    """Return each author's approval rate and the mean app approval rate across their reviews."""
    valid_reviews = filter_authored_recommendations(reviews)
    author_app_counts = valid_reviews.groupBy("author_id", "app_id").agg(*flag_counts())
    expected_percentage = F.sum(
        F.col("percentage_liked") * non_null_flag_count()
    ) / F.sum(non_null_flag_count())
    return (
        Lookup(summarize(valid_reviews).select("app_id", "percentage_liked"), "app_id")
        .join(author_app_counts)
        .groupBy("author_id")
        .agg(
            F.count("*").alias("app_count"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            expected_percentage.alias("expected_percentage"),
        )
        .select(
            "author_id",
            "app_count",
            *COUNT_COLUMNS,
            percentage_liked(),
            "expected_percentage",
        )
    )
