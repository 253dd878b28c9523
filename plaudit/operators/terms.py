"""Extract the terms that characterise an app or its negative reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.functions.text import words
from plaudit.operators.approval import approval_lookup, verdicts
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import top_per_group
from plaudit.workspace import checkpoint

SCORE_DECIMALS = 9


def distinctive_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per app by TF-IDF, treating all reviews of an app as one document."""
    term_counts = checkpoint(
        reviews.filter(all_not_null("app_id"))
        .select("app_id", F.explode(words("review")).alias("word"))
        .groupBy("app_id", "word")
        .agg(F.count("*").alias("term_count"))
    )
    num_apps = term_counts.select("app_id").distinct().count()
    doc_freq_lookup = Lookup(
        term_counts.groupBy("word").agg(F.count("*").alias("app_count")), "word"
    )
    scored_df = doc_freq_lookup.join(term_counts).withColumn(
        "score", F.col("term_count") * F.log((num_apps + 1) / (F.col("app_count") + 1))
    )
    rank_order = [F.round("score", SCORE_DECIMALS).desc(), "word"]
    return top_per_group(scored_df, ["app_id"], rank_order, k, "term_rank").select(
        "app_id", "term_rank", "word", "term_count", "app_count", "score"
    )


def complaint_terms(
    reviews: DataFrame, k: int = 10, min_negative: int = 2
) -> DataFrame:
    """Return the ``k`` words per app that are most overrepresented in negative versus positive reviews.

    ``lift`` is the ratio of the smoothed fractions of negative and positive reviews containing the word.
    """
    valid_df = verdicts(reviews)
    term_counts = (
        valid_df.select(
            "app_id",
            "recommended",
            F.explode(F.array_distinct(words("review"))).alias("word"),
        )
        .groupBy("app_id", "word")
        .agg(
            F.count_if(~F.col("recommended")).alias("negative_reviews"),
            F.count_if("recommended").alias("positive_reviews"),
        )
        .filter(F.col("negative_reviews") >= min_negative)
    )
    smoothed_neg = F.col("negative_reviews") + 1
    smoothed_pos = F.col("positive_reviews") + 1
    top_terms = top_per_group(
        term_counts,
        ["app_id"],
        [(smoothed_neg / smoothed_pos).desc(), "word"],
        k,
        "term_rank",
    )
    lift = (smoothed_neg / (F.col("not_recommended_count") + 2)) / (
        smoothed_pos / (F.col("recommended_count") + 2)
    )
    return (
        approval_lookup(valid_df)
        .join(top_terms)
        .select(
            "app_id",
            "term_rank",
            "word",
            "negative_reviews",
            "positive_reviews",
            lift.alias("lift"),
        )
    )
