"""Agreement between predicted review sentiment and the ``recommended`` flag."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.approval import flag_counts, percentage
from plaudit.functions.review import normalized_language, all_not_null
from plaudit.functions.text import sentiment_label
from plaudit.operators.lookup import Lookup
from plaudit.operators.sentiment import SentimentModel
from plaudit.schema import KEY_COLUMN

SENTIMENT_LABELS = ("positive", "negative", "neutral")


def with_sentiment_labels(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Add ``sentence_labels`` in sentence order, and the first label as ``predicted_sentiment``."""
    ordered_labels = F.sort_array(F.collect_list(F.struct("sentence_no", "sentiment")))[
        "sentiment"
    ]
    labels = (
        model.score_sentences(reviews)
        .groupBy(KEY_COLUMN)
        .agg(ordered_labels.alias("labels"))
    )
    return reviews.join(labels.hint("merge"), KEY_COLUMN, "left").select(
        *reviews.columns,
        F.coalesce("labels", F.array()).alias("sentence_labels"),
        F.get("labels", 0).alias("predicted_sentiment"),
    )


def app_agreement(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Return each app's predicted label counts, approval rate and label-to-recommendation agreement rate."""
    columns = [KEY_COLUMN, "app_id", "recommended"]
    labelled = model.label(reviews.filter(all_not_null("app_id")), columns)
    label = F.col("predicted_sentiment")
    is_positive = _is_predicted_positive()
    is_match = is_positive == F.col("recommended")
    return labelled.groupBy("app_id").agg(
        *(
            F.count_if(label == name).alias(f"{name}_count")
            for name in SENTIMENT_LABELS
        ),
        F.count_if(label.isNull()).alias("unlabelled_count"),
        percentage(F.count_if(is_positive), F.count(is_positive)).alias(
            "percentage_positive"
        ),
        percentage(F.count_if("recommended"), F.count("recommended")).alias(
            "percentage_liked"
        ),
        percentage(F.count_if(is_match), F.count(is_match)).alias(
            "agreement_percentage"
        ),
    )


def confusion_by_language(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the predicted label distribution per language and recommendation; null labels become ``none``."""
    rated_reviews = reviews.filter(all_not_null("recommended")).withColumn(
        "lang", normalized_language()
    )
    columns = [KEY_COLUMN, "lang", "recommended"]
    counts = (
        model.label(rated_reviews, columns)
        .fillna({"predicted_sentiment": "none"})
        .groupBy("lang", "recommended", "predicted_sentiment")
        .agg(F.count("*").alias("review_count"))
    )
    group_total = F.sum("review_count").over(Window.partitionBy("lang", "recommended"))
    return counts.withColumn("share", F.col("review_count") / group_total)


def compare_models(
    reviews: DataFrame, models: Mapping[str, SentimentModel]
) -> DataFrame:
    """Return each model's non-neutral prediction count and agreement rate on reviews with a recommendation."""
    columns = [KEY_COLUMN, "recommended"]
    rated_reviews = reviews.filter(all_not_null("recommended")).select(
        *columns, "review"
    )
    labelled = [
        model.label(rated_reviews, columns).withColumn("model", F.lit(name))
        for name, model in models.items()
    ]
    is_match = _is_predicted_positive() == F.col("recommended")
    return (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("model")
        .agg(
            F.count("*").alias("review_count"),
            F.count(is_match).alias("decided_count"),
            F.count_if(is_match).alias("agreeing_count"),
            percentage(F.count_if(is_match), F.count(is_match)).alias(
                "agreement_percentage"
            ),
        )
    )


def compare_first_sentence_to_full_text(
    reviews: DataFrame, model: SentimentModel
) -> DataFrame:
    """Cross-tabulate the first sentence's label against the total score's label for multi-sentence reviews."""
    return (
        _review_scores(reviews, model, [KEY_COLUMN, "recommended"])
        .filter("sentence_count >= 2")
        .groupBy(
            sentiment_label(F.col("first_score")).alias("first_label"),
            sentiment_label(F.col("total_score")).alias("whole_label"),
        )
        .agg(F.count("*").alias("review_count"), *flag_counts())
    )


def find_sentiment_mismatches(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Return reviews that have non-neutral sentences, all of which contradict the recommendation."""
    is_only_negative = (F.col("lowest_score") < 0) & (F.col("highest_score") <= 0)
    is_only_positive = (F.col("highest_score") > 0) & (F.col("lowest_score") >= 0)
    mismatches = (
        _review_scores(
            reviews.filter(all_not_null("recommended")),
            model,
            [KEY_COLUMN, "recommended"],
        )
        .filter(
            F.when(F.col("recommended"), is_only_negative).otherwise(is_only_positive)
        )
        .select(KEY_COLUMN, "sentence_count", "total_score")
    )
    return Lookup(mismatches, KEY_COLUMN).join(
        reviews.select(KEY_COLUMN, "app_id", "recommended", "review"), "inner"
    )


def _is_predicted_positive() -> Column:
    """Return whether the predicted label is positive, or null if it is neutral or missing."""
    label = F.col("predicted_sentiment")
    return F.when(label != "neutral", label == "positive")


def _review_scores(
    reviews: DataFrame, model: SentimentModel, key_columns: Sequence[str]
) -> DataFrame:
    return (
        model.score_sentences(reviews, key_columns)
        .groupBy(*key_columns)
        .agg(
            F.count("*").cast("int").alias("sentence_count"),
            F.min_by("score", "sentence_no").alias("first_score"),
            F.sum("score").alias("total_score"),
            F.min("score").alias("lowest_score"),
            F.max("score").alias("highest_score"),
        )
    )
