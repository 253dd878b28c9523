"""Multilingual topic extraction from reviews, without stop-word lists or lexicons.

Stop words and sentiment words are spread evenly across apps, while topic words are concentrated in a subset.
Apps are clustered by shared topic words. Each cluster is a topic, and a word belongs to the topics of the
apps it occurs in. Topics span languages because the same apps are reviewed in all of them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.approval import COUNT_COLUMNS, flag_counts, percentage_liked
from plaudit.functions.review import normalized_language, all_not_null
from plaudit.functions.text import words
from plaudit.models.grouping import DECIMALS, AppLabelPropagation
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import top_per_group
from plaudit.schema import KEY_COLUMN
from plaudit.workspace import checkpoint

# For a topic word, two occurrences must fall in the same app more than MIN_LIFT times as often as
# expected by chance, and that excess must be more than MIN_Z standard errors.
MIN_LIFT = 1.5
MIN_Z = 4.0
MIN_REVIEWS = 5

# Scripts without spaces are tokenized into overlapping character bigrams.
UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"


def extract_app_topics(
    reviews: DataFrame, max_topics: int = 64, num_top_words: int = 8
) -> DataFrame:
    """Return one row per app and topic, with the topic's top words, review count and approval.

    Each review with an app is counted once, under its dominant topic, or a null topic if it has no topic words.
    Topics are derived from all reviews and words without sampling, and their number is determined by the data.
    """
    char_bigrams = F.regexp_extract_all(
        "review", F.lit(f"(?=({UNSPACED_SCRIPT_PATTERN}{{2}}))"), 1
    )
    terms = F.array_union(
        words(F.regexp_replace("review", f"{UNSPACED_SCRIPT_PATTERN}+", " ")),
        char_bigrams,
    )
    review_columns = [KEY_COLUMN, "app_id", "recommended"]
    occurrences = reviews.select(
        *review_columns,
        normalized_language().alias("lang"),
        F.explode_outer(terms).alias("word"),
    )
    occurrences = occurrences.filter(all_not_null("app_id"))

    word_counts = checkpoint(
        _filter_topic_words(
            occurrences.filter(all_not_null("word"))
            .groupBy("lang", "word", "app_id")
            .count()
        )
    )
    clustering = AppLabelPropagation(
        word_counts.select("app_id", F.struct("lang", "word").alias("via")), max_topics
    )
    word_topics = _word_topic_distributions(
        clustering.members.join(word_counts, "inner")
    )

    topic_shares = word_topics.join(occurrences).select(
        *review_columns, F.inline_outer("themes")
    )
    topic_scores = topic_shares.groupBy(*review_columns, "topic_id").agg(
        F.round(F.sum("share"), DECIMALS).alias("support")
    )
    counts = (
        top_per_group(
            topic_scores, [KEY_COLUMN], [F.desc("support"), "topic_id"], 1, "choice"
        )
        .groupBy("app_id", "topic_id")
        .agg(F.count("*").alias("review_count"), *flag_counts())
    )
    share = F.col("review_count") / F.sum("review_count").over(
        Window.partitionBy("app_id")
    )
    return counts.join(
        F.broadcast(_top_words_per_topic(word_topics.table, num_top_words)),
        "topic_id",
        "left",
    ).select(
        "app_id",
        "topic_id",
        "topic_words",
        "review_count",
        share.alias("share_of_app"),
        *COUNT_COLUMNS,
        percentage_liked(),
    )


def _filter_topic_words(word_counts: DataFrame) -> DataFrame:
    """Filter to words that are significantly more concentrated by app than their language's baseline."""
    word_counts = checkpoint(word_counts)
    app_totals = checkpoint(
        word_counts.groupBy("lang", "app_id").agg(F.sum("count").alias("app_uses"))
    )
    language_totals = Lookup(
        app_totals.groupBy("lang").agg(
            F.sum("app_uses").alias("uses"), F.count("*").alias("apps")
        ),
        "lang",
    )
    word_stats = (
        Lookup(language_totals.join(app_totals), ["lang", "app_id"])
        .join(word_counts)
        .groupBy("lang", "word", "apps")
        .agg(
            F.expr("sum(double(count)) AS n"),
            F.expr("sum(count * (count - 1D) * uses / app_uses) AS meetings"),
        )
        .withColumn("lift", F.expr("try_divide(meetings, n * (n - 1))"))
    )
    is_topic_word = f"n >= {MIN_REVIEWS} AND lift > {MIN_LIFT} AND (lift - 1) * sqrt(n * (n - 1) / 2 / apps) > {MIN_Z}"
    return Lookup(
        word_stats.filter(is_topic_word).select("lang", "word"), ["lang", "word"]
    ).join(word_counts, "semi")


def _word_topic_distributions(word_counts_with_group: DataFrame) -> Lookup:
    """Build a lookup of each word's topics (``themes``), with its count (``uses``) and ``share`` of uses in each."""
    topic_counts = word_counts_with_group.groupBy("lang", "word", "group").agg(
        F.sum("count").alias("uses")
    )
    shares = topic_counts.withColumn(
        "share", F.col("uses") / F.sum("uses").over(Window.partitionBy("lang", "word"))
    )
    topics = F.collect_list(
        F.struct(F.col("group").alias("topic_id"), "uses", "share")
    ).alias("themes")
    return Lookup(shares.groupBy("lang", "word").agg(topics), ["lang", "word"])


def _top_words_per_topic(word_topics: DataFrame, num_top_words: int) -> DataFrame:
    """Return one row per topic with its top words, ranked by in-topic count times the topic's share of the word."""
    weights = word_topics.select("word", F.inline("themes")).groupBy("topic_id", "word")
    weights = weights.agg(
        F.round(F.sum(F.col("uses") * F.col("share")), DECIMALS).alias("weight")
    )
    top_words = top_per_group(
        weights, ["topic_id"], [F.desc("weight"), "word"], num_top_words, "place"
    )
    return top_words.groupBy("topic_id").agg(
        F.expr("sort_array(collect_list(struct(place, word))).word AS topic_words")
    )
