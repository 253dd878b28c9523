"""Aspect-based sentiment analysis of app reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.approval import percentage, wilson_lower_bound
from plaudit.functions.review import all_not_null
from plaudit.functions.text import words
from plaudit.operators.lookup import Lookup
from plaudit.operators.sentiment import SentimentModel
from plaudit.operators.tokens import word_counts
from plaudit.schema import KEY_COLUMN

# "Great story but clumsy controls" holds two opinions, so split on contrastive conjunctions too.
STATEMENT_DELIMITER_PATTERN = r"(?i)[.!?\n;]+|\b(?:but|though|although|while|whereas)\b"
# The clauses of a statement may each have an opinion, or share one: "story and music are great".
CLAUSE_DELIMITER_PATTERN = r"(?i),|\band\b"

CONFIDENCE_Z = 1.96


def aspect_sentiment(
    reviews: DataFrame, model: SentimentModel, aspect_words: DataFrame
) -> DataFrame:
    """Count the total, positive and negative reviews that mention each aspect of each app.

    ``aspect_words`` maps each ``word`` to an ``aspect``. A neutral clause inherits the score of the next
    non-neutral clause in its statement, falling back to the previous one. A review's polarity is the
    sign of the summed scores of its clauses that mention the aspect, so a long review counts no more
    than a short one. The ``verdict`` is ``praised`` or ``blamed`` when that polarity has the majority with
    95% confidence, and ``unclear`` otherwise.
    """
    statement_key = [KEY_COLUMN, "app_id", "statement_no"]
    clause_key = [*statement_key, "clause_no"]
    clauses = (
        reviews.filter(all_not_null("app_id"))
        .select(
            KEY_COLUMN,
            "app_id",
            F.posexplode(F.split("review", STATEMENT_DELIMITER_PATTERN)).alias(
                "statement_no", "text"
            ),
        )
        .select(
            *statement_key,
            F.posexplode(F.split("text", CLAUSE_DELIMITER_PATTERN)).alias(
                "clause_no", "sentence"
            )
        )
    )
    tokens = clauses.select(*clause_key, F.explode(words("sentence")).alias("word"))
    mentions = (
        _build_aspect_word_lookup(reviews, model, aspect_words)
        .join(tokens, "inner")
        .select(*clause_key, "aspect")
        .distinct()
    )

    last_nonzero_score = F.last(F.nullif("score", F.lit(0)), ignorenulls=True)
    statement_window = Window.partitionBy(*statement_key)
    filled_score = F.coalesce(
        *(
            last_nonzero_score.over(statement_window.orderBy(order))
            for order in (F.desc("clause_no"), "clause_no")
        )
    )
    clause_scores = model.score(clauses, clause_key).select(
        *clause_key, filled_score.alias("score")
    )
    aspect_scores = (
        mentions.join(clause_scores, clause_key)
        .groupBy(KEY_COLUMN, "app_id", "aspect")
        .agg(F.sum("score").alias("score"))
    )

    positive_count = F.col("praise_count")
    negative_count = F.col("blame_count")
    verdict = (
        F.when(
            wilson_lower_bound(
                positive_count, positive_count + negative_count, CONFIDENCE_Z
            )
            > 50,
            "praised",
        )
        .when(
            wilson_lower_bound(
                negative_count, positive_count + negative_count, CONFIDENCE_Z
            )
            > 50,
            "blamed",
        )
        .otherwise("unclear")
    )
    return (
        aspect_scores.groupBy("app_id", "aspect")
        .agg(
            F.count("*").alias("review_count"),
            F.expr("count_if(score > 0) AS praise_count"),
            F.expr("count_if(score < 0) AS blame_count"),
        )
        .withColumns(
            {
                "praise_percentage": percentage(
                    positive_count, positive_count + negative_count
                ),
                "verdict": verdict,
            }
        )
    )


def _build_aspect_word_lookup(
    reviews: DataFrame, model: SentimentModel, aspect_words: DataFrame
) -> Lookup:
    """Build a word-to-aspect lookup that includes misspellings found in the reviews."""
    unmatched_words = (
        word_counts(reviews).select("word").join(aspect_words, "word", "anti")
    )
    misspellings = model.speller.correct(unmatched_words).join(
        aspect_words.withColumnRenamed("word", "corrected"), "corrected"
    )
    return Lookup(
        aspect_words.unionByName(misspellings.select("word", "aspect")), "word"
    )
