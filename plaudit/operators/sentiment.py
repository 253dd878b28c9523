"""Sentiment scoring with a word-weight model, implemented as joins.

Spelling correction and weight lookup run map-side against tables built only from the model, so broadcast
size does not grow with the input text. Only one compact row per sentence is shuffled: its key and the few
words that can affect its score. When every sentence is scored, those rows are larger than the original
text, so ``partition_for_scoring`` shuffles the text instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.functions.text import (
    NEGATED_PREFIX,
    first_sentence,
    is_negation,
    sentiment_label,
    words,
)
from plaudit.operators.lookup import Lookup
from plaudit.operators.partitioning import get_shuffle_partitions, estimate_task_count
from plaudit.operators.spelling import SpellingCorrector
from plaudit.operators.tokens import split_sentences
from plaudit.schema import KEY_COLUMN
from plaudit.sources.inputs import read_input

# Aggregates a sentence's sorted spelling candidates, scoring only the first (best) one for each word.
_SCORE_SQL = """aggregate(
    _readings,
    named_struct('word_no', -2, 'negates', false, 'score', 0L),
    (last, next) -> IF(next.word_no = last.word_no, last, named_struct(
        'word_no', next.word_no,
        'negates', next.negates,
        'score', last.score + nvl(IF(last.negates AND next.word_no = last.word_no + 1, next.negated, next.plain), 0)
    ))
).score"""

# Without a shuffle in between, the same task sorts both the candidate rows and the per-sentence arrays.
# That takes about three times the memory of the arrays alone, so each task gets a third of the rows.
_TASKS_PER_SHUFFLE_PARTITION = 3


def partition_for_scoring(
    reviews: DataFrame, key: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """Repartition reviews by ``key`` so that scoring their sentences by that key needs no further shuffle."""
    max_partitions = _TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
        reviews.sparkSession
    )
    return reviews.repartition(min(max_partitions, estimate_task_count(reviews)), *key)


class SentimentModel:
    """A sentiment model built from a ``(word, freq)`` spelling dictionary and integer ``(feature, weight)`` pairs.

    A feature is a corrected word, prefixed with ``not_`` if it directly follows a negation. A
    sentence's score is the sum of its feature weights.
    """

    def __init__(self, dictionary: DataFrame, weights: DataFrame):
        self.speller = SpellingCorrector(dictionary)
        is_negated = F.col("feature").startswith(NEGATED_PREFIX)
        word_weights = weights.groupBy(
            F.regexp_replace("feature", f"^{NEGATED_PREFIX}", "").alias("corrected")
        ).agg(
            F.sum(F.when(~is_negated, F.col("weight"))).alias("plain"),
            F.sum(F.when(is_negated, F.col("weight"))).alias("negated"),
        )
        feature_lookup = Lookup(
            weights.selectExpr("feature AS corrected"), "corrected", recompute=True
        )
        self._weights = feature_lookup.derive(word_weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SentimentModel":
        """Load a model from ``spelling_words.parquet`` and ``sentiment_weights.parquet`` in ``model_dir``."""
        return cls(
            read_input(spark, model_dir, "spelling_words"),
            read_input(spark, model_dir, "sentiment_weights"),
        )

    def score(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return each row's ``key``, which must be unique, with the ``word_count`` and ``score`` of its ``sentence``.

        The score is null for a sentence with no words.
        """
        tokens = df.select(
            *key,
            F.explode(F.array(F.coalesce(words("sentence"), F.array()))).alias(
                "_words"
            ),
        )
        tokens = tokens.select(
            *key,
            F.size("_words").alias("word_count"),
            F.posexplode_outer("_words").alias("word_no", "word"),
        )
        weighted_df = self._weights.join(self.speller.readings(tokens))
        weighted_df = weighted_df.withColumn("negates", is_negation(F.col("corrected")))
        # Keep unweighted candidates, as one may be the best correction. Keep the first word so no sentence is dropped.
        relevant_df = weighted_df.filter(
            "nvl(word_no, 0) = 0 OR negates OR plain != 0 OR negated != 0 OR rarity < 0"
        )
        candidate = F.struct(
            "word_no", "rarity", "corrected", "plain", "negated", "negates"
        )
        grouped_df = relevant_df.groupBy(*key).agg(
            F.max("word_count").alias("word_count"),
            F.sort_array(F.collect_list(candidate)).alias("_readings"),
        )
        return grouped_df.select(
            *key,
            "word_count",
            F.when(F.col("word_count") > 0, F.expr(_SCORE_SQL)).alias("score"),
        )

    def score_sentences(
        self, reviews: DataFrame, key: Sequence[str] = (KEY_COLUMN,)
    ) -> DataFrame:
        """Return one row per sentence: ``key``, ``sentence_no``, ``word_count``, ``score`` and ``sentiment``."""
        scored_df = self.score(split_sentences(reviews, key), [*key, "sentence_no"])
        return scored_df.withColumn("sentiment", sentiment_label(F.col("score")))

    def label(
        self,
        reviews: DataFrame,
        key: Sequence[str] = (KEY_COLUMN,),
        text_col: str = "review",
    ) -> DataFrame:
        """Return each row's ``key`` and the ``predicted_sentiment`` of its first sentence, or null if it has none."""
        scored_df = self.score(
            reviews.select(*key, first_sentence(text_col).alias("sentence")), key
        )
        return scored_df.select(
            *key, sentiment_label(F.col("score")).alias("predicted_sentiment")
        )

    def predict(
        self,
        reviews: DataFrame,
        key: Sequence[str] = (KEY_COLUMN,),
        text_col: str = "review",
    ) -> DataFrame:
        """Add ``predicted_sentiment`` to ``reviews``. Duplicate ``key`` values raise an error on evaluation."""
        keyed_df = reviews.withColumn("_key", F.struct(*key))
        duplicate_error = F.raise_error(
            f"the key ({', '.join(key)}) is the same in several rows"
        )
        is_duplicate = (
            F.row_number().over(Window.partitionBy("_key").orderBy("_key")) > 1
        )
        prediction = F.when(is_duplicate, duplicate_error).otherwise(
            F.col("predicted_sentiment")
        )
        labelled_df = keyed_df.join(
            self.label(keyed_df, ["_key"], text_col).hint("merge"), "_key", "left"
        )
        return labelled_df.select(
            *reviews.columns, prediction.alias("predicted_sentiment")
        )
