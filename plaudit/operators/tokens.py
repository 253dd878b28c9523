"""Tokenize reviews into sentences and words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import extract_sentences, words
from plaudit.schema import KEY_COLUMN


def split_sentences(
    df: DataFrame, keep: Sequence[str] = (KEY_COLUMN,), text_col: str = "review"
) -> DataFrame:
    """Return one row per sentence: the ``keep`` columns, a 0-based ``sentence_no`` and the trimmed ``sentence``."""
    sentences = df.select(
        *keep,
        F.posexplode(extract_sentences(text_col)).alias("sentence_no", "sentence")
    )
    return sentences.withColumn("sentence", F.btrim("sentence", F.lit(" \t\r")))


def split_tokens(
    df: DataFrame, keep: Sequence[str] = (KEY_COLUMN,), text_col: str = "review"
) -> DataFrame:
    """Return one row per word: the ``keep`` columns, ``sentence_no``, a 0-based ``token_no`` and the ``token``."""
    indexed_tokens = F.posexplode(words("sentence")).alias("token_no", "token")
    return split_sentences(df, keep, text_col).select(
        *keep, "sentence_no", indexed_tokens
    )


def word_pairs(
    df: DataFrame, keep: Sequence[str], text_col: str = "sentence"
) -> DataFrame:
    """Return one row per ``word`` with its ``word_no`` and ``previous_word`` (null for the first word).

    A sentinel row with a null ``word`` follows the last word. Every input row, even one with no
    words, produces exactly one sentinel, whose ``word_no`` equals the word count.
    """
    tokenized_df = df.select(
        *keep, F.coalesce(words(text_col), F.array()).alias("word")
    )
    pairs = F.arrays_zip("word", F.array_prepend("word", None).alias("previous_word"))
    return tokenized_df.select(
        *keep, F.posexplode(pairs).alias("word_no", "_pair")
    ).select(*keep, "word_no", "_pair.word", "_pair.previous_word")


def word_counts(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word``."""
    tokens = df.select(F.explode(words(text_col)).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def build_vocabulary(df: DataFrame, text_col: str = "review") -> DataFrame:
    """Build a spelling dictionary: each ``word``, its ``freq`` and the ``review_count`` of rows containing it."""
    # Concatenate each row's words with its distinct words, so a single explode yields both counts.
    tokens = df.select(words(text_col).alias("words")).select(
        F.size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "place", "word"
        ),
    )
    return tokens.groupBy("word").agg(
        F.expr("count_if(place < length) AS freq"),
        F.expr("count_if(place >= length) AS review_count"),
    )
