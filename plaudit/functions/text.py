"""Sentence splitting, tokenization and negation handling for the sentiment models. Text is never normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a full span between sentence delimiters that contains a letter or number. The lookbehind and
# possessive quantifiers keep matching linear in the length of the text.
SENTENCE_PATTERN = r"(?<![^.!?\n])[^.!?\n\p{L}\p{N}]*+[\p{L}\p{N}][^.!?\n]*+"
WORD_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)?"

NEGATIONS = ("not", "no", "never")
NEGATION_SUFFIX = "n't"
NEGATED_PREFIX = "not_"


def extract_sentences(text: Column | str) -> Column:
    """Return the untrimmed sentences in order, or null for null text."""
    return F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)


def first_sentence(text: Column | str) -> Column:
    """Return the first sentence, or null if there is none."""
    return F.regexp_substr(text, F.lit(SENTENCE_PATTERN))


def words(text: Column | str) -> Column:
    """Return the lowercase word tokens in order, or null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def is_negation(word: Column) -> Column:
    """Check whether ``word`` negates the next word."""
    return word.isin(*NEGATIONS) | word.endswith(NEGATION_SUFFIX)


def negated(word: Column | str) -> Column:
    """Return the prefixed feature used for ``word`` when it directly follows a negation."""
    return F.concat(F.lit(NEGATED_PREFIX), word)


def feature(word: Column, previous_word: Column) -> Column:
    """Return ``word``, adding the negation prefix if the previous word in the sentence negates it."""
    return F.when(is_negation(previous_word), negated(word)).otherwise(word)


def sentiment_label(score: Column) -> Column:
    """Map the sign of a score to ``positive``, ``negative`` or ``neutral``. A null score yields null."""
    return (
        F.when(score > 0, "positive")
        .when(score < 0, "negative")
        .when(score == 0, "neutral")
    )
