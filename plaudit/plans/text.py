"""Text analysis reports on reviews."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.review import is_english
from plaudit.operators import terms, tokens
from plaudit.operators.spelling import SpellingCorrector
from plaudit.sources.inputs import read_input, read_review_texts
from plaudit.workspace import scratch_path


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every review into its ordered sentences, the unit that the sentiment model labels."""
    return tokens.split_sentences(read_review_texts(spark, data_dir))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every sentence of every review into ordered, lowercase tokens."""
    return tokens.split_tokens(read_review_texts(spark, data_dir))


def spelling_vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a domain-specific spelling dictionary from the English reviews."""
    path = f"{scratch_path(spark, 'model')}/spelling_words.parquet"
    vocabulary_df = tokens.build_vocabulary(
        read_review_texts(spark, data_dir).filter(is_english())
    )
    vocabulary_df.write.parquet(path)
    return spark.read.schema(vocabulary_df.schema).parquet(path)


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling correction applied to each out-of-vocabulary word before scoring."""
    corrector = SpellingCorrector(read_input(spark, data_dir, "spelling_words"))
    return (
        corrector.correct(tokens.word_counts(read_review_texts(spark, data_dir)))
        .filter("NOT listed")
        .drop("listed")
    )


def app_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms that distinguish each app's English reviews from those of other apps."""
    return terms.distinctive_terms(
        read_review_texts(spark, data_dir).filter(is_english())
    )


def app_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's top ten terms by lift in negative versus positive English reviews."""
    return terms.complaint_terms(
        read_review_texts(spark, data_dir).filter(is_english())
    )
