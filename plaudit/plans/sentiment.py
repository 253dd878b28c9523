"""Reports that score reviews with the sentiment model supplied in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs.upkeep import relabel_changed, store_labels
from plaudit.operators import agreement
from plaudit.operators.aspects import aspect_sentiment
from plaudit.operators.sentiment import SentimentModel, partition_for_scoring
from plaudit.schema import KEY_COLUMN
from plaudit.sources.inputs import read_review_updates, read_input, read_review_texts
from plaudit.sources.tables import Table
from plaudit.workspace import scratch_path


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every sentence of every review."""
    model = SentimentModel.load(spark, data_dir)
    return model.score_sentences(
        partition_for_scoring(read_review_texts(spark, data_dir))
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ordered sentence labels to each review, using the first as its predicted sentiment."""
    texts = read_review_texts(spark, data_dir).select(KEY_COLUMN, "review")
    return agreement.with_sentiment_labels(texts, SentimentModel.load(spark, data_dir))


def app_sentiment_vs_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's approval with the predicted sentiment of its reviews."""
    return agreement.app_agreement(
        read_review_texts(spark, data_dir), SentimentModel.load(spark, data_dir)
    )


def sentiment_confusion_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-language confusion matrix of the English model's predictions against ``recommended``."""
    return agreement.confusion_by_language(
        read_review_texts(spark, data_dir), SentimentModel.load(spark, data_dir)
    )


def first_sentence_vs_whole_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-sentence sentiment labels with full-text labels."""
    return agreement.compare_first_sentence_to_full_text(
        read_review_texts(spark, data_dir), SentimentModel.load(spark, data_dir)
    )


def contradicting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviews whose sentiment contradicts ``recommended``, suggesting misclicks, irony or model errors."""
    return agreement.find_sentiment_mismatches(
        read_review_texts(spark, data_dir), SentimentModel.load(spark, data_dir)
    )


def sentiment_relabel_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a label per review, then relabel only the reviews that updates insert or whose text they change."""
    model = SentimentModel.load(spark, data_dir)
    label_table = Table(spark, scratch_path(spark, "labels"), [KEY_COLUMN])
    store_labels(label_table, read_review_texts(spark, data_dir), model)
    return relabel_changed(label_table, read_review_updates(spark, data_dir), model)


def app_aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per app and aspect, such as story, price or controls."""
    aspect_words = read_input(spark, data_dir, "aspect_words")
    return aspect_sentiment(
        read_review_texts(spark, data_dir),
        SentimentModel.load(spark, data_dir),
        aspect_words,
    )
