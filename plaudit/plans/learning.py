"""Reports that train models on the reviews. Those that evaluate a model hold out every fifth ``row_index``."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.review import is_english, is_held_out
from plaudit.jobs.incremental import open_incremental_model
from plaudit.jobs.training import (
    train_english_classifier,
    train_multilingual_classifier,
    train_word_weights,
)
from plaudit.models import helpfulness, naive_bayes
from plaudit.models.odds import recommendation_odds
from plaudit.models.topics import extract_app_topics
from plaudit.operators.agreement import compare_models
from plaudit.operators.sentiment import SentimentModel
from plaudit.schema import KEY_COLUMN
from plaudit.sources.inputs import read_review_updates, read_review_texts, read_reviews
from plaudit.sources.tables import store
from plaudit.workspace import scratch_path


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Naive Bayes on English reviews with ``recommended`` as the label, then save and reload the model."""
    return store(
        naive_bayes.train(read_review_texts(spark, data_dir)),
        scratch_path(spark, "model"),
    )


def sentiment_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved model with each batch, subtracting the counts of superseded review versions."""
    model = open_incremental_model(spark, scratch_path(spark, "model"))
    model.start(read_review_texts(spark, data_dir))
    model.apply_batches(read_review_updates(spark, data_dir))
    return model.read()


def trained_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Naive Bayes on the training split and label each held-out review by its first sentence."""
    reviews = read_review_texts(spark, data_dir)
    model = naive_bayes.train(reviews.filter(~is_held_out()))
    return naive_bayes.label_first_sentences(reviews.filter(is_held_out()), model)


def sentiment_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the Naive Bayes model with five-fold cross-validation."""
    return naive_bayes.cross_validate(read_review_texts(spark, data_dir))


def retrained_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a replacement for the model in ``data_dir`` and compare the two on held-out English reviews."""
    english_reviews = read_review_texts(spark, data_dir).filter(is_english())
    model_dir = scratch_path(spark, "model")
    train_word_weights(english_reviews.filter(~is_held_out()), model_dir)
    models = {
        "supplied": SentimentModel.load(spark, data_dir),
        "retrained": SentimentModel.load(spark, model_dir),
    }
    return compare_models(english_reviews.filter(is_held_out()), models)


def sentiment_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a full-text classifier, then predict ``recommended`` for held-out English reviews."""
    return train_english_classifier(
        read_review_texts(spark, data_dir), scratch_path(spark, "classifier")
    )


def multilingual_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and score held-out reviews in all languages, which the English model covers poorly."""
    return train_multilingual_classifier(
        read_review_texts(spark, data_dir), scratch_path(spark, "classifier")
    )


def review_helpfulness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the helpfulness of held-out reviews, for use in ranking reviews without votes."""
    reviews = helpfulness.with_helpful_label(read_reviews(spark, data_dir))
    model = helpfulness.fit(reviews.filter(~is_held_out()))
    return helpfulness.predict(reviews.filter(is_held_out()), model).select(
        KEY_COLUMN, "helpful", "probability"
    )


def recommendation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how playtime, purchase, free copies and early access affect the odds of a recommendation."""
    return recommendation_odds(read_reviews(spark, data_dir))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the reviews, with each topic's top terms and per-app approval."""
    return extract_app_topics(read_review_texts(spark, data_dir))
