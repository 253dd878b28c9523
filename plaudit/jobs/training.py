"""Train, save and evaluate models that predict ``recommended``. A model is never trained on its test reviews."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import is_english, is_held_out, normalized_language
from plaudit.models import naive_bayes, text_classifier
from plaudit.models.evaluation import area_under_roc, classification_report
from plaudit.operators.tokens import build_vocabulary
from plaudit.schema import KEY_COLUMN
from plaudit.sources.tables import store

# Weights are log-odds scaled by 1000 and stored as integers, so that a sentence's score does not
# depend on summation order.
WEIGHT_SCALE = 1000
REPORT_ROWS = 100


def train_word_weights(
    reviews: DataFrame, model_dir: str, min_reviews: int = 5
) -> None:
    """Train a model for the sentiment jobs on the English reviews and write it to a new directory.

    Words that appear in fewer than ``min_reviews`` reviews are excluded from the spelling dictionary,
    so that rare misspellings get corrected.
    """
    vocabulary = build_vocabulary(reviews.filter(is_english())).filter(
        F.col("review_count") >= min_reviews
    )
    vocabulary.write.parquet(f"{model_dir}/spelling_words.parquet")
    weights = naive_bayes.train(reviews).filter(
        F.col("feature") != naive_bayes.PRIOR_FEATURE
    )
    scaled_weight = F.round(F.col("weight") * WEIGHT_SCALE).cast("int").alias("weight")
    weights.select("feature", scaled_weight).write.parquet(
        f"{model_dir}/sentiment_weights.parquet"
    )


def train_english_classifier(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Fit a classifier on the English training reviews and return its predictions for the held-out set.

    Writes the ``model``, the saved model's ``predictions`` and their ``quality`` metrics to
    ``output_dir``, which must be new. Also shows the metrics.
    """
    english_reviews = reviews.filter(is_english())
    terms = text_classifier.english_terms()
    text_classifier.fit(english_reviews.filter(~is_held_out()), terms).save(
        f"{output_dir}/model"
    )
    scored_df = text_classifier.predict(
        english_reviews.filter(is_held_out()),
        terms,
        PipelineModel.load(f"{output_dir}/model"),
    )
    predictions = store(
        scored_df.selectExpr(
            KEY_COLUMN,
            "recommended",
            "probability",
            "probability >= 0.5 AS predicted_recommended",
        ),
        f"{output_dir}/predictions",
    )
    store(
        classification_report(predictions, "recommended", "predicted_recommended"),
        f"{output_dir}/quality",
    ).show()
    return predictions


def train_multilingual_classifier(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Like ``train_english_classifier``, but train one model on all languages and report ROC AUC per language."""
    terms = text_classifier.multilingual_terms()
    model = text_classifier.fit(reviews.filter(~is_held_out()), terms)
    model.save(f"{output_dir}/model")
    scored_df = text_classifier.predict(reviews.filter(is_held_out()), terms, model)
    predictions = store(
        scored_df.select(
            KEY_COLUMN,
            normalized_language().alias("lang"),
            "recommended",
            F.col("probability").alias("score"),
        ),
        f"{output_dir}/predictions",
    )
    metrics = store(
        area_under_roc(predictions, "recommended", "score", ["lang"]),
        f"{output_dir}/quality",
    )
    metrics.orderBy(F.desc("review_count")).show(REPORT_ROWS)
    return predictions
