"""Predict review helpfulness from features available at posting time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import is_finite_non_negative
from plaudit.schema import SEGMENT_COLUMNS

NUMERIC_COLUMNS = (
    "author_playtime_at_review",
    "author_num_reviews",
    "author_num_games_owned",
)
FLAG_COLUMNS = ("recommended", *SEGMENT_COLUMNS)


def with_helpful_label(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a valid vote count and add the ``helpful`` label (at least one helpful vote)."""
    return reviews.filter("votes_helpful >= 0").withColumn(
        "helpful", F.col("votes_helpful") > 0
    )


def fit(reviews: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model to the output of ``with_helpful_label``."""
    features = _feature_columns()
    examples = reviews.select(
        F.array(*features).alias("inputs"),
        F.col("helpful").cast("double").alias("label"),
    )
    # Add one all-zero example per class so the model can be fitted with little or no training data.
    pseudo_examples = reviews.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(features)}) AS inputs", "double(id) AS label"
    )
    training_data = examples.unionByName(pseudo_examples).select(
        array_to_vector("inputs").alias("features"), "label"
    )
    return LogisticRegression(regParam=0.001, tol=1e-4).fit(training_data)


def predict(reviews: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the ``probability`` that each review is found helpful. Votes and comments are not used as features."""
    scored = model.transform(
        reviews.withColumn("features", array_to_vector(F.array(*_feature_columns())))
    )
    return scored.select(
        *reviews.columns, vector_to_array("probability")[1].alias("probability")
    )


def _feature_columns() -> list[Column]:
    """Build the text length, line break, author experience and flag features. Missing values default to 0."""
    log_length = F.log1p(F.length("review"))
    features = [
        log_length,
        log_length * log_length,
        F.log1p(F.regexp_count("review", F.lit("\n"))),
        *(
            F.when(is_finite_non_negative(name), F.log1p(name))
            for name in NUMERIC_COLUMNS
        ),
        *(F.col(name).cast("double") for name in FLAG_COLUMNS),
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]
