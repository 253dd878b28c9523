"""Multinomial Naive Bayes with add-one smoothing, trained with ``recommended`` as the label.

The model is stored as a DataFrame ``(feature, positive_count, negative_count, weight)``, so it scales to any
vocabulary size. The class prior is represented as an extra feature that occurs exactly once per review.

McCallum and Nigam, "A Comparison of Event Models for Naive Bayes Text Classification", 1998.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.review import fold, is_english, all_not_null
from plaudit.functions.text import (
    feature,
    first_sentence,
    extract_sentences,
    sentiment_label,
)
from plaudit.models.evaluation import classification_report
from plaudit.operators.lookup import Lookup
from plaudit.operators.tokens import word_pairs
from plaudit.schema import KEY_COLUMN
from plaudit.workspace import checkpoint_with_metrics

PRIOR_FEATURE = "<prior>"


def filter_training_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to English reviews with a non-null ``recommended`` label."""
    return reviews.filter(is_english() & all_not_null("recommended"))


def features(
    df: DataFrame, keep_columns: Sequence[str], text_column: str = "review"
) -> DataFrame:
    """Explode the text into one row per ``feature`` occurrence, plus one ``PRIOR_FEATURE`` row per input row."""
    sentences = df.select(
        *keep_columns,
        F.posexplode_outer(extract_sentences(text_column)).alias(
            "sentence_no", "sentence"
        ),
    )
    word = F.col("word")
    is_first_sentence = F.coalesce("sentence_no", F.lit(0)) == 0
    feature_name = F.when(word.isNotNull(), feature(word, F.col("previous_word"))).when(
        is_first_sentence, PRIOR_FEATURE
    )
    return (
        word_pairs(sentences, [*keep_columns, "sentence_no"])
        .filter(word.isNotNull() | is_first_sentence)
        .select(*keep_columns, feature_name.alias("feature"))
    )


def class_counts(occurrences: DataFrame, by: Sequence[str] = ("feature",)) -> DataFrame:
    """Count each feature's occurrences in positive and negative reviews."""
    return occurrences.groupBy(*by).agg(
        F.count_if("recommended").alias("positive_count"),
        F.count_if(~F.col("recommended")).alias("negative_count"),
    )


def count_features(reviews: DataFrame) -> DataFrame:
    """Count features per class over the training rows in ``reviews``. The counts are additive across batches."""
    return class_counts(features(filter_training_reviews(reviews), ["recommended"]))


def weigh(counts: DataFrame) -> DataFrame:
    """Add each feature's log-odds ``weight``. Return an empty model unless both classes are present."""
    counts, totals = checkpoint_with_metrics(counts, **_totals())
    if not totals.both_classes:
        return counts.filter(F.lit(False)).withColumn(
            "weight", F.lit(None).cast("double")
        )
    total_literals = (
        F.lit(totals[name])
        for name in ("positive_total", "negative_total", "vocabulary")
    )
    return counts.withColumn("weight", _log_odds_weight(*total_literals))


def train(reviews: DataFrame) -> DataFrame:
    """Train the model on labelled English reviews."""
    return weigh(count_features(reviews))


def label_first_sentences(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``score`` and ``predicted_sentiment`` of each review's first sentence, along with ``recommended``.

    A sentence with no in-vocabulary features is neutral. Both outputs are null if there is no sentence
    or the model is empty.
    """
    group_columns = [KEY_COLUMN, "recommended"]
    occurrences = features(
        reviews.withColumn("review", first_sentence("review")), group_columns
    )
    is_word = F.col("feature") != PRIOR_FEATURE
    scored = (
        Lookup(model.select("feature", "weight"), "feature")
        .join(occurrences)
        .groupBy(*group_columns)
        .agg(
            F.when(F.bool_or(is_word), F.sum("weight")).alias("score"),
            F.bool_or(is_word & all_not_null("weight")).alias("informed"),
        )
    )
    label = F.when(F.col("informed"), sentiment_label(F.col("score"))).when(
        all_not_null("score"), "neutral"
    )
    return scored.select(*group_columns, "score", label.alias("predicted_sentiment"))


def cross_validate(reviews: DataFrame) -> DataFrame:
    """Run k-fold cross-validation on the full review text and return classification metrics per fold.

    Features are counted per fold, and each fold's model is derived by subtracting its counts from the totals.
    Training all models therefore takes one pass over the text, and scoring takes another.
    """
    group_columns = [KEY_COLUMN, "fold", "recommended"]
    occurrences = features(
        filter_training_reviews(reviews).withColumn("fold", fold()), group_columns
    )
    return classification_report(
        Lookup(
            _fold_weights(class_counts(occurrences, ["feature", "fold"])),
            ["feature", "fold"],
        )
        .join(occurrences, "inner")
        .groupBy(*group_columns)
        .agg((F.sum("weight") > 0).alias("predicted")),
        actual="recommended",
        predicted="predicted",
        by=["fold"],
    )


def _fold_weights(counts: DataFrame) -> DataFrame:
    """Compute out-of-fold weights for each fold's features, excluding those absent from all other folds."""
    feature_window = Window.partitionBy("feature")
    out_of_fold_counts = {
        f"{name}_elsewhere": F.sum(f"{name}_count").over(feature_window)
        - F.col(f"{name}_count")
        for name in ("positive", "negative")
    }
    is_word = F.col("feature") != PRIOR_FEATURE
    counts, global_totals = checkpoint_with_metrics(
        counts.withColumns(
            {**out_of_fold_counts, "first_fold": F.min("fold").over(feature_window)}
        ),
        positive=_totals()["positive_total"],
        negative=_totals()["negative_total"],
        vocabulary=F.count_if(is_word & (F.col("fold") == F.col("first_fold"))),
    )
    in_training_folds = F.expr("positive_elsewhere + negative_elsewhere > 0")
    training_totals = counts.groupBy("fold").agg(
        (global_totals.positive - _totals()["positive_total"]).alias("positive_total"),
        (global_totals.negative - _totals()["negative_total"]).alias("negative_total"),
        (global_totals.vocabulary - F.count_if(is_word & ~in_training_folds)).alias(
            "vocabulary"
        ),
        F.bool_or(
            ~is_word & F.expr("positive_elsewhere > 0 AND negative_elsewhere > 0")
        ).alias("both_classes"),
    )
    # One row per fold, so broadcasting it is safe at any scale.
    valid_folds = F.broadcast(training_totals.filter("both_classes"))
    weight = _log_odds_weight(
        F.col("positive_total"), F.col("negative_total"), F.col("vocabulary")
    )
    return (
        counts.filter(in_training_folds)
        .selectExpr(
            "feature",
            "fold",
            "positive_elsewhere AS positive_count",
            "negative_elsewhere AS negative_count",
        )
        .join(valid_folds, "fold")
        .select("feature", "fold", weight.alias("weight"))
    )


def _totals() -> dict[str, Column]:
    """Return the aggregate expressions that summarise a DataFrame of class counts."""
    return {
        "positive_total": F.expr(
            f"coalesce(sum(IF(feature = '{PRIOR_FEATURE}', 0, positive_count)), 0)"
        ),
        "negative_total": F.expr(
            f"coalesce(sum(IF(feature = '{PRIOR_FEATURE}', 0, negative_count)), 0)"
        ),
        "vocabulary": F.expr(f"count_if(feature != '{PRIOR_FEATURE}')"),
        "both_classes": F.expr(
            f"bool_or(feature = '{PRIOR_FEATURE}' AND positive_count > 0 AND negative_count > 0)"
        ),
    }


def _log_odds_weight(
    positive_total: Column, negative_total: Column, vocabulary_size: Column
) -> Column:
    positive_count = F.col("positive_count")
    negative_count = F.col("negative_count")
    return F.when(
        F.col("feature") == PRIOR_FEATURE,
        F.log(F.try_divide(positive_count, negative_count)),
    ).otherwise(
        F.log(F.try_divide(positive_count + 1, positive_total + vocabulary_size))
        - F.log(F.try_divide(negative_count + 1, negative_total + vocabulary_size))
    )
