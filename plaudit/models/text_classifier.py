"""MLlib pipeline that predicts ``recommended`` from the full review text.

Uses Naive Bayes on binary hashed term features. Model size is independent of vocabulary size,
training scans the text once and keeps only counts, and scoring requires no shuffle.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import normalized_language, all_not_null
from plaudit.functions.text import feature, extract_sentences, words
from plaudit.operators.lookup import Lookup
from plaudit.workspace import checkpoint

HASH_BUCKETS = 2**18
SMOOTHING = 3.0

# Sentinel bucket that contains every review and sorts first. Its counts are the per-class totals.
ALL_REVIEWS_BUCKET = -1

# Scripts in which a run of letters is a phrase or a compound rather than a word.
UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def english_terms() -> Column:
    """Tokenize each sentence into words, marking those that follow a negation."""

    def mark_negations(tokens: Column) -> Column:
        return F.transform(
            tokens, lambda token, i: feature(token, F.get(tokens, i - 1))
        )

    return F.flatten(
        F.transform(F.transform(extract_sentences("review"), words), mark_negations)
    )


def multilingual_terms() -> Column:
    """Extract unigrams and bigrams from the review text.

    A token is a word, or a single character in scripts without spaces. Bigrams approximate
    language-specific word segmentation and negation handling.
    """

    def with_bigrams(tokens: Column) -> Column:
        return F.concat(
            tokens,
            F.transform(
                tokens, lambda token, i: F.concat_ws(" ", F.get(tokens, i - 1), token)
            ),
        )

    tokens = words(
        F.regexp_replace(
            F.coalesce("review", F.lit("")), UNSPACED_SCRIPT_PATTERN, " $0 "
        )
    )
    return F.flatten(F.transform(F.array(tokens), with_bigrams))


def fit(reviews: DataFrame, terms: Column) -> PipelineModel:
    """Fit the pipeline to reviews with a non-null ``recommended`` label.

    Classes are balanced to have equal total term weight within each language. Otherwise borderline
    predictions would favour the majority class, and all words in a language with a higher
    recommendation rate would be learned as positive.
    """
    labelled = reviews.filter(all_not_null("recommended")).select(
        normalized_language().alias("lang"),
        F.col("recommended").cast("double").alias("label"),
        F.coalesce(F.array_distinct(terms), F.array()).alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    counts = checkpoint(_bucket_counts(hashing_tf.transform(labelled)))
    term_totals = counts.filter(F.col("bucket") == ALL_REVIEWS_BUCKET).selectExpr(
        "lang", "label", "term_count + 1 AS volume"
    )
    class_weights = term_totals.selectExpr(
        "lang", "label", "avg(volume) OVER (PARTITION BY lang) / volume AS weight"
    )
    examples = checkpoint(
        _class_means(Lookup(class_weights, ["lang", "label"]).join(counts))
    )
    return PipelineModel(
        [hashing_tf, NaiveBayes(weightCol="weight", smoothing=SMOOTHING).fit(examples)]
    )


def predict(reviews: DataFrame, terms: Column, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` that each review recommends its app. Null text is treated as empty."""
    scored = model.transform(reviews.withColumn("terms", F.coalesce(terms, F.array())))
    return scored.select(
        *reviews.columns, vector_to_array("probability")[1].alias("probability")
    )


def _bucket_counts(hashed_reviews: DataFrame) -> DataFrame:
    """Compute ``review_count`` per language, label and bucket, plus ``term_count`` for ``ALL_REVIEWS_BUCKET``."""
    buckets = F.array_append(F.unwrap_udt("features")["indices"], ALL_REVIEWS_BUCKET)
    sentinel_term_count = F.when(
        F.col("bucket") == ALL_REVIEWS_BUCKET, F.col("term_count")
    )
    return (
        hashed_reviews.select(
            "lang",
            "label",
            F.size("terms").alias("term_count"),
            buckets.alias("buckets"),
        )
        # A plain explode makes Spark filter on the array first, which tokenizes every review a second time.
        .select(
            "lang", "label", "term_count", F.explode_outer("buckets").alias("bucket")
        )
        .groupBy("lang", "label", "bucket")
        .agg(
            F.count("*").alias("review_count"),
            F.sum(sentinel_term_count).alias("term_count"),
        )
    )


def _class_means(weighted_counts: DataFrame) -> DataFrame:
    """Aggregate to one example per label: the weighted mean of its reviews' ``features`` and their total ``weight``.

    Naive Bayes depends only on weighted sums, so this yields the same model as training on individual reviews.
    """
    weighted_sums = weighted_counts.selectExpr(
        "label", "bucket", "weight * review_count AS total"
    )
    # Add one all-zero example per class to fill in unused buckets and allow the model to be fitted
    # with little or no training data.
    pseudo_counts = weighted_counts.sparkSession.range(
        ALL_REVIEWS_BUCKET, HASH_BUCKETS
    ).selectExpr(
        "explode(array(0D, 1D)) AS label",
        "int(id) AS bucket",
        f"double(id = {ALL_REVIEWS_BUCKET}) AS total",
    )
    totals = (
        weighted_sums.unionByName(pseudo_counts)
        .groupBy("label", "bucket")
        .agg(F.sum("total").alias("total"))
    )
    class_totals = totals.groupBy("label").agg(
        F.expr("sort_array(collect_list(struct(bucket, total))).total AS totals")
    )
    weight = F.col("totals")[0]
    means = F.transform(
        F.slice("totals", 2, HASH_BUCKETS), lambda total: total / weight
    )
    return class_totals.select(
        "label", weight.alias("weight"), array_to_vector(means).alias("features")
    )
