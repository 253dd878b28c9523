"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import is_finite_non_negative, all_not_null
from plaudit.operators.approval import verdicts
from plaudit.operators.tokens import split_sentences, word_pairs

# 2**14 registers: at most about 8 KB per sketch, for a standard error of 0.8%.
HLL_LG_K = 14

# The error of a frequent-items sketch with capacity m is at most this value / m, as a fraction of the total count.
FREQUENT_ITEMS_ERROR = 3.5

# Limits merge fan-in: sketches from a million tasks are merged a thousand at a time.
MERGE_GROUPS = 1000


def author_sketches(reviews: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the authors of each app."""
    valid_df = reviews.filter(all_not_null("app_id", "author_id"))
    return valid_df.groupBy("app_id").agg(
        F.hll_sketch_agg("author_id", HLL_LG_K).alias("sketch")
    )


def distinct_authors(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads to estimate distinct authors per app and store-wide."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    app_sketches = (
        sketches.groupBy("app_id").agg(merged_sketch).withColumn("level", F.lit("app"))
    )
    store_sketch = sketches.agg(merged_sketch).withColumn("level", F.lit("store"))
    return app_sketches.unionByName(store_sketch, allowMissingColumns=True).select(
        "level", "app_id", F.hll_sketch_estimate("sketch").alias("reviewer_estimate")
    )


def playtime_quantiles(reviews: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 of playtime at review time, per app and recommendation."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    playtime_col = "author_playtime_at_review"
    estimates = F.percentile_approx(
        playtime_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        verdicts(reviews)
        .filter(is_finite_non_negative(playtime_col))
        .groupBy("app_id", "recommended")
        .agg(
            F.count("*").alias("review_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def frequent_phrases(
    reviews: DataFrame, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the bigrams with a relative frequency of at least ``support``, per recommendation.

    Frequencies are accurate to within ``error``, so bigrams as rare as ``support - 2 * error`` may
    also be returned. The text is scanned once and the bigrams are not shuffled: each task builds a
    frequent-items sketch, and the sketches are merged in two stages.
    """
    if not 0 < 2 * error < support:
        raise ValueError("error must be positive and less than half of support")
    capacity = math.ceil(FREQUENT_ITEMS_ERROR / error)
    top_k = math.ceil(1 / (support - 2 * error))
    sentences = split_sentences(
        reviews.filter(all_not_null("recommended")), ["recommended"]
    )
    shard = F.spark_partition_id() % MERGE_GROUPS
    partial_sketches = (
        word_pairs(sentences, ["recommended"])
        .filter(all_not_null("previous_word", "word"))
        .select(
            "recommended",
            shard.alias("shard"),
            F.concat_ws(" ", "previous_word", "word").alias("phrase"),
        )
        .groupBy("recommended", "shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {capacity}) AS sketch"),
            F.count("*").alias("phrases"),
        )
    )
    return (
        partial_sketches.groupBy("recommended")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("phrases").alias("phrase_total"),
        )
        .selectExpr(
            "recommended",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (phrase, estimated_count)",
            "phrase_total",
        )
        .filter(F.col("estimated_count") >= (support - error) * F.col("phrase_total"))
    )
