"""Approximate reports based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs.reach import append_author_sketches
from plaudit.jobs.sync import iter_batches
from plaudit.operators import sketches
from plaudit.operators.sampling import stratified_sample
from plaudit.sources.inputs import read_review_updates, read_review_texts, read_reviews
from plaudit.sources.tables import Table, store
from plaudit.workspace import scratch_path


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts per app and overall from sketches appended on each load."""
    sketch_table = Table(spark, scratch_path(spark, "author-sketches"))
    append_author_sketches(sketch_table, read_reviews(spark, data_dir), load=0)
    for batch_no, batch in iter_batches(read_review_updates(spark, data_dir)):
        append_author_sketches(sketch_table, batch, batch_no)
    return sketches.distinct_authors(sketch_table.read())


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of playtime at review per app and ``recommended`` flag."""
    return sketches.playtime_quantiles(read_reviews(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams in positive and in negative reviews."""
    return sketches.frequent_phrases(read_review_texts(spark, data_dir))


def abbreviated_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% stratified sample for trial runs, covering every app and weighted to preserve its approval."""
    sample = stratified_sample(read_reviews(spark, data_dir), ["app_id", "recommended"])
    return store(sample, scratch_path(spark, "sample"))
