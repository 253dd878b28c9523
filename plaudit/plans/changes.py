"""Upserts of update batches into the review table, and reports on the resulting changes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.approval import APPROVAL_METRIC_COLUMNS, flag_counts
from plaudit.jobs.approval import open_review_table
from plaudit.jobs.incremental import open_incremental_approval
from plaudit.jobs.publish import publish_table
from plaudit.jobs.sync import merge_batches, overwrite_from_batches
from plaudit.jobs.upkeep import load_with_batch_approval, recompute_approval
from plaudit.operators import history
from plaudit.schema import CORE_COLUMNS, KEY_COLUMN, REVIEW_SCHEMA
from plaudit.sources.exports import read_export
from plaudit.sources.inputs import read_review_updates, read_reviews
from plaudit.sources.tables import store
from plaudit.workspace import scratch_path

PUBLISHED_VIEW = "published_reviews"


def upsert_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the review table and upsert every batch, overwriting all columns of matched rows."""
    table = open_review_table(spark, scratch_path(spark, "reviews"))
    table.create(read_reviews(spark, data_dir))
    overwrite_from_batches(table, read_review_updates(spark, data_dir))
    return table.read()


def upsert_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the review table and upsert every batch, writing only the core columns.

    The core columns exclude the merge key, so inserted rows have a null key and never match a later batch.
    """
    table = open_review_table(spark, scratch_path(spark, "reviews"))
    table.create(read_reviews(spark, data_dir))
    merge_batches(
        table, read_review_updates(spark, data_dir), CORE_COLUMNS, CORE_COLUMNS
    )
    return table.read()


def review_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review table, upsert the updates, republish, and return per-app counts from each output."""
    table = open_review_table(spark, scratch_path(spark, "reviews"))
    destinations = (
        PUBLISHED_VIEW,
        scratch_path(spark, "published-parquet"),
        scratch_path(spark, "published-csv"),
    )
    table.create(read_reviews(spark, data_dir))
    publish_table(table, *destinations)
    table.put(
        history.get_latest_updates(read_review_updates(spark, data_dir)).drop(
            *history.ARRIVAL_ORDER
        ),
        load=1,
    )
    published = publish_table(table, *destinations)

    outputs = {
        "sql": spark.table(PUBLISHED_VIEW),
        "parquet": spark.read.schema(REVIEW_SCHEMA).parquet(published.parquet),
        "csv": read_export(spark, published.csv, REVIEW_SCHEMA),
    }
    combined = reduce(
        DataFrame.unionByName,
        (df.withColumn("outlet", F.lit(name)) for name, df in outputs.items()),
    )
    return combined.groupBy("outlet", "app_id").agg(
        F.count("*").alias("review_count"),
        *flag_counts(),
        F.count("review").alias("text_count"),
        F.expr("nvl(sum(length(review)), 0) AS text_length"),
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate keys that would insert unmatchable rows or make a merge ambiguous."""
    return history.key_conflicts(
        read_reviews(spark, data_dir), read_review_updates(spark, data_dir)
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed showing downstream consumers which keys and columns each batch modified."""
    return history.change_feed(
        read_reviews(spark, data_dir), read_review_updates(spark, data_dir)
    )


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of review texts and recommendations, with each version's effective batch range."""
    versions = history.version_history(
        read_reviews(spark, data_dir), read_review_updates(spark, data_dir)
    )
    return store(versions, scratch_path(spark, "history"))


def approval_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored per-app summary and return its snapshot after each batch."""
    approval = open_incremental_approval(spark, scratch_path(spark, "approval"))
    approval.start(read_reviews(spark, data_dir))
    approval.apply_batches(read_review_updates(spark, data_dir))
    return approval.history("batch_no")


def stale_approval_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches with batch-level approval metrics, then recompute each app's approval over the full table.

    Returns each row's previous percentage alongside the recomputed metrics.
    """
    table = open_review_table(spark, scratch_path(spark, "reviews"))
    load_with_batch_approval(
        table, read_reviews(spark, data_dir), read_review_updates(spark, data_dir)
    )
    stale = table.read().selectExpr(KEY_COLUMN, "percentage_liked AS old_percentage")
    recompute_approval(table)
    return (
        table.read()
        .join(stale.hint("merge"), KEY_COLUMN)
        .select(
            KEY_COLUMN, "app_id", "batch_no", "old_percentage", *APPROVAL_METRIC_COLUMNS
        )
    )
