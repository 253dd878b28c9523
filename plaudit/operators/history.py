"""Change tracking for reviews across update batches.

An update is a full review record with an ``update_id`` and a ``batch_no``. The initial snapshot
of reviews is treated as batch 0.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import last_per_group
from plaudit.schema import KEY_COLUMN, REVIEW_COLUMNS

UPDATE_ID_COLUMNS = ("update_id",)
ARRIVAL_ORDER = ("batch_no", *UPDATE_ID_COLUMNS)


def get_latest_updates_per_batch(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` per batch and key, dropping null keys."""
    return last_per_group(
        updates.filter(all_not_null(KEY_COLUMN)),
        ["batch_no", KEY_COLUMN],
        ["update_id"],
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per key across all batches, dropping null keys."""
    return last_per_group(
        updates.filter(all_not_null(KEY_COLUMN)), [KEY_COLUMN], ARRIVAL_ORDER
    )


def key_conflicts(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Report the null and duplicate keys in each batch, and whether the duplicates conflict."""
    problem = (
        F.when(F.col(KEY_COLUMN).isNull(), "null_key")
        .when(F.col("version_count") > 1, "conflicting")
        .otherwise("repeated")
    )
    key_counts = updates.groupBy("batch_no", KEY_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("update_id").alias("delivery_count"),
        F.count_distinct(F.struct(*REVIEW_COLUMNS)).alias("version_count"),
    )
    conflicts = Lookup(
        key_counts.filter(f"{KEY_COLUMN} IS NULL OR row_count > 1"), KEY_COLUMN
    )
    existing_keys = conflicts.keys().join(
        reviews.select(KEY_COLUMN, F.lit(True).alias("stored")), "semi"
    )
    return conflicts.table.join(existing_keys.hint("merge"), KEY_COLUMN, "left").select(
        "batch_no",
        KEY_COLUMN,
        problem.alias("problem"),
        *key_counts.columns[2:],
        F.col("stored").isNotNull().alias("in_table"),
    )


def change_feed(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the change type (insert, update or unchanged) and changed columns per batch and key."""
    matched_reviews = Lookup(updates.select(KEY_COLUMN).distinct(), KEY_COLUMN).join(
        reviews, "semi"
    )
    previous_row = F.lag(F.struct(*REVIEW_COLUMNS)).over(_key_history_window())
    column_diffs_sql = ", ".join(
        f"IF({name} <=> old.{name}, NULL, '{name}')" for name in REVIEW_COLUMNS
    )
    changed_columns = F.expr(
        f"IF(old IS NULL, array(), array_compact(array({column_diffs_sql})))"
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return (
        _union_initial_and_updates(matched_reviews, updates)
        .withColumn("old", previous_row)
        .filter(all_not_null("update_id"))
        .withColumn("changed_columns", changed_columns)
        .select(
            "batch_no",
            KEY_COLUMN,
            change_type.alias("change_type"),
            "changed_columns",
            F.col("old.recommended").alias("old_recommended"),
            F.col("recommended").alias("new_recommended"),
        )
    )


def version_history(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each review's text and recommendation, with batch validity ranges."""
    tracked_columns = ["review", "recommended"]
    states = _union_initial_and_updates(
        reviews.select(KEY_COLUMN, *tracked_columns),
        updates.select(*ARRIVAL_ORDER, KEY_COLUMN, *tracked_columns),
    )
    history_window = _key_history_window()
    is_new_version = ~F.struct(*tracked_columns).eqNullSafe(
        F.lag(F.struct(*tracked_columns)).over(history_window)
    )
    return (
        states.withColumn("opens", is_new_version)
        .filter("opens")
        .select(
            KEY_COLUMN,
            F.row_number().over(history_window).alias("version_no"),
            *tracked_columns,
            F.col("batch_no").alias("from_batch"),
            F.lead("batch_no").over(history_window).alias("to_batch"),
        )
    )


def get_latest_versions(reviews: DataFrame) -> DataFrame:
    """Deduplicate by ``review_id``, keeping the last updated row and counting the crawled ``copies``.

    All rows with a null ``review_id`` are kept.
    """
    fallback_key = F.when(F.col("review_id").isNull(), F.col(KEY_COLUMN))
    copy_count = F.count("*").alias("copies")
    return last_per_group(
        reviews,
        ["review_id", fallback_key],
        ["timestamp_updated", KEY_COLUMN],
        copy_count,
    )


def _union_initial_and_updates(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    initial = reviews.withColumn("batch_no", F.lit(0))
    return initial.unionByName(
        get_latest_updates_per_batch(updates), allowMissingColumns=True
    )


def _key_history_window() -> WindowSpec:
    """Return a per-key window in arrival order, used on input deduplicated to one row per key and batch."""
    return Window.partitionBy(KEY_COLUMN).orderBy(*ARRIVAL_ORDER)
