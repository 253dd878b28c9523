"""Refresh a table's derived columns after merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.approval import APPROVAL_METRIC_COLUMNS
from plaudit.jobs.sync import iter_batches
from plaudit.operators.approval import with_app_approval
from plaudit.operators.history import (
    ARRIVAL_ORDER,
    get_latest_updates_per_batch,
    get_latest_updates,
)
from plaudit.operators.lookup import Lookup
from plaudit.operators.sentiment import SentimentModel
from plaudit.schema import KEY_COLUMN
from plaudit.sources.tables import Table
from plaudit.workspace import checkpoint


def load_with_batch_approval(
    table: Table, reviews: DataFrame, updates: DataFrame
) -> None:
    """Load the reviews and upsert each batch, with ``batch_no`` and per-app approval metrics on every row.

    Metrics are computed within each batch, so rows of the same app can have different values.
    """
    table.put(with_app_approval(reviews.withColumn("batch_no", F.lit(0))), load=0)
    for batch_no, batch in iter_batches(updates):
        table.put(
            with_app_approval(
                checkpoint(get_latest_updates_per_batch(batch).drop("update_id"))
            ),
            batch_no,
        )


def recompute_approval(table: Table) -> None:
    """Rewrite the table with per-app approval recomputed over all current rows. Other columns are unchanged."""
    current_df = table.read()
    table.rewrite(
        with_app_approval(current_df.drop(*APPROVAL_METRIC_COLUMNS)).select(
            current_df.columns
        )
    )


def store_labels(label_table: Table, reviews: DataFrame, model: SentimentModel) -> None:
    """Create a table with each review's ``predicted_sentiment`` and a hash of its text."""
    label_table.create(model.predict(_with_text_hash(reviews)).drop("review"))


def relabel_changed(
    label_table: Table, updates: DataFrame, model: SentimentModel
) -> DataFrame:
    """Label reviews that are new or whose latest text differs from the previously labelled version.

    Only those rows are scored and written. Returns them with a ``reason`` (``new`` or ``edited``)
    and their old and new labels.
    """
    latest_updates = Lookup(
        _with_text_hash(
            get_latest_updates(updates.select(*ARRIVAL_ORDER, KEY_COLUMN, "review"))
        ),
        KEY_COLUMN,
    )
    existing_labels = label_table.matching(latest_updates.keys()).selectExpr(
        KEY_COLUMN, "text_digest AS old_digest", "predicted_sentiment AS old_sentiment"
    )
    changed_df = (
        latest_updates.table.join(existing_labels, KEY_COLUMN, "left")
        .filter("NOT text_digest <=> old_digest")
        .withColumn("reason", F.expr("IF(old_digest IS NULL, 'new', 'edited')"))
    )
    relabelled_df = checkpoint(model.predict(checkpoint(changed_df)).drop("review"))
    label_table.put(
        relabelled_df.select(KEY_COLUMN, "text_digest", "predicted_sentiment"),
        label_table.unnumbered_load(),
    )
    return relabelled_df.selectExpr(
        KEY_COLUMN, "reason", "old_sentiment", "predicted_sentiment AS new_sentiment"
    )


def _with_text_hash(reviews: DataFrame) -> DataFrame:
    """Select the key, the review text and its SHA-256 hash, which is empty for null text."""
    digest = F.unhex(F.coalesce(F.sha2("review", 256), F.lit("")))
    return reviews.select(KEY_COLUMN, "review", digest.alias("text_digest"))
