"""Approval job: enrich a raw dump's reviews with per-app approval metrics and load them into a keyed table."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.approval import APPROVAL_METRIC_COLUMNS
from plaudit.jobs.sync import SyncAction, sync_table
from plaudit.operators.approval import approval_lookup
from plaudit.schema import CORE_COLUMNS, FULL, KEY_COLUMN
from plaudit.sources.dumps import DUMP_ORDER, RECORD_ID, read_dump
from plaudit.sources.tables import Table
from plaudit.workspace import cached

PREVIEW_ROWS = 20

# Columns to update when a later dump matches an existing review.
MERGE_UPDATE_COLUMNS = (*CORE_COLUMNS, *APPROVAL_METRIC_COLUMNS)


def run_approval_job(
    spark: SparkSession, dump_path: str, table_path: str, quoted: bool = False
) -> SyncAction:
    """Load one dump, creating the table if it does not exist and merging on ``row_index`` otherwise.

    Records that do not match the full profile are dropped; see ``read_dump`` for ``quoted``. Metrics
    are computed from this dump only. When merging, the last record is used for each duplicate key.
    Read the result with ``open_review_table``.
    """
    with cached(read_dump(spark, dump_path, FULL, quoted)) as reviews:
        return load_with_approval(reviews, open_review_table(spark, table_path))


def load_with_approval(
    reviews: DataFrame, table: Table, load: int | None = None
) -> SyncAction:
    """Preview a dump's per-app approval metrics, join them to its reviews, and sync the table."""
    app_approval = approval_lookup(reviews)
    app_approval.table.show(PREVIEW_ROWS)
    return sync_table(
        table,
        app_approval.join(reviews),
        load,
        DUMP_ORDER,
        MERGE_UPDATE_COLUMNS,
        delivery_id=RECORD_ID,
    )


def open_review_table(spark: SparkSession, path: str) -> Table:
    """Open the review table at ``path``, keyed by ``row_index``."""
    return Table(spark, path, [KEY_COLUMN])
