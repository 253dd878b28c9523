"""Sentiment jobs: label the reviews in a raw dump and optionally load them into a table."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.approval import APPROVAL_METRIC_COLUMNS
from plaudit.jobs.approval import PREVIEW_ROWS, MERGE_UPDATE_COLUMNS, open_review_table
from plaudit.jobs.sync import SyncAction, sync_table
from plaudit.operators.approval import approval_lookup
from plaudit.operators.sentiment import SentimentModel
from plaudit.schema import SLIM_PROFILE, TEXT_PROFILE
from plaudit.sources.dumps import DUMP_ORDER, RECORD_ID, read_dump
from plaudit.sources.exports import export_csv
from plaudit.sources.files import require_disjoint_paths
from plaudit.workspace import cached, checkpoint

TABLE_COLUMNS = (
    "app_id",
    *(name for name in SLIM_PROFILE.columns if name != "app_id"),
    *APPROVAL_METRIC_COLUMNS,
    "predicted_sentiment",
)


def run_sentiment_job(
    spark: SparkSession,
    dump_path: str,
    model_dir: str,
    table_path: str,
    export_path: str,
    quoted: bool = False,
) -> SyncAction:
    """Load one dump with approval metrics and ``predicted_sentiment``, and export its labelled rows as CSV.

    The table is created or merged as in the approval job. A merge preserves the original language and
    label of an existing review. See ``plaudit.sources.exports`` for the CSV output location.
    The dump, table and export paths must not overlap.
    """
    require_disjoint_paths(spark, dump_path, table_path, export_path)
    model = SentimentModel.load(spark, model_dir)
    table = open_review_table(spark, table_path)
    with cached(read_dump(spark, dump_path, SLIM_PROFILE, quoted)) as reviews:
        app_approval = approval_lookup(reviews)
        app_approval.table.show(PREVIEW_ROWS)
        labelled_df = checkpoint(app_approval.join(model.predict(reviews, RECORD_ID)))
    labelled_df.select(*TABLE_COLUMNS).show(PREVIEW_ROWS)
    export_csv(labelled_df.select(*TABLE_COLUMNS), export_path)
    # Write the table last so that a run interrupted at any point can be retried from scratch.
    source_df = labelled_df.select(*TABLE_COLUMNS, *DUMP_ORDER)
    return sync_table(
        table,
        source_df,
        order=DUMP_ORDER,
        update_columns=MERGE_UPDATE_COLUMNS,
        delivery_id=RECORD_ID,
    )


def label_dump(
    spark: SparkSession, dump_path: str, model_dir: str, quoted: bool = False
) -> DataFrame:
    """Return a dump's reviews with ``predicted_sentiment``. Shows a preview and writes no output table."""
    reviews = read_dump(spark, dump_path, TEXT_PROFILE, quoted).select(
        *RECORD_ID, *TEXT_PROFILE.columns
    )
    model = SentimentModel.load(spark, model_dir)
    # Limit before scoring: calling show() on the full result would score the whole dump again for twenty rows.
    model.predict(checkpoint(reviews.limit(PREVIEW_ROWS)), RECORD_ID).drop(
        *RECORD_ID
    ).show(PREVIEW_ROWS)
    return model.predict(reviews, RECORD_ID).drop(*RECORD_ID)
