"""Enrich streaming review updates with sentiment and app approval metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.approval import APPROVAL_METRIC_COLUMNS
from plaudit.operators.approval import summarize
from plaudit.operators.lookup import Lookup
from plaudit.operators.sentiment import SentimentModel
from plaudit.schema import KEY_COLUMN
from plaudit.streaming.base import StreamJob
from plaudit.workspace import checkpoint

_PASSTHROUGH_COLUMNS = ("update_id", KEY_COLUMN, "app_id", "recommended")


class ReviewEnrichment(StreamJob):
    """Append each review update once, with its ``predicted_sentiment`` and its app's stored approval metrics.

    Approval metrics are computed from ``reviews`` when the job first starts; the stream never updates
    them. Updates are deduplicated against the IDs in the output table, so duplicates are detected
    however late they arrive, without in-memory state.
    """

    def __init__(self, reviews: DataFrame, model: SentimentModel, folder: str):
        super().__init__(folder)
        self._model = model
        self._enriched = self.table(reviews.sparkSession, "enriched")
        approval_table = self.table(reviews.sparkSession, "approval")
        approval_table.put(summarize(reviews), load=0)
        self._approval = Lookup(approval_table.read(), "app_id")

    def apply(self, batch_df: DataFrame, load: int) -> None:
        new_updates_df = checkpoint(
            self._unseen(batch_df.select(*_PASSTHROUGH_COLUMNS, "review").distinct())
        )
        enriched_df = self._approval.join(
            self._model.predict(new_updates_df, key=["update_id"])
        )
        self._enriched.put(
            enriched_df.select(
                *_PASSTHROUGH_COLUMNS, "predicted_sentiment", *APPROVAL_METRIC_COLUMNS
            ),
            load,
        )

    def read(self) -> DataFrame:
        return self._enriched.read()

    def _unseen(self, updates_df: DataFrame) -> DataFrame:
        if not self._enriched.exists():
            return updates_df
        # IDs increase over time, so this lower bound lets Parquet statistics skip nearly all earlier output.
        min_update_id = updates_df.agg(F.min("update_id")).first()[0]
        existing_ids_df = (
            self._enriched.read()
            .filter(F.col("update_id") >= min_update_id)
            .select("update_id")
        )
        return updates_df.join(existing_ids_df, "update_id", "anti")
