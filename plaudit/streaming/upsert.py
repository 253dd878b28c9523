"""Streaming upsert that keeps the latest version of each review, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.operators.lookup import Lookup
from plaudit.operators.ordering import last_per_group
from plaudit.schema import KEY_COLUMN
from plaudit.streaming.base import StreamJob

# Order versions by update timestamp, nulls first. On a tie, an update supersedes the initial row,
# which has no update_id, and a later update supersedes an earlier one.
VERSION_ORDER = ("timestamp_updated", "update_id")


def initial_versions(reviews: DataFrame) -> DataFrame:
    """Add a null ``update_id`` to mark ``reviews`` as the stream's initial snapshot."""
    return reviews.withColumn("update_id", F.lit(None).cast("bigint"))


class ReviewUpsert(StreamJob):
    """Merges a stream of updates into a table initialized from ``reviews``, quarantining rows with a null key."""

    def __init__(self, reviews: DataFrame, folder: str):
        super().__init__(folder)
        self._columns = reviews.columns
        self._table = self.table(reviews.sparkSession, "reviews", [KEY_COLUMN])
        self.quarantine = self.table(reviews.sparkSession, "quarantine")
        self._table.put(initial_versions(reviews), load=0)

    def apply(self, batch_df: DataFrame, load: int) -> None:
        self.quarantine.put(batch_df.filter(~all_not_null(KEY_COLUMN)).distinct(), load)
        valid_df = batch_df.filter(all_not_null(KEY_COLUMN)).select(
            *self._columns, "update_id"
        )
        incoming = Lookup(
            last_per_group(valid_df, [KEY_COLUMN], VERSION_ORDER), KEY_COLUMN
        )
        # Read only the version of each stored row, and write only the incoming rows that are newer.
        version = F.struct(*VERSION_ORDER)
        stored_df = self._table.matching(incoming.keys(), before=load).select(
            KEY_COLUMN, version.alias("_stored")
        )
        joined_df = incoming.table.join(
            stored_df.hint("shuffle_hash"), KEY_COLUMN, "left"
        )
        upserts_df = joined_df.filter(
            F.col("_stored").isNull() | (version > F.col("_stored"))
        )
        self._table.put(upserts_df.drop("_stored"), load)

    def read(self) -> DataFrame:
        return self._table.read().select(self._columns)
