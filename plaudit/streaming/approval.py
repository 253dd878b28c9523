"""Streaming jobs that incrementally update approval metrics."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs.incremental import open_incremental_approval
from plaudit.operators.trends import APP_DATE_KEY, daily_approval
from plaudit.streaming.base import StreamJob
from plaudit.streaming.upsert import VERSION_ORDER, initial_versions


class AppApproval(StreamJob):
    """Maintain per-app approval metrics from ``reviews`` and a stream of review updates.

    Each review is counted once, using its latest version; superseded versions are retracted.
    """

    def __init__(self, reviews: DataFrame, folder: str):
        super().__init__(folder)
        self._approval = open_incremental_approval(
            reviews.sparkSession, folder, VERSION_ORDER
        )
        self._approval.start(initial_versions(reviews))

    def apply(self, batch_df: DataFrame, load: int) -> None:
        self._approval.apply(batch_df, load)

    def read(self) -> DataFrame:
        return self._approval.read()


class DailyApproval(StreamJob):
    """Aggregate a stream of reviews into approval metrics by app and review creation date.

    There is no watermark, because late-arriving reviews must always count towards their date. The
    state is two counters per app and day, and each micro-batch writes only the days that it updated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._days = self.table(spark, "days", APP_DATE_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return daily_approval(stream_df)

    def apply(self, batch_df: DataFrame, load: int) -> None:
        if load in self._days.loads():
            # Force evaluation of a replayed batch: Spark only commits aggregation state for computed batches.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._days.put(batch_df, load)

    def read(self) -> DataFrame:
        return self._days.read()
