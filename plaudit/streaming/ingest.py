"""Streaming ingestion of raw dump lines into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.parsing import parse_lines
from plaudit.operators.validation import rejected_lines
from plaudit.schema import SLIM_PROFILE, Profile
from plaudit.streaming.base import StreamJob


class DumpIngest(StreamJob):
    """Appends valid lines to a table typed by ``profile`` and quarantines the rest with a rejection reason.

    The stream must have a ``line_text`` column; its other columns are passed through to both tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, profile: Profile = SLIM_PROFILE
    ):
        super().__init__(folder)
        self._profile = profile
        # The stream never reads its tables, so compaction would only rewrite every line.
        self._accepted = self.table(spark, "reviews", max_changes=None)
        self.quarantine = self.table(spark, "quarantine", max_changes=None)

    def apply(self, batch_df: DataFrame, load: int) -> None:
        passthrough_columns = [name for name in batch_df.columns if name != "line_text"]
        self._accepted.put(
            parse_lines(batch_df, self._profile, keep=passthrough_columns), load
        )
        self.quarantine.put(rejected_lines(batch_df, self._profile), load)

    def read(self) -> DataFrame:
        return self._accepted.read()
