"""Shared support for streaming jobs that keep state in a directory and apply micro-batches as numbered loads."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from plaudit.sources.tables import Table

log = logging.getLogger(__name__)

CHECKPOINT_CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

# Approximate input size per micro-batch when processing a backlog, to limit reprocessing after a failure.
BATCH_BYTES = 64 * 1024**3


def stream_parquet(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir`` or its subdirectories, oldest file first."""
    return _file_stream(spark, batch_bytes).schema(schema).parquet(input_dir)


def stream_lines(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from raw dump files as they arrive under ``input_dir``."""
    lines_df = _file_stream(spark, batch_bytes).text(input_dir)
    return lines_df.selectExpr("_metadata.file_name", "value AS line_text")


def _file_stream(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one ``folder``.

    After a failure, Spark replays the unfinished micro-batch with the same batch ID and tables skip
    loads that are already committed, which gives exactly-once semantics. Load 0 is reserved for the
    job's initial state.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def table(
        self, spark: SparkSession, name: str, key: Sequence[str] = (), **options
    ) -> Table:
        """Open a table under the job's directory. The job must be its only writer while it is in use."""
        return Table(spark, f"{self.folder}/{name}", key, sole_writer=True, **options)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process the available data and stop."""
        if (
            interval
            and stream_df.sparkSession.conf.get(
                CHECKPOINT_CLEANUP_SETTING, "false"
            ).lower()
            != "true"
        ):
            log.warning(
                "%s is off, so every micro-batch leaves its checkpoints behind",
                CHECKPOINT_CLEANUP_SETTING,
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, load: int) -> None:
        """Write one micro-batch. Must be idempotent under full or partial replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""
