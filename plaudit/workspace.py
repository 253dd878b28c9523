"""Checkpointing and caching for intermediate results that are reused across actions and must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plaudit-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and return a DataFrame with truncated lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def compute_metrics(rows: DataFrame, /, **aggregates: Column) -> Row:
    """Collect the named aggregates over all ``rows``, for the few values that drive a job's control flow."""
    (metrics,) = rows.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).collect()
    return metrics


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Combine ``checkpoint`` and ``compute_metrics`` in one pass, for numeric or boolean aggregates without DISTINCT.

    The tasks that write the checkpoint report the metrics, and Spark counts each task once even if it is rerun.
    """
    observed_df = rows.observe(
        "measures", *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    checkpointed_df = checkpoint(observed_df)
    # In Spark 4.1, an Observation object makes the session unserializable, which breaks MLlib models.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measures")
    return checkpointed_df, Row(
        **{name: metrics.get(index) for index, name in enumerate(aggregates)}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
