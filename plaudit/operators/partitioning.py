"""Helpers for choosing partition counts."""

from pyspark.sql import DataFrame, SparkSession

# Adaptive query execution uses the same minimum, but does not coalesce an explicit partition count.
MIN_BYTES_PER_TASK = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Return the maximum useful task count for ``df`` from Spark's size estimate, at least one per core."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small file scan across all cores by a unique key, ahead of expensive text processing.

    A scan with at least one file per core, or more splits than cores, is returned unchanged, so this
    never shuffles large inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, key)
