"""DataFrame helpers for materialization, row keys and Arrow batch sizing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators.partitioning import get_shuffle_partitions
from plaudit.workspace import scratch_path

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    At Spark's default of 64 MB, the copies of one batch use hundreds of megabytes of off-heap memory per core.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch directory and read them back.

    This gives Spark size statistics for the table. Joins broadcast it if it is small, and otherwise use
    a regular shuffle in which adaptive query execution splits skewed keys across tasks.
    """
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, purpose: str, bucket_by: str) -> DataFrame:
    """Materialize ``rows`` like ``stored``, but bucketed so that grouping by ``bucket_by`` needs no shuffle.

    Intended for input where each task holds only a few distinct ``bucket_by`` values. The catalog entry that
    bucketing requires is dropped immediately; the returned DataFrame retains the bucketing.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    table_name = path.rpartition("/")[2].replace("-", "_")
    n_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    rows.write.bucketBy(n_buckets, bucket_by).saveAsTable(
        table_name, format="parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key(rows: DataFrame, id_column: str) -> Column:
    """Build a compact, non-null key that distinguishes rows even if their ids are null or duplicated.

    Keys sort by id, nulls last. Rows that are equal in every column have the same key.
    """
    values = [column(name).cast("string") for name in rows.columns]
    digest = F.xxhash64(*values, *(value.isNull() for value in values))
    row_id = column(id_column)
    return F.struct(
        row_id.isNull().alias("unnamed"), row_id.alias("id"), digest.alias("digest")
    )


def has_duplicate_values(rows: DataFrame, column_name: str) -> bool:
    """Return whether ``column_name`` contains duplicate values."""
    return not rows.groupBy(column_name).count().filter("count > 1").isEmpty()


def pack_with_row_key(rows: DataFrame, id_column: str) -> DataFrame:
    """Pack each row into a ``key`` and a ``row`` struct to avoid name collisions with intermediate columns."""
    return rows.select(
        row_key(rows, id_column).alias("key"), F.struct("*").alias("row")
    )


def unpack_row_struct(rows: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. ``extra_columns`` replace same-named fields or are appended."""
    fields = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            fields
            | {name.lower(): value.alias(name) for name, value in extra_columns.items()}
        ).values()
    )
