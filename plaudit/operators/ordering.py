"""Order-dependent operations on groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.workspace import checkpoint

Columns = Sequence[Column | str]


def last_per_group(
    df: DataFrame, by: Columns, order: Columns, *aggregates: Column
) -> DataFrame:
    """Return the last row of each group in ascending ``order`` (nulls first), plus any ``aggregates``.

    Map-side partial aggregation means that even a very large group shuffles only one row per task.
    Entire rows are aggregated, so prune unneeded columns first.
    """
    last_row = F.max_by(F.struct("*"), F.struct(*order)).alias("_last")
    grouped_df = df.groupBy(F.struct(*by).alias("_group")).agg(last_row, *aggregates)
    return grouped_df.select("_last.*", *grouped_df.columns[2:])


def top_per_group(
    df: DataFrame, by: Columns, order: Columns, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark pushes limits of up to 1,000 below the shuffle, so each task shuffles at most ``k`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_preceding_sum(
    df: DataFrame, by: Sequence[str], order: Columns, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in each group, or 0 for the first row."""

    def add_partial_sums(prior_sum: Column, local_sum: Column) -> Column:
        return F.coalesce(prior_sum, F.lit(0)) + F.coalesce(local_sum, F.lit(0))

    return _with_running_aggregate(
        df, by, order, value_col, output_col, F.sum, add_partial_sums
    )


def with_preceding_max(
    df: DataFrame, by: Sequence[str], order: Columns, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows in each group, or null for the first row."""
    return _with_running_aggregate(
        df, by, order, value_col, output_col, F.max, F.greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Columns,
    value_col: str,
    output_col: str,
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate in two stages; ``order`` must be unique within a group.

    Rows are range-partitioned evenly and a window runs within each partition. A group that spans
    partitions also carries over the aggregate of its earlier partitions. At most one group crosses
    each boundary, so there are fewer carry-over rows than partitions and they can be broadcast.
    """
    partitioned_df = checkpoint(
        df.withColumn("_group", F.struct(F.lit(0), *by))
        .repartitionByRange(*by, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(agg_fn(value_col).alias("_carry"))
        .withColumn(
            "_carry",
            agg_fn("_carry").over(
                preceding_window.partitionBy("_group").orderBy("_slice")
            ),
        )
        .filter("_carry IS NOT NULL")
    )
    local_agg = agg_fn(value_col).over(
        preceding_window.partitionBy("_group", "_slice").orderBy(*order)
    )
    return partitioned_df.join(
        F.broadcast(carryover_df), ["_group", "_slice"], "left"
    ).select(*df.columns, combine_fn(F.col("_carry"), local_agg).alias(output_col))
