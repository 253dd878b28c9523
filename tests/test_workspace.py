import pytest
from pyspark.sql import functions as F

from plaudit.operators.lookup import Lookup
from plaudit.workspace import checkpoint_with_metrics


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_checkpoint_collects_metrics_without_extra_job(spark, size):
    context = spark.sparkContext
    job_group = f"measuring {size} rows"
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        checkpointed_df, metrics = checkpoint_with_metrics(
            spark.range(size, numPartitions=5),
            rows=F.count("*"),
            mean=F.avg("id"),
            any_odd=F.expr("any(id % 2 = 1)"),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tuple(metrics) == (
        (size, (size - 1) / 2, size > 1) if size else (0, None, None)
    )
    assert sorted(row.id for row in checkpointed_df.collect()) == list(range(size))
    assert len(context.statusTracker().getJobIdsForGroup(job_group)) <= 1


@pytest.mark.parametrize("condition, rows", [("id < 0", 0), ("id < 300", 100)])
def test_lookup_statistics_match_whether_materialized_or_recomputed(
    spark, many_slices, condition, rows
):
    keys_df = (
        spark.range(1000).filter(condition).selectExpr("id % 100 AS rows").distinct()
    )
    lookup_df = keys_df.withColumn("text", F.expr("IF(rows % 2 = 0, 'née', NULL)"))
    for lookup in (
        Lookup(lookup_df, "rows"),
        Lookup(lookup_df, "rows", recompute=True),
    ):
        assert (lookup.row_count, lookup.size_in_bytes()) == (
            rows,
            rows * 40 + rows // 2 * 4,
        )
