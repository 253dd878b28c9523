"""Tests for the operators that mitigate data skew."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plaudit.operators.lookup import BROADCAST_LIMIT_KEY, Lookup
from plaudit.operators.ordering import (
    last_per_group,
    with_preceding_max,
    with_preceding_sum,
    top_per_group,
)
from plaudit.operators.partitioning import repartition_small_scan
from plaudit.workspace import CHECKPOINT_SETTING, scratch_path, get_shared_folder
from tests.helpers import assert_rows, make_df, plan_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have a null key."""
    return spark.range(60_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )


@pytest.fixture
def names(spark):
    return spark.range(1, 30_000, 2).selectExpr(
        "id AS k", "concat('name ', id) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_salted_join_matches_unsalted_join(skewed, names, how):
    def count_by_row(df):
        return df.groupBy(df.columns).count()

    assert_rows(
        count_by_row(Lookup(names, "k").join(skewed, how)),
        count_by_row(skewed.join(names, "k", how)).collect(),
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_hot_and_null_keys_are_distributed_across_partitions(skewed, names, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "48")
    partition_counts_df = (
        Lookup(names, "k").join(skewed).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 60_000 / 8


def test_string_size_counts_towards_broadcast_limit(spark, skewed, configure):
    configure(BROADCAST_LIMIT_KEY, "10000")
    long_text_lookup = Lookup(
        spark.range(5).selectExpr("id AS k", "repeat('x', 5000) AS text"), "k"
    )
    assert "SortMergeJoin" in plan_of(long_text_lookup.join(skewed, "inner"))
    assert "SortMergeJoin" not in plan_of(long_text_lookup.keys().join(skewed, "semi"))
    with pytest.raises(ValueError, match="more_text"):
        long_text_lookup.derive(
            long_text_lookup.table.withColumn("more_text", F.lit("x"))
        )


@pytest.mark.usefixtures("many_slices")
def test_running_aggregates_carry_across_slices(spark):
    rng = random.Random(3)
    groups = {
        group: [rng.randint(-9, 99) for _ in range(size)]
        for group, size in [(1, 3), (2, 400), (None, 150)]
    }
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = make_df(spark, rng.sample(rows, len(rows)), "g int, place int, v int")

    sums = [
        total for values in groups.values() for total in [0, *accumulate(values)][:-1]
    ]
    assert_rows(
        with_preceding_sum(df, ["g"], ["place"], "v", "total"),
        [(*row, total) for row, total in zip(rows, sums)],
    )
    maxima = [
        maximum
        for values in groups.values()
        for maximum in [None, *accumulate(values, max)][:-1]
    ]
    assert_rows(
        with_preceding_max(df, ["g"], ["place"], "v", "peak"),
        [(*row, maximum) for row, maximum in zip(rows, maxima)],
    )


@pytest.mark.usefixtures("many_slices")
def test_global_running_sum_avoids_single_partition(spark):
    ranked_df = with_preceding_sum(
        spark.range(100).withColumn("one", F.lit(1)),
        [],
        [F.desc("id")],
        "one",
        "better",
    )
    assert_rows(ranked_df, [(n, 1, 99 - n) for n in range(100)])
    assert "SinglePartition" not in plan_of(ranked_df)


def test_top_and_last_per_group_reduce_rows_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "id % 2 AS g", "nullif(id, 999) AS v"
    )
    top_df = top_per_group(df, ["g"], [F.desc("v")], 2, "place")
    last_df = last_per_group(df, ["g"], ["v"])
    assert_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 997, 1), (1, 995, 2)])
    assert_rows(last_df, [(0, 998), (1, 997)])
    assert "2, Partial" in plan_of(top_df)
    assert "partial_max_by" in plan_of(last_df)


def test_only_small_scans_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(100, numPartitions=parallelism + 1).write.parquet(
        str(tmp_path / "many")
    )
    spark.range(100, numPartitions=1).write.parquet(str(tmp_path / "one"))
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    assert repartition_small_scan(multi_file_df, "id") is multi_file_df
    assert (
        repartition_small_scan(
            spark.read.parquet(str(tmp_path / "one")), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_scratch_path_uses_configured_directory(spark):
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or get_shared_folder(
        spark
    )
    assert configured_dir.rstrip("/") in scratch_path(spark, "trial")


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
