import math
import random
from collections import Counter

import pytest

from plaudit.operators.sampling import stratified_sample
from plaudit.operators.sketches import (
    author_sketches,
    distinct_authors,
    frequent_phrases,
    playtime_quantiles,
)
from plaudit.plans import estimates
from tests.helpers import assert_rows, make_df, query_tables


def test_merged_sketches_deduplicate_authors_across_batches(spark):
    def build_sketches(start, end):
        return author_sketches(
            spark.range(start, end).selectExpr(
                "id AS author_id", "sign(id % 1000) AS app_id"
            )
        )

    actual = distinct_authors(
        build_sketches(0, 150_000).unionByName(build_sketches(50_000, 200_000))
    )
    expected = {0: 200, 1: 199_800, None: 200_000}
    assert dict(
        actual.select("app_id", "reviewer_estimate").collect()
    ) == pytest.approx(expected, rel=0.03)


def test_stored_author_sketches_are_exact_at_low_cardinality(spark, awkward_dir):
    expected = query_tables(
        """SELECT IF(app_id IS NULL, 'store', 'app'), app_id, count(DISTINCT author_id)
           FROM (FROM reviews UNION ALL BY NAME FROM review_updates)
           WHERE app_id IS NOT NULL AND author_id IS NOT NULL GROUP BY ROLLUP (app_id)""",
        awkward_dir,
    )
    assert_rows(
        estimates.approx_distinct_reviewers(spark, awkward_dir),
        [row.values() for row in expected.to_pylist()],
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    groups = {
        size: [round(rng.expovariate(0.01), 1) for _ in range(size)]
        for size in (1, 2, 3, 10, 101, 30_000)
    }
    rows = [
        (app, True, value)
        for app, values in groups.items()
        for value in [*values, None, math.nan, math.inf, -1.0]
    ]
    df = make_df(
        spark,
        rows,
        "app_id bigint, recommended boolean, author_playtime_at_review double",
    )
    actual = playtime_quantiles(df.repartition(7)).collect()
    assert {row.app_id: row.review_count for row in actual} == {
        size: size for size in groups
    }
    for row in actual:
        values = groups[row.app_id]
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)


@pytest.mark.parametrize(
    ("support", "error"), [(0.001, 0.0001), (0.02, 0.005)], ids=["roomy", "overflowing"]
)
def test_frequent_phrase_estimates_are_within_error_bounds(spark, support, error):
    rng = random.Random(2)
    sentences = [
        [f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 9))]
        for _ in range(20_000)
    ]
    exact_counts = Counter(
        " ".join(bigram)
        for sentence in sentences
        for bigram in zip(sentence, sentence[1:])
    )
    texts = [
        f"{' '.join(first)}. {' '.join(second).upper()}"
        for first, second in zip(sentences[::2], sentences[1::2])
    ]
    rows = [
        *((True, text) for text in texts),
        (None, "no verdict"),
        (False, None),
        (False, "alone"),
    ]
    df = make_df(spark, rows, "recommended boolean, review string").repartition(20)

    actual = frequent_phrases(df, support, error).collect()
    total = exact_counts.total()
    assert {(row.recommended, row.phrase_total) for row in actual} == {(True, total)}
    assert {row.phrase for row in actual} >= {
        phrase for phrase, count in exact_counts.items() if count >= support * total
    }
    assert all(
        exact_counts[row.phrase] >= (support - 2 * error) * total for row in actual
    )
    assert all(
        abs(row.estimated_count - exact_counts[row.phrase]) <= error * total
        for row in actual
    )


def test_sample_takes_ten_percent_of_each_stratum_rounded_up(spark, awkward_dir):
    sample = estimates.abbreviated_review_sample(spark, awkward_dir)
    reviews = spark.read.parquet(f"{awkward_dir}/reviews.parquet")
    stratum_sizes = reviews.groupBy("app_id", "recommended").count().collect()
    assert_rows(
        sample.groupBy("app_id", "recommended", "sample_weight").count(),
        [
            (app, recommended, size / math.ceil(size / 10), math.ceil(size / 10))
            for app, recommended, size in stratum_sizes
        ],
    )
    assert sample.drop("sample_weight").exceptAll(reviews).isEmpty()


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_001).selectExpr("id AS row_index", "'one big stratum' AS g")
    sampled_keys = {row.row_index for row in stratified_sample(df, ["g"]).collect()}
    assert len(sampled_keys) == 10_001
    assert sum(key < 50_000 for key in sampled_keys) / len(
        sampled_keys
    ) == pytest.approx(0.5, abs=0.025)
    assert {
        row.row_index for row in stratified_sample(df.repartition(13), ["g"]).collect()
    } == sampled_keys
