import random

import pytest

from plaudit.operators import audience
from plaudit.operators.audience import audience_clusters, similar_apps
from tests.helpers import assert_rows, make_df

SCHEMA = "author_id bigint, app_id bigint"


def brute_force_overlap(pairs, k):
    authors_by_app = {
        app: {author for author, other_app in pairs if other_app == app}
        for _, app in pairs
    }
    for app, authors in authors_by_app.items():
        shared_counts = {
            other_app: len(authors & other_authors)
            for other_app, other_authors in authors_by_app.items()
        }
        overlaps = [
            (other_app, count, count / len(authors | authors_by_app[other_app]))
            for other_app, count in shared_counts.items()
        ]
        ranked = sorted(
            (row for row in overlaps if row[0] != app and row[1] >= 2),
            key=lambda row: (-row[2], row[0]),
        )
        yield from ((app, rank, *row) for rank, row in enumerate(ranked[:k], 1))


@pytest.mark.parametrize(
    ("apps_per_shard", "mask_bits"),
    [(1000, 63), (8, 63), (8, 2), (1, 63)],
    ids=["nobody busy", "bots masked", "more bots than bits", "all bits used"],
)
def test_overlaps_are_exact_across_shard_and_bitmask_sizes(
    spark, monkeypatch, apps_per_shard, mask_bits
):
    monkeypatch.setattr(audience, "MASK_BITS", mask_bits)
    rng = random.Random(5)
    apps_per_author = [120, 120, 100, 60, 30] + [rng.randint(1, 6) for _ in range(90)]
    pairs = [
        (author, app)
        for author, app_count in enumerate(apps_per_author)
        for app in rng.sample(range(120), app_count)
    ]
    actual = similar_apps(
        make_df(spark, pairs, SCHEMA), k=3, apps_per_shard=apps_per_shard
    )
    assert_rows(actual, brute_force_overlap(pairs, k=3))


def test_bots_reviewing_every_app_do_not_cause_join_explosion(spark):
    bot_reviews = spark.range(3 * 100_000).selectExpr(
        "id % 3 AS author_id", "id DIV 3 AS app_id"
    )
    neighbor_counts = (
        similar_apps(bot_reviews, k=1).groupBy("other_app_id", "shared_authors").count()
    )
    assert_rows(neighbor_counts, [(0, 3, 99_999), (1, 3, 1)])


def test_join_output_stays_small_with_many_high_volume_authors(spark, monkeypatch):
    rng = random.Random(6)
    high_volume_rows = [
        (-1 - author, app) for author in range(80) for app in rng.sample(range(123), 40)
    ]
    low_volume_rows = [
        (author, author % 20 * 6 + app)
        for author in range(3000)
        for app in rng.sample(range(6), 4)
    ]
    joins, sharded_join = [], audience._sharded_join
    monkeypatch.setattr(
        audience,
        "_sharded_join",
        lambda *args: joins.append(sharded_join(*args)) or joins[-1],
    )

    actual = similar_apps(
        make_df(spark, high_volume_rows + low_volume_rows, SCHEMA),
        k=3,
        apps_per_shard=16,
    )
    assert_rows(actual, brute_force_overlap(high_volume_rows + low_volume_rows, k=3))
    assert 0 < sum(joined.count() for joined in joins) < 80 * 40**2 / 20


def test_long_chain_of_edges_forms_single_cluster(spark):
    # Adjacent apps in the ring share two authors, so all overlaps tie and edges point to the smaller app ID.
    ring = [
        (2 * app + author_offset, (app + app_offset) % 40)
        for app in range(40)
        for author_offset in (0, 1)
        for app_offset in (0, 1)
    ]
    actual = audience_clusters(
        make_df(spark, [*ring, (None, 77), (0, 78), (1, None)], SCHEMA)
    )
    nearest_neighbors = {app: app - 1 for app in range(40)} | {0: 1, 39: 0}
    assert_rows(
        actual,
        [
            *((app, neighbor, 0, 40) for app, neighbor in nearest_neighbors.items()),
            (77, None, 77, 1),
            (78, None, 78, 1),
        ],
    )
