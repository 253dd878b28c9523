import math

import numpy as np

from plaudit.llm.embedding_dedup import SpillForest
from tests.helpers import assert_rows
from tests.llm.helpers import (
    VECTOR_SCHEMA,
    find_connected_components,
    make_df_with_extra_columns,
)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_with_similarity(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark):
    isolated_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 0.0, 0.0], [-1.0, 0.0]]
    connected_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 0.0]),
        (21, [1.0, 0.25]),
        (22, [1e-300, 0.55e-300]),
    ]
    groups_df = SpillForest().groups(
        make_df_with_extra_columns(
            spark, [*enumerate(isolated_vectors), *connected_rows], VECTOR_SCHEMA
        )
    )
    expected_connected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 4, 20, False),
        (22, 1, 20, False),
    ]
    assert_rows(
        groups_df,
        [(vec_id, 0, vec_id, True) for vec_id in range(len(isolated_vectors))]
        + expected_connected,
    )


def test_near_duplicate_cluster_is_tiled_and_each_pair_counted_once(
    spark, nothing_fits_a_broadcast
):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((200, 16)))
    border_vectors, core_vectors = (
        make_vectors_with_similarity(
            np.repeat(base_vectors[:1], 120, axis=0), cosine, rng
        )
        for cosine in (0.975, 0.995)
    )
    vectors = np.vstack([base_vectors, border_vectors, core_vectors, base_vectors[:9]])
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    roots = [
        min(component)
        for component in find_connected_components(
            len(vectors), np.argwhere(adjacency).tolist()
        )
    ]
    forest = SpillForest(leaf_size=100, tile_size=60)
    assert_rows(
        forest.groups(
            make_df_with_extra_columns(
                spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
            )
        ),
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in enumerate(roots)
        ],
    )


def test_dominant_cluster_avoids_pairwise_comparison(spark):
    near_duplicates_df = spark.range(60_000).selectExpr(
        "id AS vec_id", "array(1, sin(id) / 20, cos(id) / 20) AS embedding"
    )
    groups_df = SpillForest(min_trees=2, tile_size=256).groups(near_duplicates_df)
    assert_rows(
        groups_df.groupBy("n_links", "component_id").count(), [(59_999, 0, 60_000)]
    )


def test_deep_trees_have_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((600, 32)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_with_similarity(base_vectors[:400], 0.9501, rng),
            make_vectors_with_similarity(base_vectors[400:], 0.9499, rng),
        ]
    )
    groups_df = SpillForest(leaf_size=32).groups(
        make_df_with_extra_columns(
            spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
        )
    )
    linked_ids = {row.vec_id for row in groups_df.filter("n_links > 0").collect()}
    assert linked_ids <= {*range(400), *range(600, 1000)}
    assert len(linked_ids) >= 0.98 * 800


def test_forest_scales_with_row_count_to_maintain_recall():
    (small_num_trees, small_depth), (large_num_trees, large_depth) = (
        SpillForest().shape(1_000),
        SpillForest().shape(10**10),
    )
    assert small_num_trees < large_num_trees < 50 and small_depth < large_depth < 32
