import numpy as np

from plaudit.llm.quality import QualityTrainer, extract_hashed_features
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    generate_text,
    make_df_with_extra_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic text corrupted in one of three ways, selected by ``seed``."""
    words = generate_text(seed).split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:4] * 15)),
    ][seed % 3]


def corpus(doc_ids):
    return [
        (
            doc_id,
            generate_text(doc_id) if doc_id % 4 else generate_corrupted_text(doc_id),
        )
        for doc_id in doc_ids
    ]


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    edge_cases = [
        (300, None),
        (301, ""),
        (302, " \n"),
        (303, generate_text(3, 100_000)),
        (None, generate_text(5)),
        *corpus([1, 1]),
    ]
    docs_df = make_df_with_extra_columns(spark, corpus(range(240)) + edge_cases)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)] + [
        (None, 1),
        (7, None),
        (1, 1),
        (2, 0),
        (999, 0),
    ]
    model = QualityTrainer().fit(
        docs_df, make_df_with_extra_columns(spark, labels, LABEL_SCHEMA)
    )
    rows = model.score(docs_df).collect()
    scores = {row.doc_id: row.score for row in rows}

    assert len(rows) == 240 + len(edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        sum((scores[doc_id] >= 0.5) == (doc_id % 4 > 0) for doc_id in range(120, 240))
        >= 117
    )
    assert scores[300] == scores[301] == scores[302]
    assert min(scores[303], scores[None]) > 0.5
    assert model.accepted(docs_df).count() == sum(row.predicted for row in rows)
    assert_extra_columns_preserved(rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = make_df_with_extra_columns(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    single_partition_model, multi_partition_model = (
        QualityTrainer(max_rows=20).fit(
            make_df_with_extra_columns(spark, corpus(range(200)), partitions=n),
            labels_df,
        )
        for n in (1, 3)
    )
    assert 0 < np.count_nonzero(single_partition_model.ratios) <= 20 * 5 * 120
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    rows = [np.unique(rng.integers(0, 12, 5)) for _ in range(80)]
    labels = np.array(
        [1.0 if features.mean() + rng.normal() > 5 else -1.0 for features in rows]
    )
    model = QualityTrainer(tolerance=1e-4, max_epochs=5000).solve(rows, labels.tolist())
    matrix = np.array(
        [np.isin(range(12), features) * model.ratios[:12] for features in rows]
    )
    matrix = np.column_stack(
        [matrix / np.linalg.norm(matrix, axis=1, keepdims=True), np.ones(len(rows))]
    )

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(0, 1 - labels * (matrix @ weights)).sum()
        )

    fitted_weights = np.append(model.weights[:12], model.bias)
    assert all(
        objective(fitted_weights) <= objective(fitted_weights + step) + 1e-3
        for step in rng.normal(0, 0.02, (500, 13))
    )


def test_single_class_or_empty_training_set_yields_constant_model():
    rows = [extract_hashed_features(b"some words")]
    for labels, expected_bias in (([], 0), ([1.0], 1), ([-1.0], -1)):
        model = QualityTrainer().solve(rows[: len(labels)], labels)
        assert model.bias == expected_bias and not model.weights.any()
