import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from plaudit.functions.review import is_held_out
from plaudit.jobs.training import (
    train_english_classifier,
    train_multilingual_classifier,
)
from plaudit.models import helpfulness, naive_bayes, text_classifier
from plaudit.models.evaluation import area_under_roc
from plaudit.models.leniency import adjusted_approval
from plaudit.models.odds import TERMS, recommendation_odds
from plaudit.models.suggestions import suggest_apps
from plaudit.models.topics import extract_app_topics
from plaudit.plans import audience, learning
from plaudit.schema import SEGMENT_COLUMNS
from plaudit.sources.inputs import read_reviews
from plaudit.sources.tables import Table
from tests.helpers import assert_rows, make_df, make_reviews


@pytest.fixture
def awkward(spark, awkward_dir):
    return read_reviews(spark, awkward_dir)


@pytest.mark.parametrize("apps_per_shard", [1000, 3])
def test_adjusted_approval_matches_dense_ridge_solution(awkward, apps_per_shard):
    rows = awkward.select("app_id", "author_id", "recommended").dropna().collect()
    apps = sorted({row.app_id for row in rows})
    authors = sorted({row.author_id for row in rows})
    design = np.array(
        [
            [row.app_id == a for a in apps] + [row.author_id == a for a in authors]
            for row in rows
        ],
        float,
    )
    labels = np.array([row.recommended for row in rows], float)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (labels - labels.mean()),
    )

    actual = (
        adjusted_approval(awkward, apps_per_shard=apps_per_shard)
        .orderBy("app_id")
        .collect()
    )
    assert [row.review_count for row in actual] == list(design.sum(axis=0)[: len(apps)])
    expected = 100 * (labels.mean() + effects[: len(apps)])
    assert [row.adjusted_percentage for row in actual] == pytest.approx(
        expected, abs=1e-7
    )


def assert_loss_minimized(reviews):
    columns = ["author_playtime_at_review", *SEGMENT_COLUMNS, "recommended"]
    rows = np.array(
        [
            row
            for row in reviews.select(columns).dropna().collect()
            if 0 <= row[0] < math.inf
        ],
        float,
    )
    design = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 0]), rows[:, 1:4]])
    odds_by_term = {row.term: row for row in recommendation_odds(reviews).collect()}
    coefficients = np.log([odds_by_term[term].odds_ratio for term in TERMS])
    gradient = design.T @ (1 / (1 + np.exp(-design @ coefficients)) - rows[:, 4]) + [
        0,
        *coefficients[1:],
    ]
    assert np.abs(gradient).max() < 1e-8
    assert {row.review_count for row in odds_by_term.values()} == {len(rows)}


def test_odds_model_minimizes_regularized_loss(awkward):
    assert_loss_minimized(awkward)


def test_odds_model_converges_when_playtime_perfectly_separates_classes(spark):
    overrides = [
        {"author_playtime_at_review": p, "recommended": p > 9}
        for p in (0.0, 1.0, 1e200, 1e300)
    ]
    assert_loss_minimized(make_reviews(spark, overrides))


def test_single_class_input_produces_empty_model(spark):
    reviews = make_reviews(spark, [{}, {"review": None}, {"recommended": None}])
    assert recommendation_odds(reviews).isEmpty()
    assert naive_bayes.cross_validate(reviews).isEmpty()
    model = naive_bayes.train(reviews)
    assert model.isEmpty()
    labelled_df = naive_bayes.label_first_sentences(reviews, model)
    assert_rows(labelled_df.drop("recommended"), [(n, None, None) for n in range(3)])


def test_retrained_model_outperforms_supplied_model(spark, data_root):
    comparison = learning.retrained_model_comparison(spark, str(data_root / "sf0.01"))
    retrained, supplied = comparison.orderBy("model").collect()
    assert retrained.review_count == supplied.review_count
    assert retrained.agreeing_count > supplied.agreeing_count
    assert retrained.agreement_percentage > 70


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [
        ("a", True, 0.9),
        ("a", True, 0.5),
        ("a", False, 0.5),
        ("a", False, 0.1),
        ("a", None, 1.0),
    ]
    scores = make_df(
        spark, [*rows, ("b", True, 0.2)], "g string, actual boolean, score double"
    )
    assert_rows(
        area_under_roc(scores, "actual", "score", ["g"]),
        [("a", 4, 3.5 / 4), ("b", 1, None)],
    )


def test_english_classifier_meets_recall_threshold_for_both_classes(
    spark, data_root, tmp_path
):
    predictions = train_english_classifier(
        read_reviews(spark, str(data_root / "sf0.01")), str(tmp_path)
    )
    assert predictions.filter(
        "row_index % 5 != 0 OR NOT coalesce(probability BETWEEN 0 AND 1, false)"
    ).isEmpty()
    metrics = Table(spark, str(tmp_path / "quality")).read().first()
    assert (
        metrics.true_positives / (metrics.true_positives + metrics.false_negatives)
        > 0.75
    )
    assert (
        metrics.true_negatives / (metrics.true_negatives + metrics.false_positives)
        > 0.75
    )


def test_multilingual_classifier_handles_unsegmented_text_and_ignores_held_out_labels(
    spark, tmp_path
):
    # Each text is a unique string with no spaces, and the labels of the held-out rows are flipped.
    overrides = [
        {
            "lang": "SChinese",
            "review": f"{chr(0x4E00 + n)}{'好玩' if n % 2 else '无聊'}",
            "recommended": n % 2 == 1,
        }
        for n in range(100)
    ]
    edge_cases = [
        {"row_index": 500, "lang": None, "review": None},
        {"row_index": 505, "lang": "new", "review": "?"},
    ]
    df = make_reviews(spark, overrides + edge_cases).withColumn(
        "recommended", F.col("recommended") != is_held_out()
    )
    predictions = train_multilingual_classifier(df, str(tmp_path)).collect()
    assert len(predictions) == 22
    assert all(math.isfinite(row.score) for row in predictions)
    metrics = Table(spark, str(tmp_path / "quality")).read()
    assert_rows(
        metrics, [("schinese", 20, 0.0), ("unknown", 1, None), ("new", 1, None)]
    )


def test_multilingual_classifier_meets_auc_threshold_in_every_common_language(
    spark, data_root
):
    predictions = learning.multilingual_sentiment_model(spark, str(data_root / "sf0.1"))
    metrics = (
        area_under_roc(predictions, "recommended", "score", ["lang"])
        .filter("review_count >= 500")
        .collect()
    )
    assert len(metrics) >= 4
    assert min(row.auc for row in metrics) > 0.8


def test_classifier_scores_with_empty_training_set(spark, tmp_path):
    predictions = train_english_classifier(
        make_reviews(spark, [{"review": None}]), str(tmp_path)
    )
    assert_rows(predictions, [(0, True, 0.5, True)])


@pytest.mark.parametrize(
    "terms", [text_classifier.english_terms, text_classifier.multilingual_terms]
)
def test_rows_materialized_during_classifier_fit_do_not_grow_with_review_count(
    spark, monkeypatch, terms
):
    df = make_reviews(
        spark,
        [
            {},
            {"review": "Not great", "recommended": False},
            {"lang": "german", "review": "Gut"},
        ],
    )
    replicated_df = df.crossJoin(spark.range(200))
    persist = type(df).persist
    checkpoint = type(df).checkpoint
    fit = NaiveBayes.fit

    def count_materialized_rows(reviews):
        row_counts = []

        def track_row_count(rows):
            row_counts.append(rows.count())
            return rows

        monkeypatch.setattr(
            type(df), "persist", lambda rows: track_row_count(persist(rows))
        )
        monkeypatch.setattr(
            type(df), "checkpoint", lambda rows: track_row_count(checkpoint(rows))
        )
        monkeypatch.setattr(
            NaiveBayes,
            "fit",
            lambda estimator, rows: fit(estimator, track_row_count(rows)),
        )
        text_classifier.fit(reviews, terms())
        return row_counts

    assert count_materialized_rows(replicated_df) == count_materialized_rows(df) != []


@pytest.mark.parametrize("layout", ["many_slices", "nothing_fits_a_broadcast"])
def test_classifier_matches_naive_bayes_fitted_on_individual_weighted_reviews(
    spark, request, layout
):
    request.getfixturevalue(layout)
    hashing = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=text_classifier.HASH_BUCKETS,
        binary=True,
    )
    # Synthetic reviews. Two distinct words in the last one hash to the same bucket.
    assert hashing.indexOf("word674") == hashing.indexOf("word718")
    rows = [
        *[("english", True, "great great game")] * 3,
        ("English", False, "dull game"),
        ("english", False, None),
        ("english", None, "no verdict"),
        ("german", True, "gutes game"),
        (None, True, "fine"),
        (None, False, "dull word674 word718"),
    ]
    labelled_rows = [
        (
            (lang or "unknown").lower(),
            float(recommended),
            sorted(set((text or "").split())),
        )
        for lang, recommended, text in rows
        if recommended is not None
    ]
    n_terms = defaultdict(lambda: defaultdict(lambda: 1))
    for lang, label, terms in labelled_rows:
        n_terms[lang][label] += len(terms)
    examples = [(0.0, [], 1.0), (1.0, [], 1.0)]
    for lang, label, terms in labelled_rows:
        examples.append(
            (
                label,
                terms,
                sum(n_terms[lang].values()) / len(n_terms[lang]) / n_terms[lang][label],
            )
        )
    hashed = hashing.transform(
        spark.createDataFrame(
            examples, "label double, terms array<string>, weight double"
        )
    )
    expected = NaiveBayes(weightCol="weight", smoothing=text_classifier.SMOOTHING).fit(
        hashed
    )

    reviews = make_df(spark, rows, "lang string, recommended boolean, review string")
    actual = text_classifier.fit(reviews, F.split("review", " ")).stages[-1]
    np.testing.assert_allclose(actual.pi.toArray(), expected.pi.toArray(), rtol=1e-12)
    np.testing.assert_allclose(
        actual.theta.toArray(), expected.theta.toArray(), rtol=1e-12
    )


def test_helpfulness_model_meets_auc_and_calibration_thresholds(spark, data_root):
    predictions = learning.review_helpfulness_model(spark, str(data_root / "sf0.01"))
    assert area_under_roc(predictions, "helpful", "probability").first().auc > 0.62
    assert (
        predictions.selectExpr("abs(avg(probability) - avg(int(helpful)))").first()[0]
        < 0.05
    )


def test_helpfulness_model_ignores_engagement_columns_and_handles_edge_cases(awkward):
    model = helpfulness.fit(helpfulness.with_helpful_label(awkward))
    inference_df = awkward.drop(
        "votes_helpful", "votes_funny", "weighted_vote_score", "comment_count"
    )
    assert all(
        0 <= row.probability <= 1
        for row in helpfulness.predict(inference_df, model).collect()
    )


def group_apps_by_author(rows):
    apps = defaultdict(set)
    for row in rows:
        apps[row.author_id].add(row.app_id)
    return apps


def test_suggestions_are_unseen_ranked_and_complete(awkward):
    history = awkward.dropna(subset=["author_id", "app_id"]).collect()
    seen = group_apps_by_author(history)
    all_apps = {row.app_id for row in history}
    suggestions = suggest_apps(awkward).orderBy("suggestion_rank").collect()
    for author in seen:
        author_rows = [row for row in suggestions if row.author_id == author]
        has_positive_review = any(
            row.recommended for row in history if row.author_id == author
        )
        expected_count = (
            min(5, len(all_apps - seen[author])) if has_positive_review else 0
        )
        assert [row.suggestion_rank for row in author_rows] == list(
            range(1, expected_count + 1)
        )
        assert len({row.app_id for row in author_rows} - seen[author]) == expected_count
        assert [row.score for row in author_rows] == sorted(
            (row.score for row in author_rows), reverse=True
        )


def test_suggestions_outperform_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    reviews = read_reviews(spark, data_dir).dropna(subset=["author_id", "app_id"])
    reviews = reviews.select(
        "author_id", "app_id", "recommended", is_held_out().alias("held_out")
    ).collect()
    seen = group_apps_by_author(row for row in reviews if not row.held_out)
    liked_train = group_apps_by_author(
        row for row in reviews if row.recommended and not row.held_out
    )
    liked_test = group_apps_by_author(
        row for row in reviews if row.recommended and row.held_out
    )
    popular_apps = [
        app
        for app, _ in Counter(
            app for apps in liked_train.values() for app in apps
        ).most_common()
    ]

    suggested = group_apps_by_author(
        audience.app_suggestions_for_reviewers(spark, data_dir).collect()
    )
    baseline = {
        author: set([app for app in popular_apps if app not in seen[author]][:5])
        for author in liked_train
    }
    hits, baseline_hits = (
        sum(bool(apps[a] & liked_test[a]) for a in liked_train)
        for apps in (suggested, baseline)
    )
    assert hits > 1.05 * baseline_hits


def test_recovers_synthetic_topics_across_languages_and_excludes_sentiment_words(spark):
    topics = [
        {"english": "cars laps", "schinese": "赛车"},
        {"english": "barns crops", "schinese": "农场"},
    ]
    overrides = [
        {
            "app_id": app,
            "lang": lang,
            "review": f"the {opinion} {subject}",
            "recommended": opinion == "lovely",
        }
        for app in range(6)
        for lang, subject in topics[app % 2].items()
        for opinion in ["lovely", "lovely", "dreadful"] * 4
    ]
    without_tokens = [
        {"review": "?"},
        {"review": None},
        {"app_id": None, "review": None},
    ]
    actual = extract_app_topics(make_reviews(spark, overrides + without_tokens))
    top_words = [["cars", "laps", "赛车"], ["barns", "crops", "农场"]]
    assert_rows(
        actual.select(
            "app_id",
            F.sort_array("topic_words"),
            "review_count",
            "share_of_app",
            "recommended_count",
        ),
        [
            *((app, top_words[app % 2], 24, 1.0, 16) for app in range(6)),
            (10, None, 2, 1.0, 2),
        ],
    )
    assert_rows(
        extract_app_topics(make_reviews(spark, without_tokens)),
        [(10, None, None, 2, 1.0, 2, 0, 100.0)],
    )


def test_topic_report_counts_every_review_and_excludes_filler_from_top_words(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    topics = learning.review_topics(spark, data_dir).collect()
    assert (
        sum(row.review_count for row in topics)
        == read_reviews(spark, data_dir).dropna(subset="app_id").count()
    )
    top_words = {word for row in topics for word in row.topic_words or ()}
    assert {"weapons", "quests", "cars", "puzzles"} <= top_words
    assert not top_words & {
        "the",
        "game",
        "pretty",
        "truly",
        "absolutely",
        "first",
        "never",
        "gets",
        "old",
        "great",
    }
