import pytest

from plaudit.operators.aspects import aspect_sentiment
from plaudit.operators.sentiment import partition_for_scoring
from plaudit.operators.tokens import split_sentences, split_tokens
from plaudit.plans.sentiment import sentence_sentiment
from plaudit.sources.inputs import input_path, read_input
from tests.helpers import assert_rows, make_df, plan_of, make_reviews


def make_reviews_from_texts(spark, texts):
    return make_reviews(spark, [{"review": text} for text in texts])


def test_sentences_require_alphanumeric_character(spark):
    sentences = split_sentences(
        make_reviews_from_texts(
            spark, [" - Great!\r\n:) ...3.5\tstars\r", None, "?!", "好。玩！"]
        )
    )
    assert_rows(
        sentences,
        [(0, 0, "- Great"), (0, 1, "3"), (0, 2, "5\tstars"), (3, 0, "好。玩！")],
    )


def test_tokenizer_splits_on_punctuation_except_straight_apostrophe(spark):
    tokens = split_tokens(
        make_reviews_from_texts(spark, ["DON'T don’t co-op a_b"])
    ).orderBy("token_no")
    assert [row.token for row in tokens.collect()] == [
        "don't",
        "don",
        "t",
        "co",
        "op",
        "a",
        "b",
    ]


def test_spelling_corrections(spark, model):
    expected = [
        ("great", True, 0, "great"),
        ("story", True, 0, "story"),
        ("graet", False, 2, "great"),
        ("reat", False, 2, "great"),
        ("stor", False, 2, "stork"),
        ("fnu", False, 0, "fnu"),
        ("mes", False, 0, "mes"),
        ("zzzz", False, 0, "zzzz"),
    ]
    assert_rows(
        model.speller.correct(
            make_df(spark, [row[:1] for row in expected], "word string")
        ),
        expected,
    )


def test_sentence_scores(spark, model):
    expected = {
        "Great fun, GREAT": 50,
        "not great": -7,
        "not really great": 20,
        "nevre borng": 5,
        "wasn't boring fun": 15,
        "not fun": 0,
        "meh": -1,
    }
    scored_df = model.score_sentences(make_reviews_from_texts(spark, expected))
    assert_rows(scored_df.select("row_index", "score"), enumerate(expected.values()))


def test_predict_uses_only_first_sentence_and_preserves_all_rows(spark, model):
    expected = {
        "Great fun.": "positive",
        "Boring mess. Great fun! Great story!": "negative",
        "... Graet story": "positive",
        "Not. Great": "neutral",
        "great boring": "neutral",
        "": None,
        None: None,
    }
    reviews = make_reviews_from_texts(spark, expected)
    assert_rows(
        model.predict(reviews),
        [(*row, expected[row.review]) for row in reviews.collect()],
    )


def test_long_text_is_scored_without_truncation(spark, model):
    reviews = make_reviews_from_texts(
        spark, ["- 👍" * 200_000 + "." + "fun " * 100_000 + "boring " * 50_001]
    )
    assert_rows(model.score_sentences(reviews), [(0, 0, 150_001, -20, "negative")])
    assert_rows(model.predict(reviews).select("predicted_sentiment"), [("negative",)])


def test_duplicate_key_raises_instead_of_dropping_row(spark, model):
    with pytest.raises(Exception, match="same in several rows"):
        model.predict(make_reviews(spark, [{"row_index": 1}] * 2)).collect()


def test_labelling_broadcasts_model_and_avoids_sort_aggregate(spark, model):
    plan = plan_of(model.label(make_reviews_from_texts(spark, ["Graet fun"] * 20)))
    assert plan.count("Exchange hashpartitioning(row_index") == 1
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("many_files", [True, False])
def test_sentence_scoring_shuffles_once_before_tokenization(
    spark, model_dir, tmp_path, configure, many_files
):
    configure("spark.sql.shuffle.partitions", "200")
    for name in ("spelling_words", "sentiment_weights"):
        (tmp_path / f"{name}.parquet").symlink_to(input_path(model_dir, name))
    file_count = spark.sparkContext.defaultParallelism + 1 if many_files else 1
    reviews = make_reviews_from_texts(
        spark, ["Graet fun. Not boring!"] * 20 * file_count
    )
    reviews.repartition(file_count).write.parquet(input_path(str(tmp_path), "reviews"))

    plan = plan_of(sentence_sentiment(spark, str(tmp_path)))
    assert plan.count("Exchange hashpartitioning(row_index") == 1
    shuffle_subplan = plan.partition("Exchange hashpartitioning(row_index")[
        2
    ].partition("Broadcast")[0]
    assert (
        f", {spark.sparkContext.defaultParallelism}), REPARTITION_BY_NUM"
        in shuffle_subplan
    )
    assert "Generate" not in shuffle_subplan
    assert "ReadSchema: struct<row_index:bigint,review:string>" in shuffle_subplan


def test_partitioning_preserves_scores_for_null_or_duplicate_keys_and_empty_texts(
    spark, model
):
    rows = [
        (1, "Graet fun. Not boring"),
        (1, "Graet fun. Not boring"),
        (2, "not great"),
        (2, "boring mess. Fun"),
    ]
    rows += [(None, "fun"), (None, "nevre borng"), (3, None), (4, ""), (5, "?!")]
    reviews = make_df(spark, rows, "row_index bigint, review string")
    assert_rows(
        model.score_sentences(partition_for_scoring(reviews)),
        model.score_sentences(reviews).collect(),
    )
    assert_rows(model.score_sentences(partition_for_scoring(reviews.limit(0))), [])


@pytest.fixture
def aspect_words(spark, model_dir):
    return read_input(spark, model_dir, "aspect_words")


def test_conjoined_clauses_share_sentiment(spark, model, aspect_words):
    cases = {
        "The story and the music are great": (1, 1),
        "Boring story and music": (-1, -1),
        "Great story, the music and the rest are boring": (1, -1),
        "The story. And the music is great": (0, 1),
    }
    reviews = make_reviews(
        spark, [{"app_id": app, "review": text} for app, text in enumerate(cases)]
    )
    assert_rows(
        aspect_sentiment(reviews, model, aspect_words).selectExpr(
            "app_id", "aspect", "praise_count - blame_count"
        ),
        [
            (app, *polarity)
            for app, signs in enumerate(cases.values())
            for polarity in zip(("story", "sound"), signs)
        ],
    )


def test_aspects_are_scored_by_their_own_clause(spark, model, aspect_words):
    texts = ["Great story but boring contorls. Fun story!"] * 8 + [
        "The music is not great",
        "music",
        "fun",
        None,
    ]
    assert_rows(
        aspect_sentiment(make_reviews_from_texts(spark, texts), model, aspect_words),
        [
            (10, "story", 8, 8, 0, 100.0, "praised"),
            (10, "controls", 8, 0, 8, 0.0, "blamed"),
            (10, "sound", 2, 0, 1, 0.0, "unclear"),
        ],
    )
